"""Reports over batch label scores (``label_scores`` + the model's label file).

Every job reads the scores once, keeps one row per score id and derives the
prediction from the logits (see ``tessera.operators.scores``).  The SQL
constants state the same results in plain SQL over the two tables and are
used to test the jobs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import scores as S
from tessera.operators import sketches as K
from tessera.plans.common import output_dir, sub, write_parquet
from tessera.tables import read_table

LABELS_PATH = "models/flowers_v1/output_labels.txt"


def load_scores(spark: SparkSession, tables_dir: str, labels_path: str = LABELS_PATH):
    labels = S.read_label_list(read_table(spark, tables_dir, "model_files"), labels_path)
    scores = read_table(spark, tables_dir, "label_scores")
    return S.prepare_scores(scores, labels), labels


def batch_labelling(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Top class name and its softmax probability for every scored image,
    written as a Parquet table."""
    prepared, labels = load_scores(spark, tables_dir)
    result = prepared.filter("scored").select(
        "score_id", "image_path",
        S.label_name(labels, "prediction").alias("top_label"),
        (F.lit(1.0) / S.A.sum_exp_shifted("logit_values")).alias("top_probability"))
    return write_parquet(result, sub(output_dir(spark, "batch_labelling", out_dir), "labelled"))


def misclassified_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scored images with a known true class that the model got wrong."""
    prepared, labels = load_scores(spark, tables_dir)
    return (S.scored_with_truth(prepared)
            .filter(F.col("prediction") != F.col("true_id"))
            .select("score_id", "image_path", "true_label",
                    S.label_name(labels, "prediction").alias("predicted_label")))


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared, _ = load_scores(spark, tables_dir)
    return S.classification_metrics(prepared, "run_id")


def scoring_run_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How two scoring runs differ on the images that both scored."""
    prepared, _ = load_scores(spark, tables_dir)
    return S.compare_runs(prepared)


def confusion_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared, labels = load_scores(spark, tables_dir)
    return S.confusion_matrix(prepared, labels)


def cross_entropy(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared, _ = load_scores(spark, tables_dir)
    return S.cross_entropy(prepared)


def batch_mean_accuracy(spark: SparkSession, tables_dir: str, size: int = 200) -> DataFrame:
    prepared, _ = load_scores(spark, tables_dir)
    return S.batch_mean_accuracy(prepared, size=size)


def top_k_labels(spark: SparkSession, tables_dir: str, k: int = 4) -> DataFrame:
    prepared, labels = load_scores(spark, tables_dir)
    return S.top_k_labels(prepared, labels, k)


def describe_tags(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared, labels = load_scores(spark, tables_dir)
    return S.describe_top(prepared, labels, 4)


def majority_vote(spark: SparkSession, tables_dir: str, group: str = "group_key") -> DataFrame:
    prepared, labels = load_scores(spark, tables_dir)
    return S.majority_vote(prepared, labels, group)


def vote_shares(spark: SparkSession, tables_dir: str, group: str = "group_key") -> DataFrame:
    prepared, labels = load_scores(spark, tables_dir)
    return S.vote_shares(prepared, labels, group)


def softmax_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared, _ = load_scores(spark, tables_dir)
    return prepared.filter("scored").select(
        "score_id", S.A.softmax("logit_values").alias("probabilities"), "prediction")


def one_hot_labels(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepared, labels = load_scores(spark, tables_dir)
    return prepared.filter(F.col("true_id").isNotNull()).select(
        "score_id", S.A.one_hot("true_id", len(labels)).alias("one_hot"))


def value_histogram(spark: SparkSession, tables_dir: str, bins: int = 10) -> DataFrame:
    prepared, _ = load_scores(spark, tables_dir)
    values = prepared.filter("scored").select(F.explode("logit_values").alias("value"))
    return S.value_histogram(values, "value", bins)


def run_score_quantiles(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """How the logits of every scoring run are spread, and those of all runs
    together (``run_id`` null), to see whether a model's scores drift.

    The runs' histograms are written to ``sketch``; the total is their sum, so
    a later run can be added without reading past scores again."""
    prepared, _ = load_scores(spark, tables_dir)
    values = prepared.filter("scored AND run_id IS NOT NULL").select("run_id", F.explode("logit_values").alias("value"))
    runs = write_parquet(K.sketch(values, "value", ["run_id"]), sub(output_dir(spark, "run_score_quantiles", out_dir), "sketch"))
    total = K.merge(runs, []).withColumn("run_id", F.lit(None).cast(runs.schema["run_id"].dataType))
    return K.quantiles(runs.unionByName(total), ["run_id"], {"p05": 0.05, "median": 0.5, "p95": 0.95})


# ------------------------------------------------------ the same results in SQL

SCORED_SQL = """
WITH labels AS (
    SELECT line AS label, CAST(row_number() OVER (ORDER BY line_no) - 1 AS INTEGER) AS label_id
    FROM (SELECT DISTINCT line_no, line FROM model_files
          WHERE path = 'models/flowers_v1/output_labels.txt')
),
n_labels AS (SELECT count(*) AS k FROM labels),
once AS (
    SELECT * FROM label_scores
    QUALIFY row_number() OVER (PARTITION BY score_id ORDER BY scored_at) = 1
),
prepared AS (
    SELECT o.*, CAST(o.logits AS DOUBLE[]) AS v,
           coalesce(o.logits IS NOT NULL AND len(o.logits) = (SELECT k FROM n_labels)
                    AND len(list_filter(o.logits, lambda x: isnan(x))) = 0, false) AS scored,
           l.label_id AS true_id
    FROM once o LEFT JOIN labels l ON l.label = o.true_label
),
scored AS (
    SELECT *, CAST(list_position(v, list_max(v)) - 1 AS INTEGER) AS prediction,
           list_sum(list_transform(v, lambda x: exp(x - list_max(v)))) AS z
    FROM prepared WHERE scored
),
used AS (
    SELECT *, CASE WHEN prediction = true_id THEN 1.0 ELSE 0.0 END AS correct
    FROM scored WHERE true_id IS NOT NULL
),
top4 AS (
    SELECT f.score_id, CAST(f.r AS INTEGER) AS rank, l.label, f.x AS logit FROM (
        SELECT *, row_number() OVER (PARTITION BY score_id ORDER BY x DESC, id) AS r
        FROM (SELECT score_id, unnest(v) AS x, generate_subscripts(v, 1) - 1 AS id FROM scored)
    ) f JOIN labels l ON l.label_id = f.id
    WHERE f.r <= 4
),
group_counts AS (
    SELECT group_key, prediction, count(*) AS n FROM scored GROUP BY group_key, prediction
)
"""

BATCH_LABELLING_SQL = SCORED_SQL + """
SELECT s.score_id, s.image_path, l.label AS top_label, 1.0 / s.z AS top_probability
FROM scored s JOIN labels l ON l.label_id = s.prediction
"""

MISCLASSIFIED_ROWS_SQL = SCORED_SQL + """
SELECT u.score_id, u.image_path, u.true_label, l.label AS predicted_label
FROM used u JOIN labels l ON l.label_id = u.prediction
WHERE u.prediction <> u.true_id
"""

CLASSIFICATION_METRICS_SQL = SCORED_SQL + """
SELECT run_id, count(*) AS n_rows, avg(correct) AS accuracy,
       1 - avg(correct) AS error_rate, avg(correct) AS f_measure
FROM used GROUP BY run_id
"""

SCORING_RUN_COMPARISON_SQL = SCORED_SQL + """
, latest AS (
    SELECT run_id, image_path, prediction = true_id AS ok FROM used
    QUALIFY row_number() OVER (PARTITION BY run_id, image_path ORDER BY scored_at DESC, score_id DESC) = 1
)
SELECT a.run_id AS run_a, b.run_id AS run_b, count(*) AS n_images,
       count(*) FILTER (WHERE a.ok AND b.ok) AS both_right, count(*) FILTER (WHERE a.ok AND NOT b.ok) AS only_a_right,
       count(*) FILTER (WHERE NOT a.ok AND b.ok) AS only_b_right, count(*) FILTER (WHERE NOT a.ok AND NOT b.ok) AS both_wrong,
       (count(*) FILTER (WHERE NOT a.ok AND b.ok) - count(*) FILTER (WHERE a.ok AND NOT b.ok)) / count(*) AS gain
FROM latest a JOIN latest b ON b.image_path = a.image_path AND a.run_id < b.run_id
GROUP BY a.run_id, b.run_id
"""

CONFUSION_MATRIX_SQL = SCORED_SQL + """
SELECT a.label_id AS actual_id, p.label_id AS predicted_id,
       a.label AS actual_label, p.label AS predicted_label,
       (SELECT count(*) FROM used u
        WHERE u.true_id = a.label_id AND u.prediction = p.label_id) AS n
FROM labels a, labels p
"""

CROSS_ENTROPY_SQL = SCORED_SQL + """
SELECT count(*) AS n_rows, avg(loss) AS mean_loss, coalesce(sum(loss), 0.0) AS sum_loss
FROM (SELECT list_max(v) + ln(z) - v[true_id + 1] AS loss FROM used)
"""

BATCH_MEAN_ACCURACY_SQL = SCORED_SQL + """
SELECT count(*) AS n_batches, avg(acc) AS mean_accuracy, sum(c) / sum(n) AS accuracy
FROM (
    SELECT floor(rn / 200) AS b, avg(correct) AS acc, sum(correct) AS c, count(*) AS n
    FROM (SELECT row_number() OVER (ORDER BY score_id) - 1 AS rn, correct FROM used)
    GROUP BY b
)
"""

TOP_K_LABELS_SQL = SCORED_SQL + """
SELECT score_id, rank, label, logit FROM top4
"""

DESCRIBE_TAGS_SQL = SCORED_SQL + """
SELECT score_id,
       CASE WHEN len(names) = 1 THEN names[1]
            ELSE array_to_string(names[1:len(names) - 1], ', ') || ' and ' || names[len(names)]
       END AS sentence
FROM (SELECT score_id, list(label ORDER BY rank) AS names FROM top4 GROUP BY score_id)
"""

MAJORITY_VOTE_SQL = SCORED_SQL + """
SELECT w.group_key, w.n_rows, w.prediction AS winner_id, l.label AS winner_label, w.n AS votes
FROM (
    SELECT *, sum(n) OVER (PARTITION BY group_key) AS n_rows,
           row_number() OVER (PARTITION BY group_key ORDER BY n DESC, prediction DESC) AS r
    FROM group_counts
) w JOIN labels l ON l.label_id = w.prediction
WHERE w.r = 1
"""

VOTE_SHARES_SQL = SCORED_SQL + """
SELECT g.group_key, l.label_id AS class_id, l.label, coalesce(c.n, 0) AS n,
       100.0 * coalesce(c.n, 0) / g.total AS share
FROM (SELECT group_key, sum(n) AS total FROM group_counts GROUP BY group_key) g
CROSS JOIN labels l
LEFT JOIN group_counts c ON c.group_key = g.group_key AND c.prediction = l.label_id
"""

SOFTMAX_SCORES_SQL = SCORED_SQL + """
SELECT score_id, list_transform(v, lambda x: exp(x - list_max(v)) / z) AS probabilities, prediction
FROM scored
"""

ONE_HOT_LABELS_SQL = SCORED_SQL + """
SELECT p.score_id,
       CAST(list_transform(range(n.k), lambda j: CASE WHEN j = p.true_id THEN 1 ELSE 0 END) AS INTEGER[])
           AS one_hot
FROM prepared p, n_labels n
WHERE p.true_id IS NOT NULL
"""

VALUE_HISTOGRAM_SQL = SCORED_SQL + """
, vals AS (SELECT unnest(v) AS x FROM scored),
st AS (SELECT min(x) AS lo, max(x) AS hi, count(*) AS n FROM vals),
edges AS (SELECT CAST(range + 1 AS INTEGER) AS bin FROM range(10)),
assigned AS (
    SELECT least(CAST(floor((x - lo) / ((hi - lo) / 10)) AS BIGINT) + 1, 10) AS bin
    FROM vals, st WHERE hi > lo
)
SELECT e.bin, st.lo + (e.bin - 1) * ((st.hi - st.lo) / 10) AS lower,
       st.lo + e.bin * ((st.hi - st.lo) / 10) AS upper,
       (SELECT count(*) FROM assigned a WHERE a.bin = e.bin) AS n
FROM edges e, st WHERE st.hi > st.lo
UNION ALL
SELECT 1, lo, lo, n FROM st WHERE hi = lo
"""
