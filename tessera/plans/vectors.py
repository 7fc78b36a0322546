"""Jobs over vector text files (``vector_lines``) and saved models.

Points, histograms and housing tables arrive as text lines.  The jobs parse
them (setting bad lines aside), standardize, fit Spark ML models, report
held-out predictions and save the models with their label lists.
"""

from __future__ import annotations

from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.arrays import softmax
from tessera.operators import models as M
from tessera.plans.common import output_dir, sub, write_parquet
from tessera.sources import stores
from tessera.sources.vectors import (parse_dense_vectors as _dense,
                                     parse_labeled_vectors as _labeled,
                                     parse_numeric_table as _numeric)
from tessera.tables import read_table

LABELED_PREFIXES = ("points/regression-", "histograms/")
DENSE_SOURCES = (("vector_lines", "points/kmeans-"), ("model_files", "models/bow_v1/clusterCenters/"))
HOUSING_PREFIX = "housing/"
HISTOGRAMS = "histograms/"
HISTOGRAM_WIDTH = 400
SEED = 11


def _lines(spark, tables_dir, table="vector_lines"):
    return read_table(spark, tables_dir, table).select("path", "line_no", "line")


def _keep_quarantine(q: DataFrame, spark, job, out_dir):
    q.write.mode("overwrite").parquet(sub(output_dir(spark, job, out_dir), "quarantine"))


# ------------------------------------------------------------------ parsing

def parse_labeled_vectors(spark: SparkSession, tables_dir: str, prefixes=LABELED_PREFIXES,
                          out_dir: str | None = None) -> DataFrame:
    """'label,f1 f2 ...' lines of the point and histogram files; failing
    non-blank lines go to a quarantine table."""
    rows, bad = _labeled(_lines(spark, tables_dir), prefixes)
    _keep_quarantine(bad, spark, "parse_labeled_vectors", out_dir)
    return rows


def parse_dense_vectors(spark: SparkSession, tables_dir: str, sources=DENSE_SOURCES, sep: str = " ",
                        out_dir: str | None = None) -> DataFrame:
    """Unlabelled vectors of the k-means point files and the codebook file."""
    rows, bads = None, None
    for table, prefix in sources:
        r, b = _dense(_lines(spark, tables_dir, table), prefix, sep)
        rows = r if rows is None else rows.unionByName(r)
        bads = b if bads is None else bads.unionByName(b)
    _keep_quarantine(bads, spark, "parse_dense_vectors", out_dir)
    return rows


def parse_numeric_table(spark: SparkSession, tables_dir: str, bias: bool = False,
                        out_dir: str | None = None) -> DataFrame:
    """Housing CSV files as 13 features (optionally after a 1.0) and the
    ``medv`` target."""
    rows, bad = _numeric(_lines(spark, tables_dir), HOUSING_PREFIX, "medv", bias)
    _keep_quarantine(bad, spark, "parse_numeric_table", out_dir)
    return rows


def histogram_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled histograms; one of another width than ``HISTOGRAM_WIDTH``
    is written to a quarantine table."""
    rows, _ = _labeled(_lines(spark, tables_dir), HISTOGRAMS)
    _keep_quarantine(rows.filter(F.size("features") != HISTOGRAM_WIDTH), spark, "histogram_rows", None)
    return rows.filter(F.size("features") == HISTOGRAM_WIDTH)


def saved_weights_scoring(spark: SparkSession, tables_dir: str, model_id: str = "histogram_softmax",
                          out_dir: str | None = None) -> DataFrame:
    """Class probabilities of every labelled histogram under saved softmax
    weights (logit = bias + weights . features); the accuracy is written too.

    The model is one row per class, a parameter of fixed size."""
    model = (read_table(spark, tables_dir, "network_weights").filter(F.col("model_id") == model_id)
             .agg(F.sort_array(F.collect_list(F.struct("unit", "bias", "weights"))).alias("units")))
    dot = lambda unit: F.aggregate(F.zip_with(unit["weights"], "features", lambda w, x: w.cast("double") * x),
                                   unit["bias"].cast("double"), lambda total, x: total + x)
    scored = (histogram_rows(spark, tables_dir).crossJoin(F.broadcast(model))
              .withColumn("logits", F.transform("units", dot)))
    out = scored.select("path", "line_no", "label", softmax("logits").alias("probabilities"),
                        (F.array_position("logits", F.array_max("logits")) - 1).cast("int").alias("prediction"))
    (out.agg(F.avg((F.col("label") == F.col("prediction")).cast("double")).alias("accuracy"))
     .write.mode("overwrite").parquet(sub(output_dir(spark, "saved_weights_scoring", out_dir), "accuracy")))
    return out


# ------------------------------------------------------------ standardizing

def feature_stats(df: DataFrame, features: str = "features") -> tuple[list[float], list[float]]:
    """Per-position mean and population standard deviation.  The result has
    one entry per feature, so it is a small model parameter."""
    flat = df.select(F.posexplode(features).alias("j", "x"))
    rows = (flat.groupBy("j").agg(F.avg("x").alias("m"), F.stddev_pop("x").alias("s"))
            .orderBy("j").collect())
    return [r["m"] for r in rows], [r["s"] for r in rows]


def standardize(df: DataFrame, means: list[float], stds: list[float], features: str = "features"):
    """(x_j - m_j) / s_j, with 0 where s_j = 0."""
    m = F.array(*[F.lit(float(v)) for v in means])
    s = F.array(*[F.lit(float(v)) for v in stds])
    return F.transform(F.col(features), lambda x, i: F.when(
        F.element_at(s, i + 1) == 0, F.lit(0.0)).otherwise(
        (x - F.element_at(m, i + 1)) / F.element_at(s, i + 1)))


def standardize_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    rows = parse_numeric_table(spark, tables_dir)
    means, stds = feature_stats(rows)
    return rows.select("path", "line_no", standardize(rows, means, stds).alias("features"))


# ------------------------------------------------------------- regressions

def regression_points_fit(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Least squares without intercept on the regression points; reports the
    weights, the training mean squared error and the row count."""
    rows, _ = _labeled(_lines(spark, tables_dir), "points/regression-")
    data = M.with_vectors(M.modal_width(rows)).cache()
    model = M.least_squares(fit_intercept=False, solver="normal").fit(data)
    stores.save_model(model, [], sub(output_dir(spark, "regression_points_fit", out_dir), "model"))
    resid = model.transform(data).select(((F.col("label") - F.col("prediction")) ** 2).alias("r2"))
    stats = resid.agg(F.avg("r2").alias("mse"), F.count(F.lit(1)).alias("n_rows")).first()
    data.unpersist()
    return spark.createDataFrame(
        [([float(w) for w in model.coefficients], stats["mse"], stats["n_rows"])],
        "weights array<double>, mse double, n_rows long")


def _standardized_fit(spark, tables_dir, seed=SEED):
    rows = parse_numeric_table(spark, tables_dir).withColumnRenamed("target", "label")
    train, test = M.random_holdout(rows, 0.2, seed)
    train = train.cache()
    means, stds = feature_stats(train)
    est = M.least_squares(fit_intercept=True, solver="l-bfgs", max_iter=1000, tol=1e-12)

    def prep(df):
        return M.with_vectors(df.withColumn("features", standardize(df, means, stds)))

    model = est.fit(prep(train))
    return model, prep(train), prep(test), train


def standardized_regression(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Standardize housing features on training rows, add a bias (the
    intercept), fit least squares on an 80% split and report the mean
    squared error of the training and test rows.  The loss of every
    optimizer iteration is written next to the model."""
    model, train, test, cached = _standardized_fit(spark, tables_dir)
    out = output_dir(spark, "standardized_regression", out_dir)
    stores.save_model(model, [], sub(out, "model"))
    _curve(spark, model.summary.objectiveHistory).write.mode("overwrite").parquet(sub(out, "loss"))

    both = (model.transform(train).withColumn("split", F.lit("training"))
            .unionByName(model.transform(test).withColumn("split", F.lit("test"))))
    result = M.mean_squared_error(both, by="split")
    result = write_parquet(result, sub(out, "errors"))
    cached.unpersist()
    return result.select("split", "n_rows", "mse")


def _curve(spark, history) -> DataFrame:
    return spark.createDataFrame([(i, float(v)) for i, v in enumerate(history)],
                                 "iteration int, loss double")


def training_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training loss of the softmax classifier after each optimizer iteration."""
    data = M.with_vectors(histogram_rows(spark, tables_dir))
    train, _ = M.random_holdout(data, 0.2, SEED)
    model = M.softmax_regression().fit(train)
    return _curve(spark, model.summary.objectiveHistory)


# --------------------------------------------------------------- clustering

def kmeans_points_fit(spark: SparkSession, tables_dir: str, k: int = 2, max_iter: int = 20,
                      out_dir: str | None = None) -> DataFrame:
    """k-means on the 3-wide point files: each point's cluster and centre;
    the model and its cost are saved."""
    rows, _ = _dense(_lines(spark, tables_dir), "points/kmeans-", " ")
    data = M.with_vectors(rows.filter(F.size("features") == 3)).cache()
    model = M.kmeans(k, max_iter).fit(data)
    out = output_dir(spark, "kmeans_points_fit", out_dir)
    model.write().overwrite().save(sub(out, "model"))
    centers = F.array(*[F.array(*[F.lit(float(v)) for v in c]) for c in model.clusterCenters()])
    result = model.transform(data).select(
        "path", "line_no", F.col("cluster").cast("int").alias("cluster"),
        F.element_at(centers, F.col("cluster") + 1).alias("center"))
    spark.createDataFrame([(float(model.summary.trainingCost),)], "cost double") \
        .write.mode("overwrite").parquet(sub(out, "cost"))
    result = write_parquet(result, sub(out, "assignments"))
    data.unpersist()
    return result


# ------------------------------------------------------------ classifiers

def _class_names(n: int) -> list[str]:
    return [str(i) for i in range(n)]


def _classify(spark, tables_dir, estimator, test_fraction, job, out_dir, probability=False):
    data = M.with_vectors(histogram_rows(spark, tables_dir))
    train, test = M.random_holdout(data, test_fraction, SEED)
    model = estimator.fit(train)
    n_classes = int(getattr(model, "numClasses", 3))
    stores.save_model(model, _class_names(n_classes), sub(output_dir(spark, job, out_dir), "model"))
    return M.predictions(model, test, ["path", "line_no", "label"], probability=probability), model


def decision_tree_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Gini tree (depth 5, 32 bins) on the histograms; held-out predictions."""
    pred, _ = _classify(spark, tables_dir, M.decision_tree(), 0.3, "decision_tree_classifier", out_dir)
    return pred


def random_forest_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Five-tree forest (automatic subset, Gini, depth 5, 32 bins)."""
    pred, _ = _classify(spark, tables_dir, M.random_forest(), 0.3, "random_forest_classifier", out_dir)
    return pred


def softmax_classifier(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Multinomial logistic regression; held-out predictions with the
    probability of the predicted class."""
    pred, _ = _classify(spark, tables_dir, M.softmax_regression(), 0.2, "softmax_classifier",
                        out_dir, probability=True)
    return pred


def neural_classifier(spark: SparkSession, tables_dir: str, hidden: tuple[int, ...] = (64,),
                      out_dir: str | None = None) -> DataFrame:
    """Perceptron with hidden layers on the 400-wide histograms."""
    data = histogram_rows(spark, tables_dir)
    width = len(data.select("features").first()["features"])
    n_classes = int(data.agg(F.max("label")).first()[0]) + 1
    est = M.perceptron([width, *hidden, n_classes])
    pred, _ = _classify(spark, tables_dir, est, 0.2, "neural_classifier", out_dir)
    return pred


def group_vote_classifier(spark: SparkSession, tables_dir: str, model: str = "tree",
                          group: str = "label") -> DataFrame:
    """Tree or forest, then per group of held-out rows the share of votes for
    each class and the winner (ties to the highest class)."""
    est = M.decision_tree() if model == "tree" else M.random_forest()
    pred, fitted = _classify(spark, tables_dir, est, 0.3, "group_vote_classifier", None)
    n_classes = int(fitted.numClasses)
    counts = pred.groupBy(F.col(group).alias("group"), F.col("prediction").alias("class")).count()
    totals = counts.groupBy("group").agg(F.sum("count").alias("total"),
                                         F.max(F.struct("count", "class")).alias("best"))
    grid = totals.select("group", "total", F.col("best.class").alias("winner"),
                         F.explode(F.sequence(F.lit(0), F.lit(n_classes - 1))).alias("class"))
    return (grid.join(counts, ["group", "class"], "left")
            .select("group", F.col("class").cast("int").alias("class"),
                    (F.lit(100.0) * F.coalesce("count", F.lit(0)) / F.col("total")).alias("share"),
                    F.col("winner").cast("int").alias("winner")))


def forest_grid_tuning(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Random forest over the 224-point grid (trees 4-10, subset, impurity,
    depth 3-6; 100 bins), accuracy on a 30% validation share, the first best
    point chosen and refitted on all rows."""
    data = M.with_vectors(histogram_rows(spark, tables_dir)).cache()
    points = M.forest_grid()
    metrics, chosen, model = M.tune_forest(data, points)
    stores.save_model(model, _class_names(int(model.numClasses)),
                      sub(output_dir(spark, "forest_grid_tuning", out_dir), "model"))
    data.unpersist()
    rows = [(p["num_trees"], p["feature_subset"], p["impurity"], p["max_depth"], float(a), i == chosen)
            for i, (p, a) in enumerate(zip(points, metrics))]
    return spark.createDataFrame(rows, "num_trees int, feature_subset string, impurity string, "
                                       "max_depth int, accuracy double, chosen boolean")


def score_with_saved_model(spark: SparkSession, model_path: str, rows: DataFrame) -> DataFrame:
    """Load a saved classifier once with its label list and name every
    prediction."""
    model, labels = stores.load_model(spark, model_path)
    names = F.array(*[F.lit(x) for x in labels])
    pred = model.transform(M.with_vectors(rows))
    return pred.select("path", "line_no", F.col("prediction").cast("int").alias("prediction"),
                       F.try_element_at(names, F.col("prediction").cast("int") + 1).alias("label_name"))


def model_batch_scoring(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Train and save the decision tree, then reload it and score every
    histogram line, writing the scored table."""
    out = output_dir(spark, "model_batch_scoring", out_dir)
    decision_tree_classifier(spark, tables_dir, out_dir=out).count()
    scored = score_with_saved_model(spark, sub(out, "model"), histogram_rows(spark, tables_dir))
    return write_parquet(scored, sub(out, "scored"))


# ------------------------------------------------------ the same results in SQL

_NUM = r"[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?"
_TRIM = r"^[ \t\r]+|[ \t\r]+$"

PARSE_LABELED_VECTORS_SQL = rf"""
WITH t AS (
    SELECT path, line_no, regexp_replace(line, '{_TRIM}', '', 'g') AS t FROM vector_lines
    WHERE starts_with(path, 'points/regression-') OR starts_with(path, 'histograms/')
),
p AS (SELECT path, line_no, t, strpos(t, ',') AS c FROM t WHERE t <> ''),
q AS (
    SELECT path, line_no, substr(t, 1, c - 1) AS label_txt,
           string_split_regex(substr(t, c + 1), ' +') AS toks
    FROM p WHERE c > 0
)
SELECT path, line_no, CAST(label_txt AS DOUBLE) AS label,
       list_transform(toks, lambda x: CAST(x AS DOUBLE)) AS features
FROM q
WHERE regexp_full_match(label_txt, '{_NUM}')
  AND len(list_filter(toks, lambda x: NOT regexp_full_match(x, '{_NUM}'))) = 0
"""

PARSE_DENSE_VECTORS_SQL = rf"""
WITH t AS (
    SELECT path, line_no, regexp_replace(line, '{_TRIM}', '', 'g') AS t FROM vector_lines
    WHERE starts_with(path, 'points/kmeans-')
    UNION ALL
    SELECT path, line_no, regexp_replace(line, '{_TRIM}', '', 'g') AS t FROM model_files
    WHERE starts_with(path, 'models/bow_v1/clusterCenters/')
),
q AS (SELECT path, line_no, string_split_regex(t, ' +') AS toks FROM t WHERE t <> '')
SELECT path, line_no, list_transform(toks, lambda x: CAST(x AS DOUBLE)) AS features
FROM q WHERE len(list_filter(toks, lambda x: NOT regexp_full_match(x, '{_NUM}'))) = 0
"""

NUMERIC_ROWS_SQL = rf"""
WITH t AS (
    SELECT path, line_no, regexp_replace(line, '{_TRIM}', '', 'g') AS t FROM vector_lines
    WHERE starts_with(path, 'housing/')
),
h AS (SELECT path, list_transform(string_split(t, ','), lambda x: trim(x)) AS header
      FROM t WHERE line_no = 1),
d AS (
    SELECT t.path, t.line_no,
           list_transform(string_split(t.t, ','), lambda x: regexp_replace(x, '{_TRIM}', '', 'g')) AS f,
           list_position(h.header, 'medv') AS tp, len(h.header) AS hw
    FROM t JOIN h ON t.path = h.path
    WHERE t.line_no > 1 AND t.t <> ''
),
rows AS (
    SELECT path, line_no,
           list_transform(list_filter(f, lambda x, i: i <> tp), lambda x: CAST(x AS DOUBLE)) AS features,
           CAST(f[tp] AS DOUBLE) AS target
    FROM d
    WHERE len(f) = hw AND tp IS NOT NULL AND tp > 0
      AND len(list_filter(f, lambda x: NOT regexp_full_match(x, '{_NUM}'))) = 0
)
"""

PARSE_NUMERIC_TABLE_SQL = NUMERIC_ROWS_SQL + """
SELECT path, line_no, features, target FROM rows
"""

STANDARDIZE_FEATURES_SQL = NUMERIC_ROWS_SQL + """
, flat AS (SELECT path, line_no, unnest(features) AS x, generate_subscripts(features, 1) AS j FROM rows),
st AS (SELECT j, avg(x) AS m, stddev_pop(x) AS s FROM flat GROUP BY j)
SELECT path, line_no,
       list(CASE WHEN s = 0 THEN 0.0 ELSE (x - m) / s END ORDER BY j) AS features
FROM flat JOIN st USING (j)
GROUP BY path, line_no
"""
