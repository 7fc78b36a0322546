"""Batch scores of a classifier: preparation, metrics and votes.

A score row holds the logits of one image for one run.  ``prepare_scores``
keeps one row per score id, marks which rows have usable logits, and adds the
arg-max prediction and the id of the true label.  The label list is a model
parameter (one name per class, a few thousand at most); it is read once,
size-checked and inlined as a literal array, so no job joins against it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.functions import arrays as A
from tessera.operators.ordinals import row_numbers

MAX_LABELS = 100_000


def read_label_list(model_files: DataFrame, path: str, max_labels: int = MAX_LABELS) -> list[str]:
    """The lines of one label file in line order (copies of a line count once)."""
    rows = (model_files.filter(F.col("path") == F.lit(path))
            .select("line_no", "line").distinct()
            .orderBy("line_no").limit(max_labels + 1).collect())
    if len(rows) > max_labels:
        raise ValueError(f"label list {path} has more than {max_labels} entries")
    return [r["line"] for r in rows]


def labels_literal(labels: list[str]) -> Column:
    return F.array(*[F.lit(x) for x in labels]) if labels else F.array().cast("array<string>")


def label_name(labels: list[str], index) -> Column:
    """Name of a 0-based class id, null when out of range."""
    i = F.col(index) if isinstance(index, str) else index
    return F.try_element_at(labels_literal(labels), i + 1)


def prepare_scores(scores: DataFrame, labels: list[str]) -> DataFrame:
    """One row per score_id with ``logit_values`` (double), ``scored`` (logits
    non-null, one per label, free of NaN), ``prediction`` (arg-max, lowest id
    on ties; null unless scored) and ``true_id`` (exact match of true_label
    in the label list, else null)."""
    k = len(labels)
    once = scores.dropDuplicates(["score_id"])
    logits = F.col("logits").cast("array<double>")
    pos = F.array_position(labels_literal(labels), F.col("true_label"))
    return (
        once.withColumn("logit_values", logits)
        .withColumn("scored", F.coalesce(A.valid_vector("logit_values", k), F.lit(False)))
        .withColumn("prediction", F.when(F.col("scored"), A.argmax("logit_values")))
        .withColumn("true_id", F.when(pos > 0, (pos - 1).cast("int")))
    )


def scored_with_truth(prepared: DataFrame) -> DataFrame:
    return prepared.filter(F.col("scored") & F.col("true_id").isNotNull())


def classification_metrics(prepared: DataFrame, by: str = "run_id") -> DataFrame:
    """Accuracy, error rate and micro F-measure (equal to accuracy) per ``by``."""
    used = scored_with_truth(prepared)
    correct = (F.col("prediction") == F.col("true_id")).cast("double")
    return (used.groupBy(by)
            .agg(F.count(F.lit(1)).alias("n_rows"), F.avg(correct).alias("accuracy"))
            .withColumn("error_rate", 1.0 - F.col("accuracy"))
            .withColumn("f_measure", F.col("accuracy")))


def compare_runs(prepared: DataFrame, run: str = "run_id", image: str = "image_path") -> DataFrame:
    """Per pair of runs, how many of their common images both, one or none of
    them got right; an image counts once per run, by its latest score.

    Images are first counted by which runs got them right, of which there are
    few patterns, so pairs of runs are made per pattern and not per image."""
    right = F.col("prediction") == F.col("true_id")
    latest = scored_with_truth(prepared).groupBy(image, run).agg(
        F.max(F.struct("scored_at", "score_id", right.alias("right")))["right"].alias("right"))
    patterns = (latest.groupBy(image).agg(F.sort_array(F.collect_list(F.struct(F.col(run).alias("run"), "right"))).alias("runs"))
                .groupBy("runs").agg(F.count(F.lit(1)).alias("n")))
    pairs = (patterns.select("n", "runs", F.explode("runs").alias("a")).select("n", "a", F.explode("runs").alias("b"))
             .filter("a.run < b.run"))
    total = lambda a, b: F.sum(F.when((F.col("a.right") == a) & (F.col("b.right") == b), F.col("n")).otherwise(0))
    return (pairs.groupBy(F.col("a.run").alias("run_a"), F.col("b.run").alias("run_b"))
            .agg(F.sum("n").alias("n_images"), total(True, True).alias("both_right"), total(True, False).alias("only_a_right"),
                 total(False, True).alias("only_b_right"), total(False, False).alias("both_wrong"))
            .withColumn("gain", (F.col("only_b_right") - F.col("only_a_right")) / F.col("n_images")))


def confusion_matrix(prepared: DataFrame, labels: list[str]) -> DataFrame:
    """Counts by (actual, predicted) over all K x K class pairs, zeros included."""
    spark = prepared.sparkSession
    k = len(labels)
    counts = (scored_with_truth(prepared)
              .groupBy(F.col("true_id").alias("actual_id"), F.col("prediction").alias("predicted_id"))
              .agg(F.count(F.lit(1)).alias("n")))
    grid = (spark.range(k * k)
            .select((F.col("id") / k).cast("int").alias("actual_id"),
                    (F.col("id") % k).cast("int").alias("predicted_id")))
    return (grid.join(counts, ["actual_id", "predicted_id"], "left")
            .select("actual_id", "predicted_id",
                    label_name(labels, "actual_id").alias("actual_label"),
                    label_name(labels, "predicted_id").alias("predicted_label"),
                    F.coalesce(F.col("n"), F.lit(0)).cast("long").alias("n")))


def row_cross_entropy() -> Column:
    """ln(sum_j exp(logit_j)) - logit[true], computed from the shifted sum."""
    return A.log_sum_exp("logit_values") - F.element_at("logit_values", F.col("true_id") + 1)


def cross_entropy(prepared: DataFrame) -> DataFrame:
    used = scored_with_truth(prepared).select(row_cross_entropy().alias("loss"))
    return used.agg(F.count(F.lit(1)).alias("n_rows"),
                    F.avg("loss").alias("mean_loss"),
                    F.coalesce(F.sum("loss"), F.lit(0.0)).alias("sum_loss"))


def batch_mean_accuracy(prepared: DataFrame, size: int = 200, order: str = "score_id") -> DataFrame:
    """Accuracy of each consecutive batch of ``size`` rows (in ``order``),
    then the unweighted mean over batches next to the plain accuracy."""
    used = scored_with_truth(prepared).select(
        order, (F.col("prediction") == F.col("true_id")).cast("double").alias("correct"))
    numbered = row_numbers(used, [order], name="row_no")
    per_batch = (numbered.groupBy(F.floor(F.col("row_no") / size).alias("batch_no"))
                 .agg(F.avg("correct").alias("batch_accuracy"),
                      F.sum("correct").alias("n_correct"),
                      F.count(F.lit(1)).alias("n")))
    return per_batch.agg(
        F.count(F.lit(1)).alias("n_batches"),
        F.avg("batch_accuracy").alias("mean_accuracy"),
        (F.sum("n_correct") / F.sum("n")).alias("accuracy"))


def top_k_labels(prepared: DataFrame, labels: list[str], k: int = 4) -> DataFrame:
    """One row per scored row and rank 1..min(k, K): label and logit."""
    top = A.top_k_indices("logit_values", k)
    return (prepared.filter("scored")
            .select("score_id", F.posexplode(top).alias("pos", "top"))
            .select("score_id", (F.col("pos") + 1).cast("int").alias("rank"),
                    label_name(labels, F.col("top.id")).alias("label"),
                    F.col("top.value").alias("logit")))


def describe_top(prepared: DataFrame, labels: list[str], k: int = 4) -> DataFrame:
    """A sentence naming the top classes as 'a, b, c and d'."""
    names = F.transform(A.top_k_indices("logit_values", k),
                        lambda s: F.element_at(labels_literal(labels), s["id"] + 1))
    n = F.size(names)
    sentence = F.when(n == 1, F.element_at(names, 1)).otherwise(
        F.concat(F.array_join(F.slice(names, 1, n - 1), ", "), F.lit(" and "),
                 F.element_at(names, -1)))
    return prepared.filter("scored").select("score_id", sentence.alias("sentence"))


def _group_counts(prepared: DataFrame, group: str) -> DataFrame:
    return (prepared.filter("scored")
            .groupBy(group, "prediction").agg(F.count(F.lit(1)).alias("n")))


def majority_vote(prepared: DataFrame, labels: list[str], group: str = "group_key") -> DataFrame:
    """Most-predicted class per group; ties go to the highest class id.
    Counting per (group, class) first keeps a hot group to partial sums."""
    counts = _group_counts(prepared, group)
    best = counts.groupBy(group).agg(
        F.sum("n").alias("n_rows"),
        F.max(F.struct("n", "prediction")).alias("best"))
    return best.select(group, F.col("n_rows").cast("long").alias("n_rows"),
                       F.col("best.prediction").alias("winner_id"),
                       label_name(labels, F.col("best.prediction")).alias("winner_label"),
                       F.col("best.n").alias("votes"))


def vote_shares(prepared: DataFrame, labels: list[str], group: str = "group_key") -> DataFrame:
    """Per group and class, predicted rows and their percentage, zeros included."""
    k = len(labels)
    counts = _group_counts(prepared, group).withColumnRenamed("prediction", "class_id")
    totals = counts.groupBy(group).agg(F.sum("n").alias("total"))
    grid = totals.select(group, "total",
                         F.explode(F.sequence(F.lit(0), F.lit(k - 1))).alias("class_id"))
    return (grid.join(counts, [group, "class_id"], "left")
            .select(group, F.col("class_id").cast("int").alias("class_id"),
                    label_name(labels, "class_id").alias("label"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n"),
                    (F.lit(100.0) * F.coalesce("n", F.lit(0)) / F.col("total")).alias("share")))


def value_histogram(values: DataFrame, col: str, bins: int = 10) -> DataFrame:
    """Equal-width histogram of a numeric column between its min and max;
    the maximum lands in the last bin, empty bins are kept."""
    spark = values.sparkSession
    stats = values.agg(F.min(col).alias("lo"), F.max(col).alias("hi"),
                       F.count(col).alias("n")).first()
    if stats["n"] == 0:
        return spark.createDataFrame([], "bin int, lower double, upper double, n long")
    lo, hi = float(stats["lo"]), float(stats["hi"])
    if lo == hi:
        return spark.createDataFrame([(1, lo, lo, int(stats["n"]))],
                                     "bin int, lower double, upper double, n long")
    w = (hi - lo) / bins
    b = F.least(F.floor((F.col(col) - F.lit(lo)) / F.lit(w)) + 1, F.lit(bins)).cast("int")
    counts = values.filter(F.col(col).isNotNull()).groupBy(b.alias("bin")).agg(
        F.count(F.lit(1)).alias("n"))
    edges = spark.range(1, bins + 1).select(F.col("id").cast("int").alias("bin"))
    return (edges.join(counts, "bin", "left")
            .select("bin",
                    (F.lit(lo) + (F.col("bin") - 1) * F.lit(w)).alias("lower"),
                    (F.lit(lo) + F.col("bin") * F.lit(w)).alias("upper"),
                    F.coalesce("n", F.lit(0)).cast("long").alias("n")))
