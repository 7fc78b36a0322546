"""Feature store operations: valid embeddings, lookups and cache gaps."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.functions.arrays import valid_vector


def valid_embeddings(store: DataFrame, model_id: str, width: int) -> DataFrame:
    """Rows of one model with a non-null, ``width``-long, NaN-free embedding."""
    return store.filter((F.col("model_id") == model_id) & valid_vector("embedding", width))


def latest_embeddings(store: DataFrame, model_id: str, width: int) -> DataFrame:
    """One valid embedding per image: the latest extracted_at wins."""
    best = valid_embeddings(store, model_id, width).groupBy("image_id").agg(
        F.max(F.struct("extracted_at", "embedding")).alias("b"))
    return best.select("image_id", F.col("b.embedding").alias("embedding"),
                       F.col("b.extracted_at").alias("extracted_at"))


def cache_gaps(images: DataFrame, store: DataFrame, model_id: str, width: int) -> DataFrame:
    """Images without a valid stored embedding: 'missing' when the store has
    no row of the model for them, else 'invalid'."""
    rows = store.filter(F.col("model_id") == model_id).groupBy("image_id").agg(
        F.count_if(valid_vector("embedding", width)).alias("n_valid"))
    joined = images.select("image_id").distinct().join(rows, "image_id", "left")
    return (joined.filter(F.coalesce(F.col("n_valid"), F.lit(0)) == 0)
            .select("image_id", F.when(F.col("n_valid").isNull(), "missing")
                    .otherwise("invalid").alias("reason")))


def merge_embeddings(store: DataFrame, fresh: DataFrame, model_id: str) -> DataFrame:
    """The store with new (image_id, embedding) rows of one model, which take
    the place of that model's rows for the same images.  All other rows stay."""
    fresh = fresh.select("image_id", F.lit(model_id).alias("model_id"),
                         F.col("embedding").cast("array<float>").alias("embedding"),
                         F.current_timestamp().alias("extracted_at"))
    return store.join(fresh.select("image_id", "model_id"), ["image_id", "model_id"], "left_anti").unionByName(
        fresh, allowMissingColumns=True)


def attach(examples: DataFrame, embeddings: DataFrame, key: str = "image_id") -> DataFrame:
    """Left join of examples to one embedding per key; unmatched rows keep a
    null embedding for the caller to fail on or quarantine."""
    return examples.join(embeddings.select(key, "embedding"), key, "left")


def vector_summary(df: DataFrame, group: str = "model_id", col: str = "embedding") -> DataFrame:
    """Per group, over every element of every vector: count of vectors and
    values, mean, population standard deviation, minimum and maximum.  One
    explode feeds partial aggregates, so a group holding most vectors is
    summed map-side."""
    flat = df.select(group, F.posexplode_outer(F.col(col).cast("array<double>")).alias("pos", "x"))
    return flat.groupBy(group).agg(
        F.count_if(F.col("pos").isNull() | (F.col("pos") == 0)).alias("n_vectors"),
        F.count("x").alias("n_values"),
        F.avg("x").alias("mean"), F.stddev_pop("x").alias("stddev"),
        F.min("x").alias("min"), F.max("x").alias("max"))
