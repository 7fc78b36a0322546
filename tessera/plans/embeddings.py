"""Keeping the embedding store of the question images filled.

Images are embedded from their files in ``vqa_images`` by the frozen network
saved in ``network_weights``.  Images without a readable file can't have a
vector; they are reported with the reason.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.operators import features as FS
from tessera.operators.images import embed_images
from tessera.plans.common import output_dir, sub, write_parquet
from tessera.plans.images import saved_network
from tessera.plans.qa import MODEL_ID, WIDTH, distinct_qa_images
from tessera.tables import read_table, spread


def _embed(spark: SparkSession, tables_dir: str, wanted: DataFrame, model_id: str, out: str) -> DataFrame:
    """New vectors of the ``wanted`` image ids, computed once and written; the
    images left without one go to ``no_vector`` with the reason."""
    files = read_table(spark, tables_dir, "vqa_images").select("image_id", "content").join(wanted, "image_id", "left_semi")
    tried = write_parquet(embed_images(spread(files), saved_network(spark, tables_dir, model_id), keep=["image_id"]),
                          sub(out, "computed"))
    (wanted.join(tried, "image_id", "left").filter("embedding IS NULL")
     .select("image_id", F.coalesce("error", F.lit("no image file")).alias("reason"))
     .write.mode("overwrite").parquet(sub(out, "no_vector")))
    return tried.filter("embedding IS NOT NULL").select("image_id", "embedding")


def qa_image_embedding(spark: SparkSession, tables_dir: str, model_id: str = MODEL_ID,
                       out_dir: str | None = None) -> DataFrame:
    """Every distinct image of the question and answer pairs embedded once, as
    a new store keyed by image id."""
    images = distinct_qa_images(spark, tables_dir).select("image_id").distinct()
    return _embed(spark, tables_dir, images, model_id, output_dir(spark, "qa_image_embedding", out_dir))


def embedding_store_refresh(spark: SparkSession, tables_dir: str, store: DataFrame | None = None,
                            model_id: str = MODEL_ID, width: int = WIDTH, out_dir: str | None = None) -> DataFrame:
    """The vector of every question image, after embedding only those that the
    store (``image_embeddings`` unless given) has no valid vector of.

    The merged store is written to ``store``.  Run again on it, the job
    computes nothing."""
    out = output_dir(spark, "embedding_store_refresh", out_dir)
    store = read_table(spark, tables_dir, "image_embeddings") if store is None else store
    images = read_table(spark, tables_dir, "vqa_questions").select("image_id").distinct()
    gaps = FS.cache_gaps(images, store, model_id, width).select("image_id")
    fresh = _embed(spark, tables_dir, gaps, model_id, out)
    FS.merge_embeddings(store, fresh, model_id).write.mode("overwrite").parquet(sub(out, "store"))
    stored = FS.latest_embeddings(store, model_id, width).join(images, "image_id", "left_semi")
    return stored.select("image_id", "embedding", F.lit(False).alias("computed")).unionByName(
        fresh.withColumn("computed", F.lit(True)))
