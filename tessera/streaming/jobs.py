"""Structured Streaming jobs over the growing logs.

* ``request_log_stream``: the scoring server's request log -> question and
  answer history rows, once per request, in a checkpointed Parquet sink
  partitioned by day.
* ``daily_counts_stream``: synced phone history -> per-day question counts,
  kept current as rows arrive; unreadable days go to a quarantine table.
* ``answer_request_stream``: question requests -> answers from a saved
  question answering pipeline and the embedding store, logged with their own answer.

All read Parquet files dropped into a folder, in arrival order.  Copies are
dropped on the entry key.  By default the key state is kept for good, so a
copy that comes back months later still counts once and late rows are never
dropped; the state then grows with the number of distinct entries, which is
what the RocksDB state store provider is for on a cluster.  For the request streams a ``retention``
delay bounds the state instead (``dropDuplicatesWithinWatermark``), for
callers who accept that copies arriving later than that may count again.
Sinks and state live under the checkpoint folder, so a stopped job resumes
where it stopped without counting anything twice.
"""

from __future__ import annotations

import os

from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tessera.functions.text import regex_tokens
from tessera.operators import history as H
from tessera.operators.features import attach, latest_embeddings

#: Files that a batch writes for a day at most.
FILES_PER_DAY = 4


def _once(df: DataFrame, keys: list[str], ts: str, retention: str | None) -> DataFrame:
    if retention is None:
        return df.dropDuplicates(keys)
    return df.withWatermark(ts, retention).dropDuplicatesWithinWatermark(keys)


def _source(spark: SparkSession, source_dir: str, schema=None) -> DataFrame:
    schema = schema or spark.read.parquet(source_dir).schema
    return spark.readStream.schema(schema).parquet(source_dir)


def _trigger(writer, available_now: bool):
    return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")


def _days_together(rows: DataFrame) -> DataFrame:
    """The rows dealt to tasks by day, so that a batch that spans many days
    doesn't write a file for every task and day.  A day is shared by
    ``FILES_PER_DAY`` tasks, since a batch may be mostly one day."""
    return rows.repartition("asked_on", F.pmod(F.xxhash64("request_id"), F.lit(FILES_PER_DAY)))


def request_log_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                       retention: str | None = None, available_now: bool = True,
                       schema=None) -> StreamingQuery:
    """Answered question requests (endpoint '/', status 200, a question) as
    history rows, appended to ``sink_dir`` partitioned by asked_on, once per
    request id; late-logged requests are kept."""
    requests = _source(spark, source_dir, schema)
    once = _once(requests, ["request_id"], "received_at", retention)
    rows = H.qualifying_questions(H.parse_request_fields(once))
    writer = (_days_together(rows).writeStream.format("parquet").outputMode("append")
              .option("path", sink_dir).option("checkpointLocation", checkpoint_dir)
              .partitionBy("asked_on"))
    return _trigger(writer, available_now).start()


def _write_new_entries(counts_dir: str, quarantine_dir: str):
    """Write what a micro-batch adds: quarantined entries and questions per
    day, each into a folder named by the batch id, which a replay overwrites."""

    def run(batch: DataFrame, batch_id: int) -> None:
        # An entry that an earlier batch has seen began before this batch.
        fresh = batch.filter("began = latest").select(*H.ENTRY_KEY, "first.*").persist()
        part = f"batch_id={batch_id}"
        fresh.filter("reason IS NOT NULL").select(
            *H.ENTRY_KEY, "row.question", "row.answer", "row.image_name", "row.day", "synced_at", "reason").write.mode(
            "overwrite").parquet(os.path.join(quarantine_dir, part))
        fresh.filter("reason IS NULL").groupBy("asked_on").agg(
            F.count_if("has_question").alias("n_questions")).write.mode("overwrite").parquet(os.path.join(counts_dir, part))
        fresh.unpersist()
    return run


def daily_counts_stream(spark: SparkSession, source_dir: str, counts_dir: str, quarantine_dir: str,
                        checkpoint_dir: str, available_now: bool = True, schema=None,
                        delay: str | None = "30 days") -> StreamingQuery:
    """Per-day question counts of the synced history, kept current.

    The stream is read in sync order; each entry (device_id, row_id) counts
    once, with its earliest copy, however late another copy arrives.  What has
    been seen of each entry is keyed state: a few small values in the state
    store, of which a batch touches only its own entries.  So no batch reads
    past rows again, and a restart resumes from the last committed batch.

    An entry may arrive up to ``delay`` after its day; after that the day's
    count no longer changes, and later entries are quarantined, as are those
    with an unreadable day.  ``current_daily_counts`` sums what batches added."""
    asked_on = H.parse_day("day")
    late = F.lit(False) if delay is None else F.col("synced_at") > asked_on + F.expr(f"INTERVAL 1 day + INTERVAL {delay}")
    reason = F.when(asked_on.isNull(), "unreadable day").when(late, "late")
    seen = F.struct("synced_at", asked_on.alias("asked_on"), F.col("question").isNotNull().alias("has_question"), reason.alias("reason"),
                    F.when(reason.isNotNull(), F.struct("question", "answer", "image_name", "day")).alias("row"))
    # The current time is that of the micro-batch, the same for all its rows and on a replay.
    entries = _source(spark, source_dir, schema).select(*H.ENTRY_KEY, seen.alias("seen"), F.current_timestamp().alias("now"))
    state = entries.groupBy(*H.ENTRY_KEY).agg(
        F.min("seen").alias("first"), F.min("now").alias("began"), F.max("now").alias("latest"))
    writer = (state.writeStream.outputMode("update").foreachBatch(_write_new_entries(counts_dir, quarantine_dir))
              .option("checkpointLocation", os.path.join(checkpoint_dir, "counts")))
    return _trigger(writer, available_now).start()


def current_daily_counts(spark: SparkSession, counts_dir: str) -> DataFrame:
    """The current count of every day written by ``daily_counts_stream``."""
    rows = spark.read.parquet(counts_dir)
    return (rows.groupBy("asked_on").agg(F.sum("n_questions").alias("n_questions"))
            .select("asked_on", "n_questions",
                    F.date_format("asked_on", H.DAY_FORMAT).alias("day_text")))


def _with_embeddings(asked: DataFrame, store: DataFrame, model_id: str, width: int, default_image: int) -> DataFrame:
    """Each request with the vector of its image, or of the default image where
    it names none or one without a valid vector.  Only images that the requests
    name are looked up, and the default vector is no join partner, since most
    requests may need it."""
    named = asked.select("image_id").filter("image_id IS NOT NULL").distinct()
    vectors = latest_embeddings(store.join(named, "image_id", "left_semi"), model_id, width)
    default = latest_embeddings(store.filter(F.col("image_id") == default_image), model_id, width).first()
    if default is None:
        raise ValueError(f"the embedding store has no valid {model_id} vector of the default image {default_image}")
    found = attach(asked.filter("image_id IS NOT NULL"), vectors)
    unnamed = asked.filter("image_id IS NULL").withColumn("embedding", F.lit(None).cast("array<float>"))
    fallback = F.array(*[F.lit(float(v)) for v in default["embedding"]])
    return found.unionByName(unnamed).withColumn(
        "emb", array_to_vector(F.coalesce(F.col("embedding").cast("array<double>"), fallback)))


def answer_request_stream(spark: SparkSession, source_dir: str, sink_dir: str, checkpoint_dir: str,
                          model_path: str, answers: list[str], store_path: str, default_image: int,
                          model_id: str, width: int, retention: str | None = None, available_now: bool = True,
                          schema=None) -> StreamingQuery:
    """Answer every question request with a saved question answering
    pipeline (token bag + image embedding -> answer id) and log it with its
    own answer.

    A request may name its image in the body's ``imageId``; the others are
    asked about ``default_image``.  Each micro-batch is joined to the embedding
    store as it is then, so a refreshed vector is used without a restart.  Only
    the copy check keeps state.  Every batch writes its own folder of
    ``sink_dir``, which a replay overwrites."""
    model = PipelineModel.load(model_path)
    names = F.array(*[F.lit(a) for a in answers])
    requests = _source(spark, source_dir, schema)
    once = _once(requests, ["request_id"], "received_at", retention)
    image = F.try_variant_get(F.col("_body"), "$.imageId", "long").alias("image_id")
    asked = H.parse_request_fields(once, image).filter(
        (F.col("endpoint") == "/") & F.col("question").isNotNull()).select(
        "request_id", "client_id", "received_at", "question", "image_id")

    def answer(batch: DataFrame, batch_id: int) -> None:
        batch = batch.persist()  # read for the image ids and again for the answers
        store = batch.sparkSession.read.parquet(store_path)
        features = _with_embeddings(batch, store, model_id, width, default_image).withColumn("words", regex_tokens("question"))
        log = model.transform(features).select(
            "request_id", "client_id", "received_at", "question",
            F.try_element_at(names, F.col("prediction").cast("int") + 1).alias("answer"),
            F.to_date("received_at").alias("asked_on"))
        _days_together(log).write.mode("overwrite").partitionBy("asked_on").parquet(
            os.path.join(sink_dir, f"batch_id={batch_id}"))
        batch.unpersist()

    writer = asked.writeStream.foreachBatch(answer).option("checkpointLocation", checkpoint_dir)
    return _trigger(writer, available_now).start()
