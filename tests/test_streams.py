"""The streams: restarts, copies, late and unreadable entries, refreshed vectors.

All history rows and requests here are made up for the tests."""

import datetime as dt

from pyspark.ml import Pipeline
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import HashingTF, VectorAssembler
from pyspark.ml.linalg import Vectors
from tessera.streaming import jobs

SCHEMA = "device_id long, row_id long, question string, answer string, image_name string, day string, synced_at timestamp"


def entry(row_id, day, synced, question="q"):
    return 1, row_id, question, "a", "i", day, dt.datetime(2024, 1, 1) + dt.timedelta(days=synced)


BATCHES = [
    [entry(1, "01/01/2024", 0), entry(1, "01/01/2024", 0.5), entry(2, "01/02/2024", 1, None), entry(3, "2024-01-02", 1)],
    [entry(1, "01/01/2024", 3), entry(3, "01/03/2024", 3), entry(4, "01/01/2024", 3)],
    [entry(5, "01/01/2024", 40), entry(1, "02/09/2024", 41), entry(6, "02/09/2024", 41)],
]


def run(spark, tmp_path, batches, **settings):
    """Each batch arrives, is counted, and the stream stops."""
    landing, counts, bad = (str(tmp_path / name) for name in ("landing", "counts", "bad"))
    for rows in batches:
        spark.createDataFrame(rows, SCHEMA).write.mode("append").parquet(landing)
        query = jobs.daily_counts_stream(spark, landing, counts, bad, str(tmp_path / "state"), **settings)
        query.awaitTermination()
        assert query.exception() is None
    return ({r["day_text"]: r["n_questions"] for r in jobs.current_daily_counts(spark, counts).collect()},
            sorted((r["row_id"], r["reason"]) for r in spark.read.parquet(bad).collect()))


def test_entries_count_once_over_restarts(spark, tmp_path):
    counts, bad = run(spark, tmp_path, BATCHES)
    assert counts == {"01/01/2024": 2, "01/02/2024": 0, "02/09/2024": 1}
    assert bad == [(3, "unreadable day"), (5, "late")]


def save_image_model(spark, path):
    rows = [(["w"], Vectors.dense(v), float(v[1])) for v in ([1.0, 0.0], [0.0, 1.0]) for _ in range(5)]
    Pipeline(stages=[HashingTF(inputCol="words", outputCol="bow", numFeatures=4),
                     VectorAssembler(inputCols=["bow", "emb"], outputCol="fv"),
                     LogisticRegression(featuresCol="fv", family="multinomial")]).fit(
        spark.createDataFrame(rows, ["words", "emb", "label"])).write().save(path)


def test_answers_follow_a_refreshed_vector_without_a_restart(spark, tmp_path):
    """The made-up model answers by the image alone: 'yes' for [1, 0], 'no' for [0, 1]."""
    landing, store, sink, saved = (str(tmp_path / name) for name in ("landing", "store", "sink", "model"))
    save_image_model(spark, saved)

    def embed(day, vectors):
        spark.createDataFrame([(i, "m", v, dt.datetime(2024, 1, day)) for i, v in vectors.items()],
                              "image_id long, model_id string, embedding array<float>, extracted_at timestamp"
                              ).write.mode("append").parquet(store)

    def ask(*requests):
        spark.createDataFrame([(i, 1, "/", 200, dt.datetime(2024, 1, 1), body, None) for i, body in requests],
                              "request_id long, client_id long, endpoint string, status int, received_at timestamp, "
                              "body string, response string").coalesce(1).write.mode("append").parquet(landing)

    embed(1, {1: [1.0, 0.0], 2: [0.0, 1.0], 3: [float("nan"), 1.0]})
    ask((1, '{"question": "q"}'), (2, '{"question": "q", "imageId": 2}'), (3, '{"question": "q", "imageId": 3}'),
        (4, '{"question": null}'), (5, "{"))
    query = jobs.answer_request_stream(spark, landing, sink, str(tmp_path / "state"), saved, ["yes", "no"], store, 1, "m", 2,
                                       available_now=False)
    try:
        query.processAllAvailable()
        embed(2, {1: [0.0, 1.0], 2: [1.0, 0.0]})
        ask((1, '{"question": "q"}'), (6, '{"question": "q"}'), (7, '{"question": "q", "imageId": 2}'))
        query.processAllAvailable()
    finally:
        query.stop()
    log = sorted((r["request_id"], r["answer"]) for r in spark.read.parquet(sink).collect())
    assert log == [(1, "yes"), (2, "no"), (3, "yes"), (6, "no"), (7, "yes")]


def test_a_day_is_not_written_in_a_file_for_every_task(spark, tmp_path):
    landing, store, saved = (str(tmp_path / name) for name in ("landing", "store", "model"))
    save_image_model(spark, saved)
    spark.createDataFrame([(1, "m", [0.0, 1.0], dt.datetime(2024, 1, 1))],
                          "image_id long, model_id string, embedding array<float>, extracted_at timestamp").write.parquet(store)
    spark.createDataFrame([(i, 1, "/", 200, dt.datetime(2024, 1, 1 + i % 3), '{"question": "q"}', None) for i in range(300)],
                          "request_id long, client_id long, endpoint string, status int, received_at timestamp, "
                          "body string, response string").write.parquet(landing)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", "16")
    try:
        for query in (jobs.request_log_stream(spark, landing, str(tmp_path / "log"), str(tmp_path / "log_state")),
                      jobs.answer_request_stream(spark, landing, str(tmp_path / "answers"), str(tmp_path / "answer_state"), saved,
                                                 ["yes", "no"], store, 1, "m", 2)):
            query.awaitTermination()
            assert query.exception() is None
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    for sink in ("log", "answers"):
        assert spark.read.parquet(str(tmp_path / sink)).select("request_id").distinct().count() == 300
        days = [len(list(day.glob("*.parquet"))) for day in (tmp_path / sink).rglob("asked_on=*")]
        assert len(days) == 3 and max(days) <= 4
