import pytest
from pyspark.sql import functions as F

from tessera.operators import features as FS
from tessera.plans import embeddings as P
from tessera.plans.qa import embedding_cache_gaps


def _vectors(df):
    return {r["image_id"]: (r["embedding"], r["computed"]) for r in df.collect()}


@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_refresh_fills_the_gaps_once(spark, request, tmp_path, where):
    tables = request.getfixturevalue(where)
    first = _vectors(P.embedding_store_refresh(spark, tables, out_dir=f"{tmp_path}/1"))
    gaps = {r["image_id"] for r in embedding_cache_gaps(spark, tables).collect()}
    left = {r["image_id"]: r["reason"] for r in spark.read.parquet(f"{tmp_path}/1/no_vector").collect()}
    computed = {i for i, (_, new) in first.items() if new}
    assert computed | set(left) == gaps and not computed & set(left)

    store = spark.read.parquet(f"{tmp_path}/1/store")
    again = _vectors(P.embedding_store_refresh(spark, tables, store, out_dir=f"{tmp_path}/2"))
    assert again == {i: (vector, False) for i, (vector, _) in first.items()}
    assert spark.read.parquet(f"{tmp_path}/2/computed").count() <= len(left)

    old = spark.read.parquet(f"{tables}/image_embeddings.parquet")
    kept = (F.col("model_id") != "vgg16_fc7") | ~F.col("image_id").isin(list(computed))
    assert store.filter(kept).count() == old.filter(kept).count()


def test_new_vectors_replace_only_unusable_rows_of_their_model(spark):
    store = spark.createDataFrame(
        [(1, "m", None), (1, "other", [5.0]), (2, "m", [2.0]), (None, None, [9.0])],
        "image_id long, model_id string, embedding array<float>").withColumn("extracted_at", F.current_timestamp())
    fresh = spark.createDataFrame([(1, [1.0])], "image_id long, embedding array<float>")
    merged = FS.merge_embeddings(store, fresh, "m")
    assert sorted((str(r["image_id"]), str(r["model_id"]), r["embedding"]) for r in merged.collect()) == [
        ("1", "m", [1.0]), ("1", "other", [5.0]), ("2", "m", [2.0]), ("None", "None", [9.0])]


def test_every_question_image_is_embedded_or_reported(spark, sf001, tmp_path):
    vectors = P.qa_image_embedding(spark, sf001, out_dir=str(tmp_path))
    ids = [r["image_id"] for r in vectors.collect()]
    left = [r["image_id"] for r in spark.read.parquet(f"{tmp_path}/no_vector").collect()]
    asked = spark.read.parquet(f"{sf001}/vqa_annotations.parquet").select("image_id").distinct().count()
    assert len(ids) == len(set(ids)) and len(ids) + len(left) == asked
    assert vectors.filter(F.size("embedding") != 128).count() == 0
