import math

import pytest
from pyspark.sql import functions as F
from tessera.plans import photos as P
from tests.oracle import assert_same

CASES = [
    (P.list_labeled_images, P.LIST_LABELED_IMAGES_SQL),
    (P.label_normalization, P.LABEL_NORMALIZATION_SQL),
    (P.image_split_manifest, P.IMAGE_SPLIT_MANIFEST_SQL),
    (P.class_inventory, P.CLASS_INVENTORY_SQL),
    (P.numbered_image_export, P.NUMBERED_IMAGE_EXPORT_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, where, job, sql):
    tables = request.getfixturevalue(where)
    assert_same(job(spark, tables), tables, sql)


def test_export_writes_each_image_under_its_number(spark, sf001, tmp_path):
    numbers = {(r["folder"], r["image_no"]): r["path"] for r in P.numbered_image_export(spark, sf001, str(tmp_path)).collect()}
    written = spark.read.parquet(f"{tmp_path}/images")
    assert {(r["folder"], r["image_no"]): r["path"] for r in written.drop("content").collect()} == numbers
    files = spark.read.parquet(f"{sf001}/photo_files.parquet").select("path", F.col("content").alias("bytes"))
    assert written.join(files, "path").filter("content = bytes").count() == len(numbers) > 0


def test_balanced_sample_bounds(spark, sf001):
    n = 2000
    draws = P.balanced_sample(spark, sf001, n=n, seed=3)
    assert draws.count() == n
    per = {r["label"]: r["c"] for r in draws.groupBy("label").agg(F.count("*").alias("c")).collect()}
    classes = P.manifest(spark, sf001).filter("split = 'training'").select("label").distinct().count()
    assert len(per) <= classes
    for c in per.values():
        assert abs(c - n / classes) <= 4 * math.sqrt(n / classes) + 1
    assert draws.select("draw_no").distinct().count() == n


def test_balanced_sample_negative_returns_all(spark, sf001):
    rows = P.balanced_sample(spark, sf001, n=-1)
    assert rows.filter("draw_no IS NOT NULL").count() == 0
    assert rows.count() == P.manifest(spark, sf001).filter("split = 'training'").count()


def test_random_split_shares(spark, sf001):
    from tessera.plans import qa
    parts = qa.random_split_rows(spark, sf001)
    n = parts.count()
    share = parts.filter("part = 'training'").count() / n
    assert abs(share - 0.7) <= 4 * math.sqrt(0.7 * 0.3 / n) + 1 / n
