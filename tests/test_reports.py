"""Reports and repairs checked against plain Python."""

import os
from collections import Counter, defaultdict

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tessera.functions.arrays import pad_left
from tessera.plans import  photos, qa, text_reports, vectors


def _rows(tables_dir, name):
    return pq.read_table(os.path.join(tables_dir, f"{name}.parquet")).to_pylist()


def test_question_type_baseline(spark, sf001):
    train, every = defaultdict(Counter), Counter()
    for r in _rows(sf001, "vqa_annotations"):
        if r["split"] == "train":
            train[r["question_type"]][r["multiple_choice_answer"]] += 1
            every[r["multiple_choice_answer"]] += 1
    best = lambda c: min(c, key=lambda a: (-c[a], a))
    n, right = Counter(), Counter()
    for r in _rows(sf001, "vqa_annotations"):
        if r["split"] == "val":
            kind = r["question_type"]
            n[kind] += 1
            right[kind] += r["multiple_choice_answer"] == best(train[kind] or every)
    got = {r["question_type"]: r for r in qa.question_type_baseline(spark, sf001).collect()}
    assert {k: (r["n_rows"], r["n_correct"]) for k, r in got.items()} == {k: (n[k], right[k]) for k in n}
    assert abs(next(iter(got.values()))["overall_accuracy"] - sum(right.values()) / sum(n.values())) < 1e-12


def test_duplicate_image_leaks(spark, sf001):
    content = {r["path"]: r["content"] for r in _rows(sf001, "photo_files")}
    groups = defaultdict(list)
    for r in photos.manifest(spark, sf001).collect():
        if content[r["path"]]:
            groups[content[r["path"]]].append(r)
    want = {(r["path"], len(g)) for g in groups.values() for r in g
            if len({x["split"] for x in g}) > 1 or len({x["label"] for x in g}) > 1}
    assert {(r["path"], r["n_copies"]) for r in photos.duplicate_image_leaks(spark, sf001).collect()} == want


def test_unknown_question_words(spark, sf001):
    known = {r["token"] for r in qa.question_vocabulary(spark, sf001).filter("frequency IS NOT NULL").collect()}
    rows = qa.unknown_question_words(spark, sf001).collect()
    assert rows and not known & {r["token"] for r in rows}
    assert all(r["n_devices"] <= r["n_questions"] <= r["n_uses"] for r in rows)


def test_saved_weights_scoring(spark, sf001):
    rows = vectors.saved_weights_scoring(spark, sf001).collect()
    assert rows and all(abs(sum(r["probabilities"]) - 1) < 1e-9 for r in rows)
    assert all(r["prediction"] == max(range(3), key=lambda k: r["probabilities"][k]) for r in rows)
    assert sum(r["prediction"] == r["label"] for r in rows) > len(rows) / 2


def test_padding_to_no_length(spark):
    row = spark.range(1).select(pad_left(F.array(F.lit(1), F.lit(2)), 0).alias("a")).first()
    assert row["a"] == []


def test_word_lines_are_in_rank_order_with_shuffled_joins(spark, sf0001, tmp_path):
    changed = {"spark.sql.adaptive.enabled": "false", "spark.sql.autoBroadcastJoinThreshold": "-1"}
    before = {k: spark.conf.get(k) for k in changed}
    try:
        for k, v in changed.items():
            spark.conf.set(k, v)
        text_reports.word_length_report(spark, sf0001, out_dir=str(tmp_path))
    finally:
        for k, v in before.items():
            spark.conf.set(k, v)
    lines = [line for part in sorted((tmp_path / "lines").glob("part-*")) for line in part.read_text().splitlines()]
    totals = [int(line.rstrip(")").rpartition(",")[2]) for line in lines]
    assert totals == sorted(totals, reverse=True) and len(totals) > 100


def test_dataset_is_rebuilt_when_its_table_grows(spark, sf0001, tmp_path):
    for name in ("vqa_questions", "vqa_annotations"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").filter("pos < 20").write.parquet(str(tmp_path / f"{name}.parquet"))
    few = qa.qa_dataset_build(spark, str(tmp_path)).count()
    for name in ("vqa_questions", "vqa_annotations"):
        (spark.read.parquet(f"{sf0001}/{name}.parquet").filter("pos >= 20")
         .write.mode("append").parquet(str(tmp_path / f"{name}.parquet")))
    assert qa.qa_dataset_build(spark, str(tmp_path)).count() > few
