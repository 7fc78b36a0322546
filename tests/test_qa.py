import pytest
from pyspark.sql import functions as F

from tessera.operators import qa as Q
from tessera.plans import qa as P
from tests.oracle import assert_same

CASES = [
    (P.qa_pairs, P.QA_PAIRS_SQL),
    (P.answer_vocabulary, P.ANSWER_VOCABULARY_SQL),
    (P.question_tokens, P.QUESTION_TOKENS_SQL),
    (P.question_vocabulary, P.QUESTION_VOCABULARY_SQL),
    (P.qa_dataset_build, P.QA_DATASET_BUILD_SQL),
    (P.batch_assignment, P.BATCH_ASSIGNMENT_SQL),
    (P.distinct_qa_images, P.DISTINCT_QA_IMAGES_SQL),
    (P.answer_coverage, P.ANSWER_COVERAGE_SQL),
    (P.embedding_cache_gaps, P.EMBEDDING_CACHE_GAPS_SQL),
    (P.vector_summary, P.VECTOR_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
@pytest.mark.parametrize("where", ["sf001", "odd_dir"])
def test_matches_sql(spark, request, where, job, sql):
    tables = request.getfixturevalue(where)
    assert_same(job(spark, tables), tables, sql)


def test_answer_vocabulary_hand_worked(spark):
    answers = spark.createDataFrame([(a,) for a in ["yes"] * 3 + ["no"] * 2 + ["blue"] * 2 + ["red"]],
                                    "answer string")
    got = {r["answer"]: r["answer_id"] for r in Q.answer_vocabulary(answers, "answer", 3).collect()}
    assert got == {"yes": 0, "blue": 1, "UNK": 2}


def test_padding_hand_worked(spark):
    df = spark.createDataFrame([(1, [5, 6]), (2, [1, 2, 3, 4, 5]), (3, [])], "k int, ids array<int>")
    got = {r["k"]: r["p"] for r in df.select("k", Q.pad_ids("ids", 4).alias("p")).collect()}
    assert got == {1: [0, 0, 5, 6], 2: [2, 3, 4, 5], 3: [0, 0, 0, 0]}


def test_tokens_keep_unicode(spark):
    from tessera.functions.text import regex_tokens
    df = spark.createDataFrame([("Is the café open?",), (None,)], "q string")
    got = [r["t"] for r in df.select(regex_tokens("q").alias("t")).collect()]
    assert got == [["Is", "the", "café", "open"], []]


def test_strict_attach_fails_and_lenient_quarantines(spark, sf001):
    with pytest.raises(P.MissingEmbeddingError):
        P.attach_features(spark, sf001, strict=True)
    rows = P.attach_features(spark, sf001, strict=False)
    assert rows.filter("embedding IS NULL OR size(embedding) <> 128").count() == 0
    assert rows.count() < P.qa_dataset_build(spark, sf001).count()


def test_answer_model_beats_majority(spark, sf001):
    pred = P.qa_answer_model(spark, sf001)
    n = pred.count()
    acc = pred.agg(F.avg((F.col("prediction") == F.col("answer_id")).cast("double"))).first()[0]
    top = pred.groupBy("answer_id").count().agg(F.max("count")).first()[0]
    assert n > 0 and acc >= top / n


def test_examples_do_not_pass_through_the_driver(spark, sf001, capsys):
    for rows in (P.qa_pairs(spark, sf001), P.attach_features(spark, sf001, strict=False)):
        rows.explain()
        plan = capsys.readouterr().out
        assert "SortMergeJoin" in plan and "Broadcast" not in plan
