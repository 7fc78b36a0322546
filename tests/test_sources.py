import json

from tessera.operators.qa import pair_questions_answers, union_splits
from tessera.sources.text import read_qa_json, read_text_lines


def test_text_lines(spark, tmp_path):
    (tmp_path / "a.txt").write_text("to be to Be\nsecond line\n")
    rows = read_text_lines(spark, str(tmp_path)).collect()
    assert sorted(r["text"] for r in rows) == ["second line", "to be to Be"]
    assert all(r["path"].endswith("a.txt") for r in rows)


def test_whole_file_qa_json_keeps_positions(spark, tmp_path):
    # made-up question and annotation documents for the test
    q = {"questions": [{"question": "What is it?", "question_id": 1, "image_id": 9},
                       {"question": "Is it red?", "question_id": 2, "image_id": 9}]}
    a = {"annotations": [{"multiple_choice_answer": "cat", "question_id": 1, "image_id": 9},
                         {"multiple_choice_answer": "yes", "question_id": 2, "image_id": 9}]}
    (tmp_path / "q.json").write_text(json.dumps(q, indent=2))
    (tmp_path / "a.json").write_text(json.dumps(a, indent=2))
    qs = read_qa_json(spark, str(tmp_path / "q.json"), "questions", "train")
    an = read_qa_json(spark, str(tmp_path / "a.json"), "annotations", "train")
    pairs = {r["pos"]: (r["question"], r["answer"]) for r in pair_questions_answers(qs, an).collect()}
    assert pairs == {0: ("What is it?", "cat"), 1: ("Is it red?", "yes")}


def test_union_splits_keeps_duplicates(spark):
    df = spark.createDataFrame([(1,), (1,)], "x int")
    out = union_splits(train=df, val=df)
    assert sorted((r["split"], r["x"]) for r in out.collect()) == [
        ("train", 1), ("train", 1), ("val", 1), ("val", 1)]


def test_assemble_with_bias(spark):
    from tessera.functions.arrays import assemble
    df = spark.createDataFrame([(2.0, 3)], "a double, b int")
    assert df.select(assemble(["a", "b"], bias=True).alias("v")).first()["v"] == [1.0, 2.0, 3.0]
