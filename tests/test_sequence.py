"""The recurrent classifier: slopes, word order, resuming and reloading.

All questions here are made up for the tests."""

import os

import numpy as np
import pytest

from tessera.operators import sequence as S
from tessera.plans import qa


@pytest.fixture(scope="module")
def ordered(spark):
    """Every question twice: as it is (class 0) and backwards (class 1)."""
    draw = np.random.default_rng(3)
    rows = []
    for i in range(3000):
        words = [int(draw.integers(1, 6)), *map(int, draw.integers(6, 60, draw.integers(2, 9)))]
        vector = draw.uniform(0, 3, 8).tolist()
        rows += [(2 * i + k, [0] * (10 - len(words)) + words[::step], vector, k) for k, step in enumerate((1, -1))]
    return spark.createDataFrame(rows, "pos long, question_ids array<int>, embedding array<float>, answer_id int")


def test_slopes_equal_differences():
    draw = np.random.default_rng(1)
    model = S.SequenceModel.new(9, 4, 3)
    model.weights = {k: w.astype(np.float64) for k, w in model.weights.items()}
    ids = np.array([[0, 0, 1, 5], [0, 3, 3, 9], [0, 0, 0, 0]])
    example = ids, draw.uniform(0, 1, (3, 4)), np.array([0, 2, 1])
    _, slopes = model.slopes(*example)
    for name, slope in slopes.items():
        at = np.unravel_index(np.abs(slope).argmax(), slope.shape)
        ends = []
        for move in (1e-5, -2e-5):
            model.weights[name][at] += move
            ends.append(model.slopes(*example)[0])
        model.weights[name][at] += 1e-5
        assert slope[at] == pytest.approx((ends[0] - ends[1]) / 2e-5, rel=1e-2)


def test_word_order_is_learned(spark, ordered):
    train, held_out = ordered.filter("pos < 5200"), ordered.filter("pos >= 5200")
    model = S.train(train, S.SequenceModel.new(60, 8, 2), "pos", range(4))
    right = S.classify(held_out, model, ["pos", "answer_id"]).filter("prediction = answer_id").count()
    assert right >= 0.9 * held_out.count()


def test_no_examples_leave_the_model_alone(spark, ordered):
    model = S.SequenceModel.new(60, 8, 2)
    assert S.train(ordered.limit(0), model, "pos", range(1)) is model
    assert S.classify(ordered.limit(0), model, ["pos"]).count() == 0


def test_resumed_and_reloaded_models_predict_the_same(spark, sf001, tmp_path):
    rows = lambda df: sorted(map(tuple, df.collect()))
    whole, part = str(tmp_path / "whole"), str(tmp_path / "part")
    want = rows(qa.question_sequence_model(spark, sf001, passes=2, out_dir=whole))
    qa.question_sequence_model(spark, sf001, passes=1, out_dir=part)
    assert rows(qa.question_sequence_model(spark, sf001, passes=2, resume_from=f"{part}/pass-1", out_dir=part)) == want
    model, passes = S.load_model(spark, f"{whole}/pass-2/weights")
    val = spark.read.parquet(f"{whole}/examples").filter("split = 'val'")
    assert passes == 2 and rows(S.classify(val, model, ["pos", "answer_id"])) == want
    assert {"answer_vocabulary", "question_vocabulary", "weights"} <= set(os.listdir(f"{whole}/pass-1"))


def test_answers_nearly_reach_the_type_baseline(spark, sf01):
    got = qa.question_sequence_model(spark, sf01)
    bar = qa.question_type_baseline(spark, sf01).first()["overall_accuracy"]
    assert got.filter("prediction = answer_id").count() >= 0.85 * bar * got.count()
