"""The classifier over a bag of words and a vector: learning, saving and loading.

All questions here are made up for the tests."""

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector

from tessera.operators import bag_classifier as B
from tessera.operators import qa as Q
from tessera.operators import sequence as S


def test_words_and_vectors_are_learned_and_a_saved_model_predicts_the_same(spark, tmp_path):
    draw = np.random.default_rng(5)
    rows = []
    for i in range(2000):
        word, side = int(draw.integers(0, 2)), int(draw.integers(0, 2))
        words = [("many", "where")[word], *(f"w{n}" for n in draw.integers(0, 30, draw.integers(0, 5)))]
        rows.append((i, words, (draw.normal(0, 0.1, 3) + side).tolist(), 2 * word + side))
    frame = spark.createDataFrame(rows, "pos long, words array<string>, embedding array<float>, answer_id int")
    slots = frame.withColumn("slots", B.word_slots("words", 64)).withColumn("slots", Q.pad_ids("slots", 5))
    start = B.BagModel.new(64, np.full(3, 0.5), np.full(3, 0.5), 4, 0.001)
    model = PipelineModel([B.BagClassifier(S.train(slots.filter("pos < 1500"), start, "pos", range(5), ids="slots"))])
    asked = frame.filter("pos >= 1500").union(spark.createDataFrame([(2000, [], [1.0] * 3, 1)], frame.schema)).withColumn(
        "emb", array_to_vector("embedding"))
    found = model.transform(asked).select("pos", "answer_id", "prediction").collect()
    assert len(found) == 501 and sum(r["prediction"] == r["answer_id"] for r in found) >= 0.95 * 501
    model.write().overwrite().save(str(tmp_path / "model"))
    loaded = PipelineModel.load(str(tmp_path / "model"))
    assert sorted(loaded.transform(asked).select("pos", "answer_id", "prediction").collect()) == sorted(found)
