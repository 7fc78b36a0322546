"""A softmax classifier over a bag of words and one vector, trained where the rows are.

Words are counted in hashed slots, so that the weights don't grow with the
vocabulary.  Passes over the examples are those of ``sequence.train``: every task
goes through its own rows in small batches and the tasks' weights are averaged.  A
step touches only the slots of its own words.  ``BagClassifier`` is the trained
model as a pipeline stage, which is saved and loaded with its pipeline.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.ml import Transformer
from pyspark.ml.functions import vector_to_array
from pyspark.ml.util import DefaultParamsWriter, MLReadable, MLReader, MLWritable, MLWriter
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tessera.operators import sequence as S

RATE = 0.1
#: Rows whose class scores a task holds at a time.
ROWS_AT_ONCE = 1024


def word_slots(words: str, slots: int) -> Column:
    """The slot of each word, from 1."""
    return F.transform(words, lambda word: F.pmod(F.hash(word), F.lit(slots)) + 1)


class BagModel:
    """Weights as named float32 arrays; row 0 of ``words`` stands for no word.
    Vectors are brought to mean 0 and deviation 1 first."""

    def __init__(self, weights: dict[str, np.ndarray]):
        self.weights = weights

    @classmethod
    def new(cls, slots: int, mean: np.ndarray, deviation: np.ndarray, n_classes: int, reg: float) -> BagModel:
        zeros = lambda *shape: np.zeros(shape, np.float32)
        scale = np.where(deviation > 0, 1 / np.where(deviation > 0, deviation, 1), 0)
        return cls({"words": zeros(slots + 1, n_classes), "vector": zeros(len(mean), n_classes), "prior": zeros(n_classes),
                    "mean": mean.astype(np.float32), "scale": scale.astype(np.float32), "reg": np.array([reg], np.float32)})

    def _inputs(self, slots: np.ndarray, vectors: np.ndarray):
        """The slots in use, each row's word counts in them, and the scaled vectors."""
        used, at = np.unique(slots, return_inverse=True)
        counts = np.zeros((len(slots), len(used)), np.float32)
        np.add.at(counts, (np.arange(len(slots))[:, None], at.reshape(slots.shape)), 1)
        return used[used > 0], counts[:, used > 0], (vectors - self.weights["mean"]) * self.weights["scale"]

    def _scores(self, used, counts, vectors):
        return counts @ self.weights["words"][used] + vectors @ self.weights["vector"] + self.weights["prior"]

    def scores(self, slots: np.ndarray, vectors: np.ndarray) -> np.ndarray:
        return self._scores(*self._inputs(slots, vectors))

    def descent(self) -> BagDescent:
        return BagDescent(self)


class BagDescent:
    """Steps sized by the sum of each weight's squared slopes so far."""
    batch = 128

    def __init__(self, model: BagModel, rate: float = RATE):
        self.model, self.rate = model, rate
        self.squares = {name: np.full_like(model.weights[name], 1e-4) for name in ("words", "vector", "prior")}

    def step(self, slots, vectors, classes) -> None:
        weights, reg = self.model.weights, self.model.weights["reg"][0]
        used, counts, vectors = self.model._inputs(slots, vectors)
        chance = self.model._scores(used, counts, vectors)
        chance -= chance.max(axis=1, keepdims=True)
        np.exp(chance, out=chance)
        chance /= chance.sum(axis=1, keepdims=True)
        chance[np.arange(len(classes)), classes] -= 1
        chance /= len(classes)
        # A word's weights shrink as often as it occurs.
        shares = (counts > 0).mean(axis=0, dtype=np.float32)[:, None]
        self._move("words", used, counts.T @ chance + reg * shares * weights["words"][used])
        self._move("vector", slice(None), vectors.T @ chance + reg * weights["vector"])
        self._move("prior", slice(None), chance.sum(axis=0))

    def _move(self, name: str, rows, slope: np.ndarray) -> None:
        squares = self.squares[name][rows] + slope ** 2
        self.squares[name][rows] = squares
        self.model.weights[name][rows] -= self.rate * slope / np.sqrt(squares)


def _padded(slots: pd.Series) -> np.ndarray:
    """Word slots as a matrix, filled up with 0."""
    out = np.zeros((len(slots), max(map(len, slots), default=0)), np.int32)
    for row, own in zip(out, slots):
        row[:len(own)] = own
    return out


class BagClassifier(Transformer, MLWritable, MLReadable):
    """Adds ``prediction``, the class with the best score, to rows with
    ``words`` (array of strings) and ``emb`` (vector)."""

    def __init__(self, model: BagModel):
        super().__init__()
        self.model = model

    def _transform(self, dataset: DataFrame) -> DataFrame:
        shared = dataset.sparkSession.sparkContext.broadcast(self.model.weights)

        def choose(slots: pd.Series, vectors: pd.Series) -> pd.Series:
            own = BagModel(shared.value)
            best = [own.scores(_padded(slots[at:at + ROWS_AT_ONCE]), np.stack(vectors[at:at + ROWS_AT_ONCE].to_list())).argmax(axis=1)
                    for at in range(0, len(slots), ROWS_AT_ONCE)]
            return pd.Series(np.concatenate(best) if best else [], dtype="float64")

        slots = word_slots("words", len(self.model.weights["words"]) - 1)
        return dataset.withColumn("prediction", F.pandas_udf(choose, "double")(slots, vector_to_array("emb", "float32")))

    def write(self) -> MLWriter:
        return _Writer(self)

    @classmethod
    def read(cls) -> MLReader:
        return _Reader()


class _Writer(MLWriter):
    def __init__(self, stage: BagClassifier):
        super().__init__()
        self.stage = stage

    def saveImpl(self, path: str) -> None:
        DefaultParamsWriter.saveMetadata(self.stage, path, self.sparkSession)
        S.save_model(self.sparkSession, self.stage.model, 0, f"{path}/weights")


class _Reader(MLReader):
    def load(self, path: str) -> BagClassifier:
        return BagClassifier(BagModel(S.load_weights(self.sparkSession, f"{path}/weights")[0]))
