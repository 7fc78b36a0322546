"""Toxicity grades by cumulative-link ordinal regression.

One weight vector over sparse word features is shared by all ordered
thresholds: P(grade > j) = sigmoid(w.x - threshold_j).  The expected severity
is the sum of these probabilities.

A feature is the presence of a word; its value is how much commoner the word is
among graded texts (log ratio).  The model is fitted on a hash-chosen sample of
about ``sample_rows`` labelled texts; every text is read and scored whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.spans import blocks, byte_class, runs, span_hashes, utf8, without
from tessera.tables import read_table

SAMPLE_ROWS = 12000
FEATURES = 1000
GRADES = 4
_WORD = byte_class((0x61, 0x7A), (0x80, 0xFF))


def word_hashes(texts: list[bytes]) -> list[np.ndarray]:
    """The hashes of every text's words (runs of letters, ASCII case ignored)."""
    out = []
    for low, high in blocks(texts):
        part = texts[low:high]
        data = np.frombuffer(b"\n".join(part).lower(), np.uint8)
        starts, ends = runs(data, _WORD)
        begins = np.cumsum([0] + [len(t) + 1 for t in part])
        out += np.split(span_hashes(data, starts, ends), np.searchsorted(starts, begins[1:-1]))
    return out


class OrdinalModel:
    """Word weights and ascending thresholds."""

    def __init__(self, words: list[np.ndarray], toxic: np.ndarray, steps: int = 400):
        """``words``: the word hashes of each text; ``toxic``: its 0/1 label.

        Labelled texts say only whether they are toxic.  Toxic ones are graded
        1 to 3 by thirds of the share of words that mark toxic texts."""
        self.vocabulary, self.weights = np.zeros(0, np.uint64), np.zeros(0)
        self.thresholds = np.full(GRADES - 1, np.inf)
        if not toxic.any() or toxic.all():
            self.thresholds[:] = -np.inf if len(toxic) and toxic.all() else np.inf
            return
        once = [np.unique(w) for w in words]
        seen, at = np.unique(np.concatenate(once), return_inverse=True)
        owner = np.repeat(np.arange(len(once)), [len(w) for w in once])
        bad = np.bincount(at, toxic[owner], minlength=len(seen))
        good = np.bincount(at, minlength=len(seen)) - bad
        ratio = np.log((bad + 0.5) / (toxic.sum() + 1)) - np.log((good + 0.5) / ((~toxic).sum() + 1))
        evidence = np.abs(ratio) * np.sqrt(bad + good) * (bad + good >= 3)
        chosen = np.sort(np.argsort(-evidence, kind="stable")[:FEATURES])
        self.vocabulary, value = seen[chosen], ratio[chosen]
        x = np.zeros((len(words), len(chosen)), dtype=np.float32)
        slot = np.searchsorted(chosen, at)
        kept = chosen[np.minimum(slot, len(chosen) - 1)] == at
        x[owner[kept], slot[kept]] = value[slot[kept]]

        marks = self.vocabulary[value > 2]
        share = np.array([np.isin(w, marks).mean() if len(w) else 0.0 for w in words])
        cuts = np.quantile(share[toxic], [1 / 3, 2 / 3])
        grade = np.where(toxic, 1 + (share[:, None] > cuts).sum(axis=1), 0)
        above = (grade[:, None] > np.arange(GRADES - 1)).astype(np.float32)
        self._fit(x, value, above, steps)

    def _fit(self, x, value, above, steps):
        """Adam on the mean loss of all thresholds with a light ridge."""
        share = above.mean(axis=0)
        params = np.concatenate([np.zeros(x.shape[1]), np.log((1 - share + 1e-3) / (share + 1e-3))])
        mean, square = np.zeros_like(params), np.zeros_like(params)
        for t in range(1, steps + 1):
            w, cuts = params[:x.shape[1]], params[x.shape[1]:]
            chance = 1 / (1 + np.exp(np.clip(cuts - (x @ w.astype(np.float32))[:, None], -30, 30)))
            error = (chance - above) / len(x)
            slope = np.concatenate([x.T @ error.sum(axis=1).astype(np.float32) + 1e-4 * w, -error.sum(axis=0)])
            mean, square = 0.9 * mean + 0.1 * slope, 0.99 * square + 0.01 * slope ** 2
            params -= 0.05 * mean / (1 - 0.9 ** t) / (np.sqrt(square / (1 - 0.99 ** t)) + 1e-8)
            params[x.shape[1]:] = np.maximum.accumulate(params[x.shape[1]:])
        self.weights, self.thresholds = params[:x.shape[1]] * value, params[x.shape[1]:]

    def exceed(self, texts: list[bytes]) -> np.ndarray:
        """Per text the probability of a grade above 0, above 1, ..."""
        score = np.zeros(len(texts))
        if len(self.vocabulary):
            for i, words in enumerate(word_hashes(texts)):
                at = np.minimum(np.searchsorted(self.vocabulary, words), len(self.vocabulary) - 1)
                score[i] = self.weights[np.unique(at[self.vocabulary[at] == words])].sum()
        return 1 / (1 + np.exp(np.clip(self.thresholds - score[:, None], -30, 30)))


def fit_toxicity(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text", toxic: str = "toxic",
                 sample_rows: int = SAMPLE_ROWS) -> OrdinalModel:
    """Fit on the texts of labelled keys; null keys, texts and labels are left out.

    The sample is drawn from the labels by key, so it is small enough to be
    broadcast and no text is shuffled."""
    marks = labels.select(F.col(key).alias("key"), (F.col(toxic) > 0).alias("toxic")).dropna()
    share = min(1.0, sample_rows / max(1, marks.count()))
    drawn = marks.filter(F.pmod(F.xxhash64("key", F.lit(3)), F.lit(1 << 30)) / F.lit(1 << 30) < share)
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).dropna()

    def words(batches):
        for batch in batches:
            yield pa.RecordBatch.from_pydict({"toxic": batch.column("toxic"), "words": pa.array(
                [np.unique(w).tobytes() for w in word_hashes(utf8(batch.column("text")))], pa.binary())})

    sample = (texts.join(F.broadcast(drawn), "key").select("text", "toxic")
              .mapInArrow(words, "toxic boolean, words binary").orderBy("words", "toxic").toArrow())
    return OrdinalModel([np.frombuffer(w, np.uint64) for w in sample["words"].to_pylist()],
                        np.array(sample["toxic"].to_pylist(), dtype=bool))


def grade_toxicity(docs: DataFrame, model: OrdinalModel, text: str = "text") -> DataFrame:
    """Add ``grade`` (0 to 3, the median of the predicted distribution),
    ``severity`` (its mean) and ``toxic`` (grade above 0).

    A null or empty text has no words and gets the base rates' severity.  Input
    columns of these names are replaced."""
    plain = without(docs, "grade", "severity", "toxic")
    kept, shared = plain.columns, docs.sparkSession.sparkContext.broadcast(model)

    def grade(batches):
        for batch in batches:
            above = shared.value.exceed(utf8(batch.column(text)))
            grades = (above > 0.5).sum(axis=1).astype(np.int32)
            yield pa.RecordBatch.from_pydict({c: batch.column(c) for c in kept} | {
                "grade": pa.array(grades), "severity": pa.array(above.sum(axis=1)), "toxic": pa.array(grades > 0)})

    return plain.mapInArrow(grade, T.StructType([
        *plain.schema.fields, T.StructField("grade", T.IntegerType()), T.StructField("severity", T.DoubleType()),
        T.StructField("toxic", T.BooleanType())]))


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity grade and expected severity of every document."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    labels = read_table(spark, tables_dir, "labels").select("doc_id", "toxic")
    return grade_toxicity(docs, fit_toxicity(docs, labels)).drop("text")
