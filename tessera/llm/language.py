"""Language identification with error-correcting output codes.

Every language has a codeword of +1 and -1.  One binary classifier per
position, over hashed letter n-grams, predicts that bit; a text gets the
language whose codeword is nearest, where each position's loss counts by how
reliable its classifier is.  Two codewords about equally near mark the
prediction as ambiguous.

The classifiers are fitted on a hash-chosen sample of about ``sample_rows``
labelled texts, spread evenly over the languages; every text is read whole.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.spans import blocks, utf8, without
from tessera.tables import read_table

FEATURES = 2048
SAMPLE_ROWS = 4000
UNDETERMINED = "und"
#: Least lead in probability over the runner-up for a clear prediction.
CLEAR_LEAD = 0.1

#: Letters keep their (lower-case) byte, everything else becomes a space.
_LETTERS = np.full(256, 0x20, dtype=np.uint8)
_LETTERS[0x61:0x7B] = _LETTERS[0x41:0x5B] = np.arange(0x61, 0x7B)
_LETTERS[0x80:] = np.arange(0x80, 0x100)


def profiles(texts: list[bytes]) -> np.ndarray:
    """Per text the square roots of its shares of hashed 1- to 4-grams."""
    out = np.zeros((len(texts), FEATURES), dtype=np.float32)
    for low, high in blocks(texts):
        for first in range(low, high, 256):
            part = texts[first:min(high, first + 256)]
            data = _LETTERS[np.frombuffer(b"\n".join(part), np.uint8)].astype(np.uint32)
            doc = np.repeat(np.arange(len(part), dtype=np.int64), [len(t) + 1 for t in part])[:len(data)]
            keep = np.ones(len(data), dtype=bool)
            keep[1:] = (data[1:] != 0x20) | (data[:-1] != 0x20) | (doc[1:] != doc[:-1])
            data, doc = data[keep], doc[keep]
            counts = np.zeros(len(part) * FEATURES, dtype=np.float64)
            gram = np.zeros(len(data), dtype=np.uint32)
            for n in range(1, 5):
                if len(data) < n:
                    break
                gram = gram[:len(data) - n + 1] * np.uint32(257) + data[n - 1:]
                inside = doc[:len(gram)] == doc[n - 1:]
                slot = (gram * np.uint32(2654435769)) >> np.uint32(32 - FEATURES.bit_length() + 1)
                counts += np.bincount((doc[:len(gram)] * FEATURES + slot)[inside], minlength=len(counts))
            counts = counts.reshape(len(part), FEATURES)
            total = np.maximum(counts.sum(axis=1, keepdims=True), 1)
            out[first:first + len(part)] = np.sqrt(counts / total)
    return out


def codewords(n_classes: int, seed: int = 7) -> np.ndarray:
    """n_classes rows of +1/-1: of many random codes the one whose two nearest
    rows are farthest apart."""
    if n_classes < 2:
        return np.ones((n_classes, 1))
    rng, length = np.random.default_rng(seed), max(7, 4 * int(np.ceil(np.log2(n_classes))) + 3)
    best, best_gap = None, -1
    for _ in range(500):
        code = rng.choice([-1.0, 1.0], size=(n_classes, length))
        flat = np.abs(code.sum(axis=0)) == n_classes
        code[0, flat] *= -1
        gap = ((length - code @ code.T) / 2 + length * np.eye(n_classes)).min()
        if gap > best_gap:
            best, best_gap = code, gap
    return best


class CodeClassifier:
    """Binary logistic classifiers for the bits of language codewords."""

    def __init__(self, languages: list[str], x: np.ndarray, y: np.ndarray, steps: int = 300):
        """``y`` holds indexes into ``languages``."""
        self.languages, self.code = languages, codewords(len(languages))
        self.weights = np.zeros((FEATURES + 1, self.code.shape[1]), dtype=np.float32)
        self.trust = np.ones(self.code.shape[1])
        if len(languages) < 2:
            return
        x = np.hstack([x, np.ones((len(x), 1), np.float32)])
        target = self.code[y].astype(np.float32)
        share = (1 / np.bincount(y, minlength=len(languages)))[y][:, None].astype(np.float32) / len(languages)
        momentum = np.zeros_like(self.weights)
        for _ in range(steps):
            ahead = self.weights + 0.9 * momentum
            pull = share * target / (1 + np.exp(np.clip(target * (x @ ahead), -30, 30)))
            momentum = 0.9 * momentum + 20.0 * (x.T @ pull - 1e-5 * ahead)
            self.weights = self.weights + momentum
        right = (share * (np.sign(x @ self.weights) == target)).sum(axis=0)
        self.trust = np.maximum(2 * right - 1, 0.01)
        self.trust *= len(self.trust) / self.trust.sum()

    def predict(self, texts: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Language, its probability, and whether two languages are about as near."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts)), np.ones(len(texts), bool)
        margin = profiles(texts) @ self.weights[:-1] + self.weights[-1]
        loss = (self.trust * np.logaddexp(0, -margin[:, None, :] * self.code)).sum(axis=2)
        chance = np.exp(loss.min(axis=1, keepdims=True) - loss)
        chance /= chance.sum(axis=1, keepdims=True)
        first = chance.argmax(axis=1)
        score = chance[np.arange(len(texts)), first]
        chance[np.arange(len(texts)), first] = 0
        lettered = np.array([_has_letter(t) for t in texts], dtype=bool)
        names = [self.languages[k] if ok else UNDETERMINED for k, ok in zip(first, lettered)]
        unclear = ~lettered | (score - chance.max(axis=1) < CLEAR_LEAD)
        return names, np.where(lettered, score, 0.0), unclear


def _has_letter(text: bytes) -> bool:
    lowered = text.lower()
    return lowered != text.upper() or any(c.isalpha() for c in text.decode("utf-8", "replace"))


def fit_languages(docs: DataFrame, text: str = "text", lang: str = "lang",
                  sample_rows: int = SAMPLE_ROWS) -> CodeClassifier:
    """Fit on the labelled rows of ``docs``; rows without text or label are left out."""
    # Drawn by the whole row, so that copies of one text are not all taken together.
    draw = F.pmod(F.xxhash64(*docs.columns, F.lit(1)), F.lit(1 << 30)) / F.lit(1 << 30)
    labelled = docs.select(F.col(text).alias("text"), F.col(lang).alias("lang"), draw.alias("draw")).filter(
        F.col("text").isNotNull() & F.col("lang").isNotNull())
    counts = {r["lang"]: r["count"] for r in labelled.groupBy("lang").count().collect()}
    languages = sorted(counts)
    if not languages:
        return CodeClassifier([], np.zeros((0, FEATURES)), np.zeros(0, int))
    each = sample_rows / len(languages)
    share = F.create_map(*[F.lit(v) for k in languages for v in (k, min(1.0, each / counts[k]))])

    def profile(batches):
        for batch in batches:
            rows = profiles(utf8(batch.column("text"))).astype(np.float16)
            yield pa.RecordBatch.from_pydict({
                "lang": batch.column("lang"), "profile": pa.array([r.tobytes() for r in rows], pa.binary())})

    sample = labelled.filter(F.col("draw") < share[F.col("lang")]).select("text", "lang").mapInArrow(profile, "lang string, profile binary")
    rows = sample.orderBy("lang", "profile").toArrow()
    x = np.frombuffer(b"".join(rows["profile"].to_pylist()), np.float16).reshape(-1, FEATURES)
    y = np.array([languages.index(v) for v in rows["lang"].to_pylist()], dtype=int)
    seen = sorted(set(y.tolist()))
    return CodeClassifier([languages[k] for k in seen], x.astype(np.float32), np.searchsorted(seen, y))


def identify_language(docs: DataFrame, model: CodeClassifier, text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``lang_score`` (0 to 1) and ``lang_unclear``.

    A null text or one without a letter is ``und`` with score 0.  Input columns
    of these names are replaced; a row's prediction depends on its text alone."""
    plain = without(docs, "lang_pred", "lang_score", "lang_unclear")
    kept, shared = plain.columns, docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches):
        for batch in batches:
            names, score, unclear = shared.value.predict(utf8(batch.column(text)))
            yield pa.RecordBatch.from_pydict(
                {c: batch.column(c) for c in kept}
                | {"lang_pred": pa.array(names, pa.string()), "lang_score": pa.array(score, pa.float64()),
                   "lang_unclear": pa.array(unclear)})

    return plain.mapInArrow(predict, T.StructType([
        *plain.schema.fields, T.StructField("lang_pred", T.StringType()),
        T.StructField("lang_score", T.DoubleType()), T.StructField("lang_unclear", T.BooleanType())]))


def fold(key: str, folds: int, held: int) -> Column:
    """Whether crc32 of the key as text falls in the held-out fold; false for null."""
    return F.coalesce(F.crc32(F.col(key).cast("string").cast("binary")) % folds == held, F.lit(False))


def document_languages(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The language of every document, learned outside the held-out quarter."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_languages(docs.filter(~fold("doc_id", 4, 2)))
    found = identify_language(docs.select("doc_id", fold("doc_id", 4, 2).alias("held_out"), "text"), model)
    return found.select("doc_id", "held_out", "lang_pred", F.col("lang_score").alias("score"),
                        F.col("lang_unclear").alias("ambiguous"))
