"""Vector compression by a codebook per part, on integer components.

Components become whole numbers, of which each dimension has few distinct ones.
So a block of vectors is held as a dictionary of values and a column of codes
per dimension.  The squared difference of every dictionary value to every
codebook entry is tabulated once; the distances of all parts are then sums of
table rows picked by the codes.  All arithmetic is on integers, so results do
not depend on how rows are spread over tasks.

Tasks return sums and counts per codebook entry, never vectors: what reaches
the driver has the size of the codebooks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.spans import slices
from tessera.plans.common import output_dir, write_parquet
from tessera.tables import read_table

SCALE, PARTS, ENTRIES, ROUNDS = 256, 16, 64, 2
#: Greatest whole component, so that no sum of squares leaves 64 bits.
LARGEST = 1 << 24
BLOCK = 4096
#: Labels with more than this share of all rows are joined by broadcast; there are at most its inverse.
HOT_SHARE = 0.001


def part_distances(vectors: np.ndarray, books: np.ndarray) -> Iterator[np.ndarray]:
    """For each part in turn, the squared distances of all vectors (rows of
    whole numbers) to all entries of ``books`` (part, entry, component)."""
    n_parts, n_entries, width = books.shape
    for part in range(n_parts):
        distances = np.zeros((len(vectors), n_entries), dtype=np.int64)
        for at in range(width):
            values, codes = np.unique(vectors[:, part * width + at], return_inverse=True)
            table = (values[:, None] - books[part, :, at]) ** 2
            distances += table[codes]
        yield distances


def assign_parts(vectors: np.ndarray, books: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The nearest entry of every part (vector, part), ties to the lower index,
    and each vector's squared distance to its entries, summed over parts."""
    codes = np.empty((len(vectors), len(books)), dtype=np.int64)
    error = np.zeros(len(vectors), dtype=np.int64)
    for part, distances in enumerate(part_distances(vectors, books)):
        codes[:, part] = distances.argmin(axis=1)
        error += distances.min(axis=1)
    return codes, error


def _matrix(column: pa.Array, size: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(-1, size)


def refine_codebooks(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """One round: every entry becomes the rounded-down mean of its parts."""
    n_parts, n_entries, width = books.shape
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def add_up(batches):
        books = shared.value
        sums = np.zeros((n_parts * n_entries, width), dtype=np.int64)
        counts = np.zeros(n_parts * n_entries, dtype=np.int64)
        for batch in slices(batches, BLOCK):
            whole = _matrix(batch.column("whole"), n_parts * width)
            slots = assign_parts(whole, books)[0] + np.arange(n_parts) * n_entries
            counts += np.bincount(slots.ravel(), minlength=len(counts))
            np.add.at(sums, slots.ravel(), whole.reshape(-1, width))
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array(used), pa.array(counts[used]), pa.array(sums[used].tolist(), pa.list_(pa.int64()))], ["slot", "n", "sums"])

    added = vectors.select("whole").mapInArrow(add_up, "slot long, n long, sums array<long>").groupBy("slot").agg(
        F.sum("n"), *[F.sum(F.col("sums")[i]) for i in range(width)]).collect()
    new = books.reshape(-1, width).copy()
    for slot, n, *sums in added:
        new[slot] = [s // n for s in sums]
    return new.reshape(books.shape)


def _whole(vector: str):
    return F.transform(F.col(vector).cast("array<double>"), lambda x: F.floor(x * SCALE))


def whole_vectors(df: DataFrame, vector: str) -> DataFrame:
    """Rows whose vector has only finite components, with ``whole``: the
    components times ``SCALE``, rounded down.  Vectors that are null or empty,
    or reach ``LARGEST``, go."""
    usable = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < LARGEST / SCALE))
    return df.filter(F.coalesce(usable & (F.size(vector) > 0), F.lit(False))).withColumn("whole", _whole(vector))


def fit_codebooks(vectors: DataFrame, key: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> np.ndarray:
    """Codebooks (part, entry, component) for vectors of one length that
    ``parts`` divides, starting from those with the smallest keys."""
    first = np.array([r["whole"] for r in vectors.orderBy(key, "whole").select("whole").limit(entries).collect()], dtype=np.int64)
    books = first.reshape(len(first), parts, -1).transpose(1, 0, 2)
    for _ in range(rounds):
        books = refine_codebooks(vectors, books)
    return books


def encode_vectors(vectors: DataFrame, books: np.ndarray, key: str, label: str) -> DataFrame:
    """``key``, ``label``, ``codes`` (array<int>, one entry per part) and
    ``error`` (squared distance to the encoded vector)."""
    shared = vectors.sparkSession.sparkContext.broadcast(books)

    def encode(batches):
        books = shared.value
        for batch in slices(batches, BLOCK):
            codes, error = assign_parts(_matrix(batch.column("whole"), books.shape[0] * books.shape[2]), books)
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), batch.column("label"), pa.array(codes.tolist(), pa.list_(pa.int32())), pa.array(error)],
                ["key", "label", "codes", "error"])

    types = {c: vectors.schema[c].dataType.simpleString() for c in (key, label)}
    coded = vectors.select(F.col(key).alias("key"), F.col(label).alias("label"), "whole").mapInArrow(
        encode, f"key {types[key]}, label {types[label]}, codes array<int>, error long")
    return coded.withColumnsRenamed({"key": key, "label": label})


def with_group_total(df: DataFrame, group: str, value: str, total: str) -> DataFrame:
    """Add the sum of ``value`` over rows of equal ``group``, nulls together.

    Totals of groups that hold a large share of the rows, of which there can
    only be few, are broadcast; the rest are joined.  ``df`` is read twice."""
    sums = df.groupBy(F.col(group).alias("_group")).agg(F.sum(value).alias(total), F.count(F.lit(1)).alias("_n"))
    sums = write_parquet(sums, f"{output_dir(df.sparkSession, 'group-totals')}/sums")
    least = (sums.agg(F.sum("_n")).first()[0] or 0) * HOT_SHARE
    hot = F.broadcast(sums.filter(F.col("_n") > least).drop("_n"))
    rest = sums.filter(F.col("_n") <= least).drop("_n")
    same = F.col(group).eqNullSafe(F.col("_group"))
    return df.join(hot, same).union(df.join(hot, same, "left_anti").join(rest, same)).drop("_group")


def compress_vectors(df: DataFrame, key: str = "vec_id", vector: str = "embedding", label: str = "label",
                     parts: int = PARTS) -> tuple[DataFrame, dict[int, np.ndarray]]:
    """The codes of all usable vectors (see ``encode_vectors``) and the
    codebooks by vector length.

    Each length has codebooks of its own, over components padded with zeros to a
    multiple of ``parts``.  Repeated rows are encoded each.  Without usable
    vectors there are no codebooks and no rows."""
    folder = output_dir(df.sparkSession, "vector-codes")
    narrow = whole_vectors(df.select(key, label, vector), vector).select(key, label, "whole")
    size = F.size("whole")
    padded = F.concat("whole", F.array_repeat(F.lit(0).cast("long"), F.pmod(-size, F.lit(parts))))
    whole = write_parquet(narrow.select(key, label, size.alias("size"), padded.alias("whole")), f"{folder}/whole")
    books, coded = {}, None
    for size in sorted(r["size"] for r in whole.select("size").distinct().collect()):
        group = whole.filter(F.col("size") == size)
        books[size] = fit_codebooks(group, key, parts)
        part = encode_vectors(group, books[size], key, label)
        coded = part if coded is None else coded.union(part)
    if coded is None:
        coded = whole.select(key, label, F.array().cast("array<int>").alias("codes"), F.lit(0).cast("long").alias("error"))
    return write_parquet(coded, f"{folder}/codes"), books


def embedding_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every embedding's code with its error, and a digest of the codebooks."""
    coded, books = compress_vectors(read_table(spark, tables_dir, "embeddings"))
    numbers = ",".join(str(x) for size in sorted(books) for x in books[size].ravel().tolist())
    code = F.array_join(F.transform("codes", lambda c: F.lpad(F.lower(F.hex(c)), 2, "0")), "")
    return with_group_total(coded, "label", "error", "label_error").select(
        "vec_id", code.alias("code"), "error", "label_error", F.sha2(F.lit(numbers), 256).alias("codebooks_sha256"))
