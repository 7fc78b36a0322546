"""SimHash near-duplicates, found through a table of pivot distances.

A text's fingerprint has a bit for each majority vote of its word shingles'
hashes.  For every distinct fingerprint the Hamming distances to 33 reference
fingerprints (pivots) are computed once: the zero pivot, and one for each pair
of neighbouring bits.  Two fingerprints that differ in at most ``max_bits``
bits have

* equal offsets (zero-pivot distance less pivot distance) for all but
  ``max_bits`` pivots, so if the pivots are dealt into ``max_bits`` + 3 groups
  they agree on all offsets of at least three groups: joining on these finds
  every such pair without comparing all pairs;
* distances that differ by at most ``max_bits`` for every pivot: a pair with a
  larger coordinate difference is discarded;
* and the survivors are verified bit by bit.

Copies share a fingerprint and cost one row from then on.  A bucket of more
than ``dense`` distinct fingerprints is not paired up: its members are linked
through the values they have in common once ``max_bits`` bits are cleared.
"""

from __future__ import annotations

from functools import reduce
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.components import component_roots
from tessera.llm.spans import utf8, without
from tessera.plans.common import output_dir, write_parquet
from tessera.tables import read_table

SHINGLE_WORDS = 3
MAX_BITS = 2
DENSE = 1000
SEED = 42
_CHUNK = 1 << 16

#: Zero, then the 32 pairs of neighbouring bits.
PIVOTS = [0] + [3 << i for i in range(0, 64, 2)]


def fingerprint(text: bytes, shingle: int = SHINGLE_WORDS) -> int:
    """The unsigned 64-bit SimHash of a text; zero if it has no words.

    ASCII letters are lowered and words end at ASCII white space."""
    words = text.lower().split()
    if not words:
        return 0
    joined, size = b" ".join(words), min(shingle, len(words))
    ends = np.cumsum([len(w) + 1 for w in words])
    starts = np.concatenate([[0], ends[:-1]])[:len(words) - size + 1].tolist()
    stops = (ends[size - 1:] - 1).tolist()
    votes = np.zeros(64, dtype=np.int64)
    for k in range(0, len(starts), _CHUNK):
        hashes = np.array([xxhash.xxh64_intdigest(joined[a:b], SEED) for a, b in
                           zip(starts[k:k + _CHUNK], stops[k:k + _CHUNK])], dtype=">u8")
        votes += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * votes > len(starts)).tobytes(), "big")


def add_fingerprints(docs: DataFrame, text: str = "text", shingle: int = SHINGLE_WORDS) -> DataFrame:
    """Add ``fingerprint`` as a signed long; an input column of that name is replaced."""
    plain = without(docs, "fingerprint")
    kept = plain.columns

    def work(batches):
        for batch in batches:
            bits = np.array([fingerprint(t, shingle) for t in utf8(batch.column(text))], dtype=np.uint64)
            yield pa.RecordBatch.from_pydict(
                {c: batch.column(c) for c in kept} | {"fingerprint": pa.array(bits.view(np.int64))})

    return plain.mapInArrow(work, T.StructType(
        [*plain.schema.fields, T.StructField("fingerprint", T.LongType())]))


def distance_table(prints: np.ndarray) -> np.ndarray:
    """Hamming distance of every fingerprint (row) to every pivot (column)."""
    return np.bitwise_count(prints[:, None] ^ np.array(PIVOTS, dtype=np.uint64)).astype(np.int8)


def bucket_keys(distances: np.ndarray, max_bits: int) -> np.ndarray:
    """Per fingerprint one key for each choice of three pivot groups: the
    offsets of those groups' pivots (-2, 0 or 2) as the digits of a number."""
    digits = ((distances[:, :1] - distances[:, 1:]) // 2 + 1).astype(np.int64)
    n_groups = max_bits + 3
    keys = []
    for chosen in combinations(range(n_groups), 3):
        columns = digits[:, [i for i in range(digits.shape[1]) if i % n_groups in chosen]]
        keys.append(columns @ 3 ** np.arange(columns.shape[1], dtype=np.int64))
    return np.stack(keys, axis=1)


def _bucketed(prints: DataFrame, max_bits: int) -> DataFrame:
    """One row for each fingerprint and choice of groups, with its distances."""

    def work(batches):
        for batch in batches:
            bits = batch.column("fingerprint").to_numpy(zero_copy_only=False)
            table = distance_table(bits.view(np.uint64))
            keys = bucket_keys(table, max_bits)
            n, choices = keys.shape
            flat = np.repeat(table, choices, axis=0)
            ends = np.arange(0, flat.size + 1, table.shape[1], dtype=np.int32)
            yield pa.RecordBatch.from_pydict({
                "fingerprint": pa.array(np.repeat(bits, choices)),
                "choice": pa.array(np.tile(np.arange(choices, dtype=np.int32), n)),
                "key": pa.array(keys.ravel()),
                "distances": pa.ListArray.from_arrays(pa.array(ends), pa.array(flat.ravel()))})

    return prints.mapInArrow(work, "fingerprint long, choice int, key long, distances array<tinyint>")


def _cleared(prints: DataFrame, max_bits: int) -> DataFrame:
    """Links between fingerprints that agree once ``max_bits`` bits are cleared."""
    bits = [F.explode(F.sequence(F.lit(0), F.lit(63))).alias("b0")]
    rows = prints.select("fingerprint", *bits)
    for i in range(1, max_bits):
        rows = rows.select("*", F.explode(F.sequence(F.lit(0), F.lit(63))).alias(f"b{i}")).filter(f"b{i} > b{i - 1}")
    names = [f"b{i}" for i in range(max_bits)]
    mask = reduce(lambda m, n: f"({m} | shiftleft(1L, {n}))", names, "0L")
    rows = rows.withColumn("rest", F.expr(f"fingerprint & ~{mask}"))
    hubs = rows.groupBy(*names, "rest").agg(F.min("fingerprint").alias("b"), F.max("fingerprint").alias("top"))
    hubs = hubs.filter("b <> top").drop("top")
    return rows.join(hubs, [*names, "rest"]).select(F.col("fingerprint").alias("a"), "b").filter("a <> b")


def link_fingerprints(prints: DataFrame, max_bits: int = MAX_BITS, dense: int = DENSE) -> DataFrame:
    """Edges ``a``, ``b`` that connect all distinct fingerprints at most
    ``max_bits`` (0 to 3) bits apart, directly or through others as near."""
    if not max_bits:
        return prints.select(F.col("fingerprint").alias("a"), F.col("fingerprint").alias("b")).limit(0)
    rows = _bucketed(prints, max_bits)
    crowded = rows.groupBy("choice", "key").count().filter(F.col("count") > dense).select("choice", "key")
    crowded = write_parquet(crowded, output_dir(prints.sparkSession, "dense-buckets"))
    links = None
    if not crowded.isEmpty():
        links = _cleared(rows.join(crowded, ["choice", "key"], "left_semi").select("fingerprint").distinct(), max_bits)
        rows = rows.join(crowded, ["choice", "key"], "left_anti")
    left = rows.select("choice", "key", F.col("fingerprint").alias("a"), F.col("distances").alias("da"))
    right = rows.select("choice", "key", F.col("fingerprint").alias("b"), F.col("distances").alias("db"))
    apart = F.array_max(F.zip_with("da", "db", lambda x, y: F.abs(x - y)))
    pairs = (left.join(right, ["choice", "key"]).filter("a < b")
             .filter(apart <= max_bits)
             .filter(F.bit_count(F.col("a").bitwiseXOR(F.col("b"))) <= max_bits).select("a", "b"))
    return pairs.union(links) if links else pairs


def group_near_duplicates(prints: DataFrame, max_bits: int = MAX_BITS, dense: int = DENSE) -> DataFrame:
    """``fingerprint``, ``group`` for each distinct fingerprint of ``prints``;
    a group is named by its smallest fingerprint."""
    prints = prints.select("fingerprint").distinct()
    roots = component_roots(link_fingerprints(prints, max_bits, dense))
    return (prints.join(roots, prints["fingerprint"] == roots["node"], "left")
            .select("fingerprint", F.coalesce("root", "fingerprint").alias("group")))


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                    max_bits: int = MAX_BITS) -> DataFrame:
    """``key``, ``fingerprint``, ``component_id`` for every row: the smallest
    key among all rows reachable over near fingerprints, itself included.

    Texts without words (null or empty) have fingerprint zero and link like any
    other.  Null keys are kept; a component of nothing else has a null id."""
    folder = output_dir(docs.sparkSession, "fingerprints")
    prints = write_parquet(add_fingerprints(docs.select(key, text), text, shingle).select(key, "fingerprint"), folder)
    firsts = prints.groupBy("fingerprint").agg(F.min(key).alias("first"))
    members = group_near_duplicates(prints, max_bits).join(firsts, "fingerprint")
    names = members.groupBy("group").agg(F.min("first").alias("component_id"))
    return (prints.join(members.join(names, "group").select("fingerprint", "component_id"), "fingerprint")
            .select(key, "fingerprint", "component_id"))


def drop_near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text", shingle: int = SHINGLE_WORDS,
                         max_bits: int = MAX_BITS) -> DataFrame:
    """Exactly one row of each group of near-duplicates: the one with the
    smallest key, any one of them if rows are repeated; columns as given."""
    folder = output_dir(docs.sparkSession, "fingerprinted")
    named = docs.select(F.struct(*docs.columns).alias("row"), F.col(key).alias("key"), F.col(text).alias("text"))
    rows = write_parquet(add_fingerprints(named, "text", shingle).drop("text")
                         .withColumn("place", F.monotonically_increasing_id()), folder)
    first = F.min(F.struct(F.col("key").isNull(), "key", "place"))
    firsts = rows.groupBy("fingerprint").agg(first.alias("first"))
    kept = (group_near_duplicates(rows, max_bits).join(firsts, "fingerprint")
            .groupBy("group").agg(F.min("first").alias("first")).select(F.col("first.place").alias("place")))
    return rows.join(kept, "place", "left_semi").select("row.*")


def document_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint (as hexadecimal) and near-duplicate component of every document."""
    found = near_duplicates(read_table(spark, tables_dir, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")
