"""Alignment of two tokenizers' tokens over the same texts.

Both token lists are turned into rising lists of byte ends.  Ends that occur in
both cut the text into groups; an A and a B token are linked if they share one.
The common ends are found by galloping: the shorter list drives, and the search
in the longer one goes on from the last hit, doubling its step until it has
passed the wanted end and then halving the range.

How many documents link a pair of ids is counted over the whole corpus.  The
counts are then looked up from tables of bounded size, one pass over the
documents' pairs for each table.
"""

from __future__ import annotations

from bisect import bisect_left

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tessera.llm.pieces import SPACE, PieceVocabulary
from tessera.llm.spans import slices
from tessera.llm.tokenizer import ByteTokenizer
from tessera.plans.common import output_dir, write_parquet
from tessera.tables import read_table

#: Pairs of ids looked up in one pass; a table of them takes 17 bytes each.
TABLE_PAIRS = 1 << 22


def common_ends(a: list[int], b: list[int]) -> tuple[list[int], list[int]]:
    """Where the values that two rising lists share stand in each of them."""
    if len(a) > len(b):
        return common_ends(b, a)[::-1]
    in_a, in_b, at, n = [], [], 0, len(b)
    for i, end in enumerate(a):
        low, step = at, 1
        while at < n and b[at] < end:
            low = at + 1
            at += step
            step += step
        if low < at:
            at = bisect_left(b, end, low, min(at, n))
        if at == n:
            break
        if b[at] == end:
            in_a.append(i)
            in_b.append(at)
            at += 1
    return in_a, in_b


def group_sizes(a_ends: np.ndarray, b_ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """How many A and B tokens each group holds."""
    in_a, in_b = common_ends(a_ends.tolist(), b_ends.tolist())
    return np.diff(in_a, prepend=-1), np.diff(in_b, prepend=-1)


def _distinct(ids: np.ndarray, sizes: np.ndarray, n_ids: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Distinct (group, id) in order, how often each occurs, and the number per group."""
    keys, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) * n_ids + ids, return_counts=True)
    group = keys // n_ids
    return group, keys % n_ids, times, np.bincount(group, minlength=len(sizes))


def linked_pairs(a_ids, a_sizes, b_ids, b_sizes, document, n_a: int, n_b: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(document, pair, links) of every distinct pair of ids that a document
    links; ``document`` is that of each group, a pair is a * n_b + b.  Repeated
    tokens of a group are counted, not paired one by one."""
    group, a, a_times, _ = _distinct(a_ids, a_sizes, n_a)
    _, b, b_times, width = _distinct(b_ids, b_sizes, n_b)
    repeat = width[group]
    left = np.repeat(np.arange(len(a)), repeat)
    first = np.cumsum(width) - width
    right = np.arange(len(left)) - np.repeat(np.cumsum(repeat) - repeat - first[group], repeat)
    keys = document[group[left]] * (n_a * n_b) + a[left] * n_b + b[right]
    order = np.argsort(keys, kind="stable")
    keys = keys[order]
    begin = np.flatnonzero(np.diff(keys, prepend=-1))
    links = np.add.reduceat((a_times[left] * b_times[right])[order], begin) if len(begin) else begin
    return keys[begin] // (n_a * n_b), keys[begin] % (n_a * n_b), links


class TokenPair:
    """Both tokenizers, with the bytes of each id and the parts of the text form."""

    def __init__(self, a: ByteTokenizer, b: PieceVocabulary):
        self.a, self.b = a, b
        self.n_a, self.n_b = len(a.sizes), b.library.get_piece_size()
        self.pieces = None

    def _prepare(self):
        names = [self.b.library.id_to_piece(i).replace(SPACE, " ").encode() for i in range(self.n_b)]
        for byte, i in enumerate(self.b.bytes):
            names[i] = bytes([byte])
        self.pieces, self.piece_sizes = names, np.array([len(n) for n in names])
        # An id followed by what comes after it, by place: inside or at the end of A's or B's part of a group.
        self.written = [f"{i}{after}" for n, after in [(self.n_a, ","), (self.n_a, "|"), (self.n_b, ","), (self.n_b, ";")]
                        for i in range(n)]

    def encode(self, text: str) -> tuple[np.ndarray, np.ndarray]:
        """A's and B's ids of a space and the text; none if B changes the text."""
        if self.pieces is None:
            self._prepare()
        ids = self.b.library.encode(text) if text else []
        if not ids or b"".join([self.pieces[i] for i in ids]) != (" " + text).encode():
            return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
        return np.array(self.a.encode(" " + text)), np.array(ids)

    def write(self, a_ids, a_sizes, b_ids, b_sizes) -> str:
        """The groups as text: ``a1,a2|b1;a3|b2,b3``."""
        a_last, b_last = np.cumsum(a_sizes), np.cumsum(b_sizes)
        line = np.empty(len(a_ids) + len(b_ids), dtype=np.int64)
        a_at = np.arange(len(a_ids)) + np.repeat(b_last - b_sizes, a_sizes)
        b_at = np.arange(len(b_ids)) + np.repeat(a_last, b_sizes)
        line[a_at], line[b_at] = a_ids, b_ids + 2 * self.n_a
        line[a_at[a_last - 1]] += self.n_a
        line[b_at[b_last - 1]] += self.n_b
        return "".join([self.written[i] for i in line.tolist()])[:-1]


def align_tokens(docs: DataFrame, a: ByteTokenizer, b: PieceVocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per row of ``docs``: ``key``; ``n_a``, ``n_b``, ``n_groups``,
    ``n_links``; ``groups``, the ids of each group as text
    (``a1,a2|b1;a3|b2,b3``); ``pairs``, the distinct linked pairs of ids (a times
    the number of B's ids, plus b).

    Texts are read with a space before them.  Null and empty texts, and those
    that B's normaliser changes, have no tokens."""
    shared = docs.sparkSession.sparkContext.broadcast(TokenPair(a, b))
    names = ["key", "n_a", "n_b", "n_groups", "n_links", "groups", "pairs", "links"]

    def align(batches):
        both = shared.value
        for batch in slices(batches, 256):
            out: list[list] = [[], [], [], [], []]
            parts = []
            for text in batch.column("text").to_pylist():
                a_ids, b_ids = both.encode(text)
                a_sizes, b_sizes = (group_sizes(np.cumsum(both.a.sizes[a_ids]), np.cumsum(both.piece_sizes[b_ids]))
                                    if len(a_ids) else (a_ids, b_ids))
                row = (len(a_ids), len(b_ids), len(a_sizes), int(a_sizes @ b_sizes),
                       both.write(a_ids, a_sizes, b_ids, b_sizes) if len(a_ids) else "")
                for column, value in zip(out, row):
                    column.append(value)
                parts.append((a_ids, a_sizes, b_ids, b_sizes, np.full(len(a_sizes), len(parts))))
            document, pairs, links = linked_pairs(*map(np.concatenate, zip(*parts)), both.n_a, both.n_b)
            ends = np.searchsorted(document, np.arange(batch.num_rows + 1)).astype(np.int32)
            lists = [pa.ListArray.from_arrays(ends, pa.array(x, pa.int64())) for x in (pairs, links)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("key"), *[pa.array(c, pa.int64()) for c in out[:4]], pa.array(out[4], pa.string()), *lists], names)

    narrow = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return narrow.mapInArrow(align, f"key {kind}, n_a long, n_b long, n_groups long, n_links long, groups string, "
                                    "pairs array<long>, links array<long>").withColumnRenamed("key", key)


def pair_counts(aligned: DataFrame, n_b: int) -> DataFrame:
    """``pair``, ``n`` (documents that link it) and ``best``: whether none of
    its A id's pairs is linked by more."""
    counts = aligned.select(F.explode("pairs").alias("pair")).groupBy("pair").agg(F.count(F.lit(1)).alias("n"))
    a = Window.partitionBy(F.floor(F.col("pair") / n_b))
    return counts.withColumn("best", F.col("n") == F.max("n").over(a))


def score_links(aligned: DataFrame, n_b: int, table_pairs: int = TABLE_PAIRS) -> DataFrame:
    """The rows of ``align_tokens``, without their pairs, with ``n_best`` (links
    whose pair is its A id's most frequent one, ties included) and ``count_sum``
    (the documents that link each link's pair, summed over links)."""
    spark = aligned.sparkSession
    folder = output_dir(spark, "token-links")
    aligned = write_parquet(aligned.withColumn("_row", F.monotonically_increasing_id()), f"{folder}/documents")
    counts = write_parquet(pair_counts(aligned, n_b), f"{folder}/pairs")
    tables = -(-counts.count() // table_pairs) or 1
    scored = None
    for number in range(tables):
        table = counts.filter(F.pmod(F.xxhash64("pair"), F.lit(tables)) == number).toArrow().sort_by("pair")
        shared = spark.sparkContext.broadcast([table[c].to_numpy() for c in ("pair", "n", "best")])

        def look_up(batches, shared=shared):
            known, counts, best = shared.value
            for batch in batches:
                pairs, links = (batch.column(c).flatten().to_numpy() for c in ("pairs", "links"))
                row = np.repeat(np.arange(batch.num_rows), batch.column("pairs").value_lengths().to_numpy())
                at = np.searchsorted(known, pairs)
                at[at == len(known)] = 0
                found = known[at] == pairs if len(known) else np.zeros(len(pairs), dtype=bool)
                at, links, row = at[found], links[found], row[found]
                sums = [np.zeros(batch.num_rows, dtype=np.int64) for _ in range(2)]
                np.add.at(sums[0], row, links * best[at])
                np.add.at(sums[1], row, links * counts[at])
                yield pa.RecordBatch.from_arrays([batch.column("_row"), *map(pa.array, sums)], ["_row", "n_best", "count_sum"])

        part = aligned.select("_row", "pairs", "links").mapInArrow(look_up, "_row long, n_best long, count_sum long")
        scored = part if scored is None else scored.union(part)
    total = scored.groupBy("_row").agg(F.sum("n_best").alias("n_best"), F.sum("count_sum").alias("count_sum"))
    return aligned.drop("pairs", "links").join(total, "_row").drop("_row")


def document_alignments(spark: SparkSession, tables_dir: str, byte_path: str | None = None,
                        piece_path: str | None = None) -> DataFrame:
    """How a byte-level and a piece vocabulary cut each document, and how usual
    its links between them are in the corpus."""
    a, b = ByteTokenizer(byte_path), PieceVocabulary(piece_path)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2("groups", 256))
    aligned = align_tokens(read_table(spark, tables_dir, "documents"), a, b)
    return score_links(aligned.withColumn("groups_sha256", digest).drop("groups"), b.library.get_piece_size()).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256")
