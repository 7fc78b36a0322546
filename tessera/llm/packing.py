"""Conflict-constrained best-fit packing of documents into training sequences.

A sequence (bin) holds ``capacity`` tokens, never two documents of one
duplicate cluster, and of a source no more documents than one and a half times
its even share, rounded up: one for most sources, more for a very large one.
Open bins are kept in order of residual
space and carry bitmaps of their sources and clusters.  A document goes to the
tightest bin it fits: the search starts at the smallest sufficient residual
and continues to the next larger one until a compatible bin is found; only
then is a new bin opened.

Only lengths and labels are shuffled, dealt evenly into shards of bounded size
that are packed independently, so a source or cluster holding a third of all
rows is spread over every shard.
"""

from __future__ import annotations

from bisect import bisect_left, insort
from collections import Counter, defaultdict

import pandas as pd
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.tables import read_table

CAPACITY = 2048
SHARD_ROWS = 16384
_PLACES = ("bin_id long, bin_offset int, piece int, first_token long, n_tokens int")


def token_count(text: str = "text") -> Column:
    """White-space separated words plus one end-of-document token."""
    return F.coalesce(F.regexp_count(F.col(text), F.lit(r"[^ \t-\r]+")), F.lit(0)) + F.lit(1)


def best_fit(lengths: list[int], sources: list, clusters: list, capacity: int) -> list[tuple[int, int]]:
    """(bin, offset) of each item, taken in the given order.

    ``None`` as a source or cluster conflicts with nothing."""
    # A source owns as many bits as documents of it may share a bin.
    source_bits, used, sum_of_lengths = {None: 0}, 0, sum(lengths)
    for name, n in Counter(s for s in sources if s is not None).items():
        width = -(-3 * n * capacity // (2 * max(capacity, sum_of_lengths)))
        source_bits[name] = ((1 << width) - 1) << used
        used += width
    # A cluster with a single item can't conflict and needs no bit.
    repeated = (c for c, n in Counter(x for x in clusters if x is not None).items() if n > 1)
    cluster_bit = {c: 1 << i for i, c in enumerate(repeated)}
    residuals: list[int] = []  # ascending, those with an open bin
    open_bins: dict[int, dict[int, list[int]]] = defaultdict(dict)  # residual -> source bitmap -> bins
    held: list[int] = []  # cluster bitmap of each bin

    def take(need: int, source: int, cluster: int):
        """Remove and return the tightest compatible bin."""
        for at in range(bisect_left(residuals, need), len(residuals)):
            residual = residuals[at]
            groups = open_bins[residual]
            for bitmap, bins in groups.items():
                if source and bitmap & source == source:
                    continue
                for k in range(len(bins) - 1, -1, -1):
                    if not held[bins[k]] & cluster:
                        found = bins.pop(k)
                        if not bins:
                            del groups[bitmap]
                        if not groups:
                            del residuals[at]
                        return found, residual, bitmap
        held.append(0)
        return len(held) - 1, capacity, 0

    places = []
    for need, source, cluster in zip(lengths, sources, clusters):
        source, cluster = source_bits[source], cluster_bit.get(cluster, 0)
        number, residual, bitmap = take(need, source, cluster)
        places.append((number, capacity - residual))
        held[number] |= cluster
        left = residual - need
        if left:
            if not open_bins[left]:
                insort(residuals, left)
            free = source & ~bitmap
            open_bins[left].setdefault(bitmap | free & -free, []).append(number)
    return places


def pack(docs: DataFrame, length: str, source: str, cluster: str, capacity: int = CAPACITY,
         shard_rows: int = SHARD_ROWS) -> DataFrame:
    """One row per placed piece: the input columns and ``bin_id``,
    ``bin_offset``, ``piece``, ``first_token``, ``n_tokens``.

    A document longer than ``capacity`` is cut into full bins and a rest that
    is packed like any other; nothing is truncated.  A null or non-positive
    length counts as one token.  A null source or cluster conflicts with
    nothing.  Repeated rows are packed as often as they occur.  Carry only the
    columns the result needs: no text has to pass through here."""
    n_shards = max(1, -(-docs.count() // shard_rows))
    columns = docs.columns

    def place(batches):
        batches = list(batches)
        if not batches:
            return
        rows = pd.concat(batches, ignore_index=True)
        size = rows[length].fillna(1).clip(lower=1).astype("int64")
        full, rest = size // capacity, size % capacity
        # Longest rest first; the label columns make the order repeatable.
        order = (pd.DataFrame({"rest": -rest, **{c: rows[c].astype(str) for c in columns}})
                 .sort_values(["rest", *columns], kind="stable").index)
        packed = rows.loc[order].assign(n=rest[order], full=full[order])
        short = packed[packed.n > 0]
        label = lambda name: [None if pd.isna(v) else v for v in short[name]]
        places = best_fit(short.n.tolist(), label(source), label(cluster), capacity)
        out = short[columns].assign(
            bin=[b for b, _ in places], bin_offset=[o for _, o in places], piece=short.full,
            first_token=short.full * capacity, n_tokens=short.n)
        n_bins = 1 + max((b for b, _ in places), default=-1)
        long = packed[packed.full > 0]
        long = long.loc[long.index.repeat(long.full)]
        piece = long.groupby(level=0).cumcount()
        whole = long[columns].assign(bin=range(n_bins, n_bins + len(long)), bin_offset=0, piece=piece,
                                     first_token=piece * capacity, n_tokens=capacity)
        out = pd.concat([out, whole]) if len(whole) else out
        out["bin_id"] = (TaskContext.get().partitionId() << 32) + out.pop("bin")
        yield out[[*columns, "bin_id", "bin_offset", "piece", "first_token", "n_tokens"]]

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in docs.schema] + [_PLACES])
    return docs.repartition(n_shards).mapInPandas(place, schema)


def content_cluster(text: str = "text") -> Column:
    """The same number for texts that differ in letter case or spacing only;
    null for texts without a character to compare."""
    plain = F.trim(F.regexp_replace(F.lower(F.col(text)), r"[ \t-\r]+", " "))
    return F.when(plain != "", F.xxhash64(plain))


def pack_texts(docs: DataFrame, capacity: int = CAPACITY) -> DataFrame:
    """Pack ``documents`` rows: where each document's tokens go."""
    light = docs.select("doc_id", "source", content_cluster().alias("cluster"), token_count().alias("length"))
    return pack(light, "length", "source", "cluster", capacity)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The training sequence and offset of every piece of every document."""
    return pack_texts(read_table(spark, tables_dir, "documents"))
