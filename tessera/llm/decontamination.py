"""Benchmark decontamination by a broadcast hash set of test word windows.

Every run of ``n`` consecutive words of a benchmark item is a window; an item
with fewer words is one window.  Documents are scanned once: their windows are
looked up by hash, and each hit is verified against the window's own words.

The benchmark is broadcast in blocks of at most ``block_bytes`` of text.  One
block is one narrow pass over the documents without a shuffle; a benchmark of
several blocks takes as many passes and their hits are united.
"""

from __future__ import annotations

from collections import defaultdict

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tessera.llm.spans import blocks, byte_class, runs, set_aside, span_hashes, utf8, window_hashes, without
from tessera.plans.common import output_dir, write_parquet
from tessera.tables import read_table

#: Digits, lower-case letters and every non-ASCII character.
WORD = byte_class((0x30, 0x39), (0x61, 0x7A), (0x80, 0xFF))
BLOCK_BYTES = 16 << 20
_RESULT = T.StructType([
    T.StructField("n_words", T.LongType()),
    T.StructField("hits", T.ArrayType(T.ArrayType(T.LongType()))),
    T.StructField("items", T.ArrayType(T.StringType())),
])


def benchmark_windows(items: list[tuple[str | None, str | None]], n: int) -> dict[int, dict[bytes, set]]:
    """Window length -> window words (space-joined) -> ids of its items."""
    found: dict[int, dict[bytes, set]] = defaultdict(lambda: defaultdict(set))
    for item_id, text in items:
        data = (text or "").encode().lower()
        starts, ends = runs(np.frombuffer(data, np.uint8), WORD)
        words = [data[a:b] for a, b in zip(starts, ends)]
        size = min(n, len(words))
        for i in range(len(words) - size + 1 if words else 0):
            found[size][b" ".join(words[i:i + size])].add(item_id)
    return {size: dict(windows) for size, windows in found.items()}


class _Lookup:
    """The sorted window hashes of one length behind a bit table that turns
    away nearly every other window."""

    BITS = 22

    def __init__(self, size: int, windows: dict[bytes, set]):
        self.size, self.texts = size, list(windows)
        self.items = list(windows.values())
        hashes = np.array([self._hash(t) for t in self.texts], dtype=np.uint64)
        order = np.argsort(hashes, kind="stable")
        self.hashes, self.order = hashes[order], order
        self.maybe = np.zeros(1 << self.BITS, dtype=bool)
        self.maybe[self.hashes >> np.uint64(64 - self.BITS)] = True

    def _hash(self, text: bytes) -> int:
        data = np.frombuffer(text, np.uint8)
        return int(window_hashes(span_hashes(data, *runs(data, WORD)), self.size)[0])

    def matches(self, blob, starts, ends, hashes, doc_of):
        """(first word, window number) of each verified occurrence."""
        w = window_hashes(hashes, self.size)
        at = np.flatnonzero(self.maybe[w >> np.uint64(64 - self.BITS)])
        at = at[doc_of[at] == doc_of[at + self.size - 1]]
        low = np.searchsorted(self.hashes, w[at], "left")
        high = np.searchsorted(self.hashes, w[at], "right")
        for i, a, b in zip(at.tolist(), low.tolist(), high.tolist()):
            for k in range(a, b):
                k = self.order[k]
                words = b" ".join(blob[s:e] for s, e in zip(starts[i:i + self.size], ends[i:i + self.size]))
                if words == self.texts[k]:
                    yield i, k


def _united(spans: list[list[int]]) -> list[list[int]]:
    """Overlapping or touching [first, end) word ranges merged."""
    out: list[list[int]] = []
    for a, b in sorted(spans):
        if out and a <= out[-1][1]:
            out[-1][1] = max(out[-1][1], b)
        else:
            out.append([a, b])
    return out


def _scan(texts: list[bytes], lookups: list[_Lookup]):
    """Per text: word count, word ranges inside windows, item ids."""
    counts = np.zeros(len(texts), dtype=np.int64)
    hits: dict[int, list] = defaultdict(list)
    items: dict[int, set] = defaultdict(set)
    for first, last in blocks(texts):
        blob = b"\n".join(texts[first:last]).lower()
        data = np.frombuffer(blob, np.uint8)
        begins = np.cumsum([0] + [len(t) + 1 for t in texts[first:last]])
        starts, ends = runs(data, WORD)
        doc_of = np.searchsorted(begins, starts, "right") - 1
        per_doc = np.bincount(doc_of, minlength=last - first)
        counts[first:last] = per_doc
        first_word = np.cumsum(per_doc) - per_doc
        hashes = span_hashes(data, starts, ends)
        for lookup in lookups:
            for i, k in lookup.matches(blob, starts, ends, hashes, doc_of):
                doc = int(doc_of[i])
                at = i - int(first_word[doc])
                hits[first + doc].append([at, at + lookup.size])
                items[first + doc] |= lookup.items[k]
    return counts, hits, items


def find_benchmark_text(docs: DataFrame, benchmark: DataFrame, n: int = 10, text: str = "text",
                        item_id: str = "item_id", item_text: str = "text",
                        block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Add to each document what it shares with the benchmark.

    ``n_words``: its words; ``hits``: merged [first, end) word ranges inside
    any occurrence of a window; ``items``: distinct ids (as text) of items with
    an occurring window.  A null or empty text has no words and no hits; an
    item without words has no window; a null item id marks words but is not
    listed; repeated rows are judged alike.  Input columns of these names are
    replaced."""
    spark = docs.sparkSession
    items = benchmark.select(F.col(item_id).cast("string").alias("id"), F.col(item_text).alias("text")).distinct()
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    n_blocks = max(1, -(-size // block_bytes))
    plain = without(docs, *_RESULT.names)
    out = plain.select("*", F.lit(0).cast("long").alias("n_words"),
                       F.array().cast("array<array<bigint>>").alias("hits"),
                       F.array().cast("array<string>").alias("items"))
    folder = output_dir(spark, "benchmark-hits") if n_blocks > 1 else None
    kept = plain.columns
    for block in range(n_blocks):
        part = items.filter(F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)) == block)
        windows = spark.sparkContext.broadcast(benchmark_windows([tuple(r) for r in part.collect()], n))

        def scan(batches, windows=windows):
            lookups = [_Lookup(size, w) for size, w in windows.value.items()]
            for batch in batches:
                counts, hits, found = _scan(utf8(batch.column(text)), lookups)
                before = batch.select(["hits", "items"]).to_pylist()
                columns = {name: batch.column(name) for name in kept}
                columns["n_words"] = pa.array(counts)
                columns["hits"] = pa.array(
                    [_united(b["hits"] + hits.get(i, [])) for i, b in enumerate(before)],
                    pa.list_(pa.list_(pa.int64())))
                columns["items"] = pa.array(
                    [sorted({*b["items"], *found.get(i, ())} - {None}) for i, b in enumerate(before)],
                    pa.list_(pa.string()))
                yield pa.RecordBatch.from_pydict(columns)

        out = out.mapInArrow(scan, T.StructType([*plain.schema.fields, *_RESULT.fields]))
        if n_blocks > 1:
            out = write_parquet(out, f"{folder}/{block}")
    return out


def decontaminate(docs: DataFrame, benchmark: DataFrame, n: int = 10) -> DataFrame:
    """The documents that share no window with the benchmark, columns as given."""
    named, back = set_aside(docs, *_RESULT.names)
    clean = find_benchmark_text(named, benchmark, n).filter(F.size("hits") == 0)
    return clean.select(*named.columns).withColumnsRenamed(back)


def benchmark_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document shares with the benchmark, as counts and a digest
    of the item ids."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    found = find_benchmark_text(docs, read_table(spark, tables_dir, "benchmark"))
    n_hit = F.aggregate("hits", F.lit(0).cast("long"), lambda n, r: n + r[1] - r[0])
    return found.select(
        "doc_id", "n_words", n_hit.alias("n_hit"), F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.size("hits") > 0).alias("contaminated"))
