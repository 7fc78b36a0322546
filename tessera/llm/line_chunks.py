"""Removal of repeated passages by content-defined chunks of lines.

1. Texts are cut into lines: after a line break, and within long lines after
   each word whose hashed last letters are less than those of its neighbours,
   so that lines are short and a shared passage is cut alike wherever it stands.
2. A rolling hash over the hashes of two lines is taken at every line.  Where it
   is least among its neighbours a chunk begins.  So chunks hold several lines,
   and text added before a passage doesn't shift the chunks inside it.
3. Chunk hashes are counted over all documents.  Those that occur more than
   once mark a bit table of fixed size, which is broadcast.
4. Chunks that the table lets through are grouped by their bytes.  One that it
   lets through by mistake finds no partner and changes nothing.
5. Every occurrence but the first grows line by line, as far as the lines around
   it equal those around the first.  What results is cut from the text, if
   together with adjoining cuts it has at least ``min_words`` words.  Scripts
   that put no spaces between words count two letters as a word.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.spans import blocks, byte_class, slices, span_hashes, utf8, window_hashes
from tessera.tables import read_table

MIN_WORDS = 25
TABLE_BITS = 26
#: Leading hash bits by which chunks are counted; the bytes decide later on.
_COUNT_BITS = 40
#: Most lines of a chunk, so that a long run of equal lines has chunks too.
_LONGEST = 8
#: Lines by which a repeated chunk can grow on each side.
_REACH = 6
#: Bytes of the hashes by which these lines are compared.
_LINE_BYTES = 5
#: Half words that a byte stands for: two for white space, one for the first byte of a letter of three
#: or more bytes, as in Chinese, Japanese and Thai.
_HALVES = 2 * byte_class((0x09, 0x0D), (0x20, 0x20)).astype(np.int64) + byte_class((0xE0, 0xF7))


def _falls(rank: np.ndarray) -> np.ndarray:
    """Where a value is less than the one before it and no more than the next."""
    less = rank[1:] < rank[:-1]
    least = np.concatenate([[False], less])
    least[:-1] &= ~less
    return least


def _line_ends(data: np.ndarray) -> np.ndarray:
    """Where lines end.  A choice depends on the word before and after it,
    never on anything beyond a line break."""
    gaps = np.flatnonzero((data == 0x20) | (data == 0x0A))
    # The three letters before a gap and the gap itself, read as one number.
    padded = np.concatenate([np.zeros(3, np.uint8), data])
    letters = np.ndarray(len(data), "<u4", padded, strides=(1,))[gaps]
    letters >>= (8 * np.clip(4 - np.diff(gaps, prepend=-1), 0, 3)).astype(np.uint32)
    rank = letters * np.uint32(0x9E3779B1) | np.uint32(1)
    broken = data[gaps] == 0x0A
    rank[broken] = 0
    return gaps[_falls(rank) | broken] + 1


def _chunk_starts(hashes: np.ndarray, doc: np.ndarray) -> np.ndarray:
    """The lines with which chunks begin, the first of every text among them."""
    inside = doc[1:] == doc[:-1]
    rank = np.full(len(hashes), np.iinfo(np.uint64).max)
    rank[:-1][inside] = window_hashes(hashes, 2)[inside]
    begins = _falls(rank)
    begins[0] = True
    begins[1:] |= ~inside
    at = np.arange(len(hashes))
    return np.flatnonzero((at - np.maximum.accumulate(np.where(begins, at, 0))) % _LONGEST == 0)


class Lines:
    """The lines of a block of texts and the chunks they form."""

    def __init__(self, texts: list[bytes]):
        self.blob = b"\n".join(texts) + b"\n"
        self.data = np.frombuffer(self.blob, np.uint8)
        stops = np.cumsum([len(t) + 1 for t in texts])
        self.ends = _line_ends(self.data)
        self.starts = np.concatenate([[0], self.ends[:-1]])
        self.doc = np.searchsorted(stops, self.starts, "right")
        self.first = np.searchsorted(self.doc, np.arange(len(texts) + 1))

    def cut_chunks(self) -> Lines:
        """Find the chunks: their first lines, the lines after them, their hashes."""
        self.hashes = span_hashes(self.data, self.starts, self.ends - 1)
        self.low = _chunk_starts(self.hashes, self.doc)
        self.high = np.append(self.low[1:], len(self.starts))
        self.several = self.high - self.low > 1  # a single line is no chunk
        self.chunks = span_hashes(self.hashes, self.low, self.high)
        return self

    def candidates(self, table: np.ndarray, min_words: int):
        """(document, compared bytes, first line, line after it, lines around as
        ``around`` gives them) of marked chunks.  Adjoining ones that
        have fewer than ``min_words`` words with all that they can grow by are
        left out, as nothing of them could be cut."""
        slot = self.chunks >> np.uint64(64 - TABLE_BITS)
        seen = (table[slot >> np.uint64(6)] >> (slot & np.uint64(63))) & np.uint64(1) == 1
        at = np.flatnonzero(seen & self.several)
        doc = self.doc[self.low[at]]
        apart = (np.diff(at) > 1) | (np.diff(doc) > 0)
        starts = np.flatnonzero(np.concatenate([[True], apart])[:len(at)])
        stops = np.append(starts[1:], len(at))[:len(starts)]
        begin = np.maximum(self.low[at[starts]] - _REACH, self.first[doc[starts]])
        end = np.minimum(self.high[at[stops - 1]] + _REACH, self.first[doc[starts] + 1])
        #: Half words before each line; a line has at most as many words as white space.
        halves = np.concatenate([[0], np.cumsum(_HALVES[self.data])])[np.concatenate([[0], self.ends])]
        kept = np.repeat(halves[end] - halves[begin] >= 2 * min_words, stops - starts)
        at, doc = at[kept], doc[kept]
        low, high = self.low[at], self.high[at]
        texts = [self.blob[a:b] for a, b in zip(self.starts[low].tolist(), (self.ends[high - 1] - 1).tolist())]
        around = np.append(self.around(low, high).ravel(), np.uint8(0))
        offsets = np.arange(len(doc) + 1, dtype=np.int32) * (2 * _REACH * _LINE_BYTES)
        return (doc, texts, low - self.first[doc], high - self.first[doc],
                pa.Array.from_buffers(pa.binary(), len(doc), [None, pa.py_buffer(offsets), pa.py_buffer(around)]))

    def around(self, low: np.ndarray, high: np.ndarray) -> np.ndarray:
        """Hash bytes of the lines before and after each span, nearest first; 0 beyond the text."""
        steps = np.arange(_REACH)
        lines = np.stack([low[:, None] - 1 - steps, high[:, None] + steps], 1)
        doc = self.doc[low][:, None, None]
        inside = (lines >= self.first[doc]) & (lines < self.first[doc + 1])
        hashes = np.where(inside, self.hashes[np.where(inside, lines, 0)], np.uint64(0))
        return hashes.view(np.uint8).reshape(*lines.shape, 8)[..., :_LINE_BYTES]


def _blocks(column: pa.Array):
    texts = utf8(column)
    for low, high in blocks(texts):
        yield low, Lines(texts[low:high]).cut_chunks()


def _repeated_table(docs: DataFrame) -> np.ndarray:
    """Bit table over the leading hash bits of chunks that occur repeatedly."""

    def count(batches):
        for batch in batches:
            for _, lines in _blocks(batch.column("text")):
                chunks, n = np.unique(lines.chunks[lines.several] >> np.uint64(64 - _COUNT_BITS), return_counts=True)
                yield pa.RecordBatch.from_pydict({"chunk": pa.array(chunks.view(np.int64)), "n": pa.array(n)})

    counts = docs.select("text").mapInArrow(count, "chunk long, n long")
    slot = F.shiftright("chunk", _COUNT_BITS - TABLE_BITS)
    words = (counts.groupBy("chunk").agg(F.sum("n").alias("n")).filter("n > 1").select(slot.alias("slot"))
             .groupBy(F.shiftright("slot", 6).alias("word"))
             .agg(F.expr("bit_or(shiftleft(1L, cast(slot & 63 AS int)))").alias("bits"))).toArrow()
    table = np.zeros(1 << (TABLE_BITS - 6), dtype=np.uint64)
    table[words["word"].to_numpy()] = words["bits"].to_numpy().view(np.uint64)
    return table


def _without_chunks(text: bytes, chunks: pa.StructArray, min_words: int) -> bytes:
    """The text without the given chunks (first line, line after it, lines around
    the first occurrence) and the lines next to them that are repeated too."""
    lines = Lines([text]).cut_chunks()
    low, high, around = chunks.flatten()
    low, high = low.to_numpy(), high.to_numpy()
    first = np.frombuffer(b"".join(around.to_pylist()), np.uint8).reshape(-1, 2, _REACH, _LINE_BYTES)
    alike = np.logical_and.accumulate((lines.around(low, high) == first).all(-1), -1).sum(-1)
    ends = np.zeros(len(lines.starts) + 1, dtype=np.int64)
    np.add.at(ends, np.maximum(low - alike[:, 0], 0), 1)
    np.add.at(ends, np.minimum(high + alike[:, 1], len(lines.starts)), -1)
    cut = np.concatenate([[0], np.cumsum(ends) > 0]).astype(np.int8)
    edges = np.flatnonzero(np.diff(cut))
    kept, at = [], 0
    for a, b in zip(edges[::2].tolist(), edges[1::2].tolist()):
        begin, end = int(lines.starts[a]), min(int(lines.ends[b - 1]), len(text))
        passage = text[begin:end]
        wide = int((np.frombuffer(passage, np.uint8) >= 0xE0).sum())
        if 2 * len(passage.split()) + wide >= 2 * min_words:
            kept.append(text[at:begin])
            at = end
    return b"".join([*kept, text[at:]])


def remove_repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text",
                           min_words: int = MIN_WORDS) -> DataFrame:
    """``docs`` with all but the first occurrence of repeated passages cut from
    ``text``; rows, columns and their order stay as given.

    The first occurrence is that of the smallest ``key``, then the earliest
    line.  A document whose whole text is repeated keeps its row with an empty
    text; a null text stays null.  Rows equal in key and text are one document
    read twice and are treated alike.  Repeats within one text count too."""
    row = F.xxhash64(F.col(key), F.col(text))
    texts = docs.select(F.col(key).alias("key"), row.alias("row"), F.col(text).alias("text")).filter("text <> ''")
    table = docs.sparkSession.sparkContext.broadcast(_repeated_table(texts))
    key_type = texts.schema["key"].dataType.simpleString()

    def compare(batches):
        for batch in slices(batches, 2048):
            keys, rows = batch.column("key"), batch.column("row")
            for first, lines in _blocks(batch.column("text")):
                doc, chunk, low, high, around = lines.candidates(table.value, min_words)
                if len(doc):
                    at = pa.array(first + doc)
                    yield pa.RecordBatch.from_pydict({
                        "key": keys.take(at), "row": rows.take(at), "chunk": pa.array(chunk, pa.binary()),
                        "low": pa.array(low, pa.int32()), "high": pa.array(high, pa.int32()), "around": around})

    found = texts.mapInArrow(compare, f"key {key_type}, row long, chunk binary, low int, high int, around binary")
    # The bytes are compared once, here.  Occurrences then find their group by a
    # 128-bit digest, and a chunk that is very common can be split over tasks.
    digest = [F.xxhash64("chunk").alias("digest"), F.xxhash64(F.lit(1), "chunk").alias("digest2")]
    firsts = (found.groupBy("chunk").agg(F.min(F.struct("key", "row", "low", "around")).alias("first"),
                                         F.count(F.lit(1)).alias("n"))
              .filter("n > 1").select(*digest, "first"))
    # The key's hash beside the row's, since among very many rows two can share one.
    cuts = (found.select(*digest, "key", "row", "low", "high").join(firsts, ["digest", "digest2"])
            .filter("NOT (key <=> first.key AND row = first.row AND low = first.low)")
            .groupBy("row", F.xxhash64("key").alias("id")).agg(F.collect_set(F.struct("low", "high", "first.around")).alias("cuts")))

    named = docs.select(F.struct(*docs.columns).alias("doc"), row.alias("row"), F.xxhash64(F.col(key)).alias("id"))
    marked = named.join(cuts, ["row", "id"], "left").select("doc", "cuts")

    def cut(batches):
        for batch in slices(batches):
            doc = batch.column("doc")
            texts, cuts = doc.field(doc.type.get_field_index(text)).to_pylist(), batch.column("cuts")
            new = [_without_chunks(t.encode(), c.values, min_words).decode() if c.is_valid else t for t, c in zip(texts, cuts)]
            yield pa.RecordBatch.from_pydict({"doc": doc, "text": pa.array(new, pa.string())})

    doc_type = marked.schema["doc"].dataType.simpleString()
    rebuilt = marked.mapInArrow(cut, f"doc {doc_type}, text string")
    return rebuilt.select(*[F.col("text").alias(c) if c == text else F.col("doc")[c].alias(c) for c in docs.columns])


def deduplicated_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every document with repeated passages removed."""
    return remove_repeated_chunks(read_table(spark, tables_dir, "documents"))
