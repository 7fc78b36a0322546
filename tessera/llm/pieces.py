"""Encoding and decoding with a merge-type SentencePiece vocabulary.

A text starts as single characters.  An agenda holds every adjacent pair that
joins to a piece of the vocabulary, best score first and leftmost on a tie; the
pair on top is joined and the pairs around it are offered anew, until none is
left.  Characters that no piece covers become byte pieces.

No piece goes on after a space that ends a word, so words are encoded apart and
frequent ones only once.  The agendas of a batch's new words advance together,
one join each at a time; a longer stretch has a heap of its own.

The sentencepiece library encodes the new words of every Arrow batch as well, and
each row says whether both agree on all of its words.
"""

from __future__ import annotations

import os
import re
from collections import defaultdict
from heapq import heapify, heappop, heappush
from itertools import chain, count, islice
from operator import add

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.spans import slices
from tessera.tables import read_table

MODEL_FILE = "piece_bpe_32k.model"
SPACE = "▁"
#: Words remembered by each Python worker, and their greatest length.
REMEMBERED, REMEMBERED_CHARS = 1 << 19, 24
_POSITION = (1 << 32) - 1
_NEVER, _CHARS = 1 << 62, 0x110000


class PieceVocabulary:
    """A merge-type vocabulary with byte pieces and an end token.

    The model is read once where the object is made and pickled with it; each
    Python worker builds its tables on first use."""

    def __init__(self, path: str | None = None):
        """``path``: a model file; by default the 32k one in ``TOKENIZER_DIR``."""
        with open(path or os.path.join(os.environ["TOKENIZER_DIR"], MODEL_FILE), "rb") as file:
            self.model = file.read()
        self._load()

    def __getstate__(self):
        return self.model

    def __setstate__(self, model):
        self.model = model
        self._load()

    def _load(self):
        self.library = library = sentencepiece.SentencePieceProcessor(model_proto=self.model)
        ids = range(library.get_piece_size())
        self.bytes = [i for i in ids if library.is_byte(i)]
        if len(self.bytes) != 256 or any(map(library.is_unused, ids)):
            raise ValueError("the vocabulary must have all byte pieces and no unused ones")
        if library.normalize("a") != SPACE + "a":
            raise ValueError("the vocabulary must put a space before a text")
        self.ids = {library.id_to_piece(i): i for i in ids
                    if not (library.is_byte(i) or library.is_control(i) or library.is_unknown(i))}
        scores = {piece: library.get_score(i) for piece, i in self.ids.items()}
        order = {score: n for n, score in enumerate(sorted(set(scores.values()), reverse=True))}
        self.place = {piece: order[score] << 32 for piece, score in scores.items()}
        inner = any(re.search(f"[^{SPACE}]{SPACE}", piece) for piece in self.ids)
        self.words = re.compile("(?s).+" if inner else f"{SPACE}+[^{SPACE}]*|[^{SPACE}]+")
        self._forget()
        self._load_pairs()

    def _load_pairs(self):
        """Symbols as numbers: the id of a piece; for other characters their code after all ids."""
        self.n_ids = self.library.get_piece_size()
        number = lambda text: self.ids.get(text, self.n_ids + ord(text) if len(text) == 1 else None)
        self.numbers = np.arange(self.n_ids, self.n_ids + _CHARS)
        pairs = []
        for piece, i in self.ids.items():
            if len(piece) == 1:
                self.numbers[ord(piece)] = i
            for at in range(1, len(piece)):
                left, right = number(piece[:at]), number(piece[at:])
                if left is not None and right is not None:
                    pairs.append((left * (self.n_ids + _CHARS) + right, self.place[piece], i))
        # The last row stands for pairs that don't join.
        self.pairs, self.pair_places, self.joined = np.array(sorted(pairs) + [(_NEVER, _NEVER, 0)]).T.copy()

    def _find(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        keys = left * (self.n_ids + _CHARS) + right
        at = np.searchsorted(self.pairs, keys)
        return np.where(self.pairs[at] == keys, at, -1)

    def merge(self, text: str) -> tuple[int, ...]:
        """The ids of a stretch of normalised text, by the agenda."""
        place = self.place.get
        symbols = list(text)
        n = len(symbols)
        after, before = list(range(1, n + 1)), list(range(-1, n))
        # An entry is the place of the joined piece in score order, then the position of the pair.
        agenda = [p + i for i, p in enumerate(map(place, map(add, symbols, symbols[1:]))) if p is not None]
        heapify(agenda)
        while agenda:
            top = heappop(agenda)
            i = top & _POSITION
            j = after[i]
            # Skip pairs of which a side has been joined to something else.
            if j == n or not symbols[i] or place(piece := symbols[i] + symbols[j]) != top - i:
                continue
            symbols[i], symbols[j] = piece, ""
            after[i] = k = after[j]
            before[k] = i
            if k < n and (p := place(piece + symbols[k])) is not None:
                heappush(agenda, p + i)
            h = before[i]
            if h >= 0 and (p := place(symbols[h] + piece)) is not None:
                heappush(agenda, p + h)
        out = []
        for symbol in filter(None, symbols):
            found = self.ids.get(symbol)
            out += [self.bytes[b] for b in symbol.encode()] if found is None else [found]
        return tuple(out)

    def _merge_together(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many short words, one after another, and their numbers."""
        symbols = self.numbers[np.frombuffer("".join(words).encode("utf-32-le"), dtype=np.uint32)]
        word = np.repeat(np.arange(len(words)), [len(w) for w in words])
        # The pair that begins at each symbol.
        pair = np.append(np.where(word[1:] == word[:-1], self._find(symbols[:-1], symbols[1:]), -1), -1)
        done = []
        while len(word):
            first = np.flatnonzero(np.diff(word, prepend=-1))
            top = np.minimum.reduceat(self.pair_places[pair] + np.arange(len(word)), first)
            # Words without a pair that joins are set aside.
            live = np.repeat(top < _NEVER, np.diff(first, append=len(word)))
            done.append((word[~live], symbols[~live]))
            i = (np.cumsum(live) - 1)[top[top < _NEVER] & _POSITION]
            symbols, word, pair = symbols[live], word[live], pair[live]
            symbols[i] = self.joined[pair[i]]
            stays = np.ones(len(word), dtype=bool)
            stays[i + 1] = False
            i = (np.cumsum(stays) - 1)[i]
            symbols, word, pair = symbols[stays], word[stays], pair[stays]
            for left in (i[i > 0] - 1, i):
                right = np.minimum(left + 1, len(word) - 1)
                near = (word[left] == word[right]) & (left < right)
                pair[left] = np.where(near, self._find(symbols[left], symbols[right]), -1)
        word, symbols = map(np.concatenate, zip(*done))
        order = np.argsort(word, kind="stable")
        word, symbols = word[order], symbols[order]
        odd = symbols >= self.n_ids
        if odd.any():
            spelled = [[self.bytes[b] for b in chr(i - self.n_ids).encode()] for i in symbols[odd].tolist()]
            sizes = np.ones(len(symbols), dtype=np.int64)
            sizes[odd] = [len(s) for s in spelled]
            word, symbols, odd = (np.repeat(x, sizes) for x in (word, symbols, odd))
            symbols[odd] = list(chain.from_iterable(spelled))
        return symbols, np.bincount(word, minlength=len(words))

    def merge_words(self, words: list[str]) -> list[tuple[int, ...]]:
        """``merge`` for many short words at once."""
        ids, sizes = self._merge_together(words)
        ends = np.cumsum(sizes).tolist()
        ids = ids.tolist()
        return [tuple(ids[a:b]) for a, b in zip([0, *ends], ends)]

    def _forget(self):
        """No word is known: ``known`` numbers the words, and by number there is
        where a word's ids begin in ``known_ids``, how many they are and whether
        the library agrees on them."""
        self.known: dict[str, int] = defaultdict(count().__next__)
        self.known_ids = np.zeros(0, dtype=np.int32)
        self.starts, self.sizes, self.agreed = np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64), np.zeros(0, dtype=bool)

    def _learn(self, words: list[str]) -> tuple[list[str], int]:
        """Encode new words, which have the next numbers.  Returns the long ones,
        whose ids come last, and where those begin."""
        is_long = np.fromiter(map(len, words), np.int64, len(words)) > REMEMBERED_CHARS
        short = [w for w in words if len(w) <= REMEMBERED_CHARS]
        long = [w for w in words if len(w) > REMEMBERED_CHARS]
        ids, sizes = self._merge_together(short) if short else (self.known_ids[:0], self.sizes[:0])
        merged = [self.merge(w) for w in long]
        kept = len(self.known_ids) + len(ids)
        self.known_ids = np.concatenate([self.known_ids, ids.astype(np.int32), *[np.array(m, dtype=np.int32) for m in merged]])
        order = np.concatenate([np.flatnonzero(~is_long), np.flatnonzero(is_long)])
        sizes = np.concatenate([sizes, np.array([len(m) for m in merged], dtype=np.int64)])
        starts = len(self.known_ids) - sizes.sum() + np.cumsum(sizes) - sizes
        agreed = self._agreed([*short, *long], starts, sizes)
        for name, new in (("starts", starts), ("sizes", sizes), ("agreed", agreed)):
            placed = np.empty_like(new)
            placed[order] = new
            setattr(self, name, np.concatenate([getattr(self, name), placed]))
        return long, kept

    def _agreed(self, words: list[str], starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Whether the library encodes each word alike."""
        # The library puts the first space itself; a single one has nothing to join.
        theirs = self.library.encode([w[1:] for w in words], num_threads=1)
        agreed = np.fromiter(map(len, theirs), np.int64, len(words)) == sizes
        if agreed.all():
            same = np.fromiter(chain.from_iterable(theirs), np.int32, sizes.sum()) == self.known_ids[starts[0]:]
            if same.all():
                return agreed
        return np.array([w == SPACE or ids == self.known_ids[a:a + n].tolist()
                         for w, ids, a, n in zip(words, theirs, starts.tolist(), sizes.tolist())])

    def encode_flat(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The ids of whole texts one after another, without end tokens, where
        each text ends, and whether the library agrees on every word of it."""
        words = [self.words.findall(self.library.normalize(text)) for text in texts]
        if len(self.starts) > REMEMBERED:
            self._forget()
        ends = np.cumsum([0, *map(len, words)])
        before = len(self.known)
        numbers = np.fromiter(map(self.known.__getitem__, chain.from_iterable(words)), np.int64, ends[-1])
        new = list(islice(reversed(self.known), len(self.known) - before))[::-1]
        long, kept = self._learn(new) if new else ([], len(self.known_ids))
        sizes = self.sizes[numbers]
        to = np.concatenate([[0], np.cumsum(sizes)])
        ids = self.known_ids[np.repeat(self.starts[numbers] - to[:-1], sizes) + np.arange(to[-1])]
        disputes = np.concatenate([[0], np.cumsum(~self.agreed[numbers])])[ends]
        # Long words come back too seldom to be kept.
        self.known_ids = self.known_ids[:kept]
        for w in long:
            del self.known[w]
        return ids, to[ends[1:]], disputes[1:] == disputes[:-1]

    def encode(self, texts: list[str]) -> tuple[list[list[int]], list[bool]]:
        """The ids of whole texts, without an end token, and whether the library
        agrees on every word of them."""
        ids, ends, agreed = self.encode_flat(texts)
        return [part.tolist() for part in np.split(ids, ends[:-1])], agreed.tolist()


def encode_pieces(docs: DataFrame, vocabulary: PieceVocabulary, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``ids`` (array<int>, an end token last), ``decoded`` (the text
    that the ids stand for) and ``agrees`` (whether the library encodes every
    word alike), one row per row of ``docs``.

    A null text counts as empty and has the end token only."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def encode(batches):
        own = shared.value
        end = own.library.eos_id()
        for batch in slices(batches, 256):
            texts = [t or "" for t in batch.column("text").to_pylist()]
            ids, ends, agrees = own.encode_flat(texts)
            ids = np.insert(ids, ends, end)
            ends += np.arange(1, len(texts) + 1)
            decoded = own.library.decode([part.tolist() for part in np.split(ids, ends[:-1])], num_threads=1)
            lists = pa.ListArray.from_arrays(pa.array(np.append(0, ends), pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays([batch.column("key"), lists, pa.array(decoded, pa.string()), pa.array(agrees)],
                                             ["key", "ids", "decoded", "agrees"])

    narrow = docs.select(F.col(key).alias("key"), F.col(text).cast("string").alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return narrow.mapInArrow(encode, f"key {kind}, ids array<int>, decoded string, agrees boolean").withColumnRenamed("key", key)


def document_pieces(spark: SparkSession, tables_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document encoded and decoded again: the number of its tokens, and
    digests of the ids and of the decoded text to compare with other tools'."""
    docs = read_table(spark, tables_dir, "documents")
    return encode_pieces(docs, PieceVocabulary(model_path)).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " "), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"), "agrees")
