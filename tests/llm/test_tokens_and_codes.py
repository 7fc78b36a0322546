"""Vector codes, token alignment and piece encoding against plain versions.

All texts here are made up for the tests."""

import math
import os
import random
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
import tokenizers

from tessera.llm import alignment, pieces, tokenizer, vector_codes
from tessera.llm.tokenizer import ByteTokenizer

PARTS = ["the", "ing", " ", "  ", "\n", "\t", "▁", "你", "é", "\U0001f600", "\x00", "<s>", "</s>", "<0x41>", "a", "b. ",
         "<|endoftext|>", "1234", "'s ", " "]
TEXTS = [None, "", " ", "one", "one", "▁", "end \U0001f600", " \n" * 3000, "x" * 3000 + " " * 40, "你好" * 200] + [
    "".join(random.Random(i).choices(PARTS, k=i % 60)) for i in range(200)]


def model_file(name):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


@pytest.fixture(scope="module")
def library():
    return sentencepiece.SentencePieceProcessor(model_file=model_file("piece_bpe_32k.model"))


@pytest.fixture(scope="module")
def docs(spark):
    """The texts with an extra column named like a result's."""
    rows = [(i if i % 50 else None, t, 1) for i, t in enumerate(TEXTS)]
    return spark.createDataFrame(rows, "doc_id long, text string, ids int")


def test_pieces_equal_the_library(spark, docs, library):
    got = pieces.encode_pieces(docs, pieces.PieceVocabulary()).collect()
    want = [library.encode(t or "", add_eos=True) for t in TEXTS]
    assert Counter((r["doc_id"], tuple(r["ids"]), r["decoded"]) for r in got) == Counter(
        (i if i % 50 else None, tuple(ids), library.decode(ids)) for i, ids in enumerate(want))
    assert all(r["agrees"] for r in got)
    assert pieces.encode_pieces(docs.limit(0), pieces.PieceVocabulary()).count() == 0


def test_long_and_short_stretches_are_merged_alike():
    vocabulary = pieces.PieceVocabulary()
    words = [w for t in TEXTS if t for w in vocabulary.words.findall(vocabulary.library.normalize(t))]
    assert vocabulary.merge_words(words) == [vocabulary.merge(w) for w in words]
    text = "ab" * 200_000
    assert vocabulary.encode([text]) == (vocabulary.library.encode([text]), [True])


def test_known_words_are_forgotten_when_there_are_too_many(monkeypatch):
    monkeypatch.setattr(pieces, "REMEMBERED", 5)
    vocabulary = pieces.PieceVocabulary()
    for i in range(20):
        text = f"a{i} b{i} the end"
        assert vocabulary.encode([text]) == (vocabulary.library.encode([text]), [True])
        assert len(vocabulary.known) < 12


def test_texts_are_encoded_into_one_array_and_long_words_are_not_kept(library):
    vocabulary = pieces.PieceVocabulary()
    texts = [t or "" for t in TEXTS]
    for _ in range(2):
        ids, ends, agrees = vocabulary.encode_flat(texts)
        assert [part.tolist() for part in np.split(ids, ends)[:-1]] == library.encode(texts) and agrees.all()
    assert max(map(len, vocabulary.known)) <= pieces.REMEMBERED_CHARS
    before = len(vocabulary.known_ids)
    vocabulary.encode_flat(["y" * 5000])
    assert len(vocabulary.known_ids) == before


def test_a_word_that_the_library_encodes_otherwise_is_told():
    vocabulary = pieces.PieceVocabulary()
    vocabulary.pair_places[:] = pieces._NEVER
    assert vocabulary.encode(["", "the end"])[1] == [True, False]


def test_common_ends_equal_set_intersection():
    draw = random.Random(4)
    for _ in range(300):
        a, b = (sorted(draw.sample(range(400), draw.randrange(1, 300))) for _ in range(2))
        in_a, in_b = alignment.common_ends(a, b)
        assert [a[i] for i in in_a] == [b[i] for i in in_b] == sorted(set(a) & set(b))


def byte_values():
    """The byte that each character of a byte-level vocabulary stands for."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    other = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + n): b for n, b in enumerate(other)}


def plain_alignment(library):
    """n_a, n_b, n_groups, n_links, groups, n_best and count_sum of every text, group by group."""
    byte_level = tokenizers.Tokenizer.from_file(model_file("byte_bpe_50k.json"))
    byte_level.encode_special_tokens = True
    value = byte_values()
    rows = []
    for text in TEXTS:
        a = byte_level.encode(" " + text, add_special_tokens=False).ids if text else []
        b = library.encode(text) if text else []
        a_bytes = [bytes(value[c] for c in byte_level.id_to_token(i)) for i in a]
        b_bytes = [bytes([i - 3]) if library.is_byte(i) else library.id_to_piece(i).replace("▁", " ").encode() for i in b]
        if not text or b"".join(b_bytes) != (" " + text).encode():
            rows.append((0, 0, 0, [], ""))
            continue
        ends = [np.cumsum([len(t) for t in side]).tolist() for side in (a_bytes, b_bytes)]
        groups, i, j = [], 0, 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            i2, j2 = ends[0].index(end) + 1, ends[1].index(end) + 1
            groups.append((a[i:i2], b[j:j2]))
            i, j = i2, j2
        rows.append((len(a), len(b), len(groups), [(x, y) for g, h in groups for x in g for y in h],
                     ";".join(",".join(map(str, g)) + "|" + ",".join(map(str, h)) for g, h in groups)))
    counts = Counter(pair for row in rows for pair in set(row[3]))
    best = defaultdict(int)
    for (a, _), n in counts.items():
        best[a] = max(best[a], n)
    return [(n_a, n_b, n, len(links), text, sum(counts[p] == best[p[0]] for p in links), sum(counts[p] for p in links))
            for n_a, n_b, n, links, text in rows]


@pytest.mark.parametrize("table_pairs", [1 << 20, 50])
def test_alignment_equals_a_plain_one(spark, docs, library, table_pairs):
    aligned = alignment.align_tokens(docs, ByteTokenizer(), pieces.PieceVocabulary())
    got = alignment.score_links(aligned, library.get_piece_size(), table_pairs)
    names = ["doc_id", "n_a", "n_b", "n_groups", "n_links", "groups", "n_best", "count_sum"]
    assert Counter(tuple(r) for r in got.select(*names).collect()) == Counter(
        (i if i % 50 else None, *row) for i, row in enumerate(plain_alignment(library)))


def test_alignment_of_no_texts(spark, docs):
    aligned = alignment.align_tokens(docs.limit(0), ByteTokenizer(), pieces.PieceVocabulary())
    assert alignment.score_links(aligned, 32000).count() == 0
    assert alignment.score_links(alignment.align_tokens(docs.limit(2), ByteTokenizer(), pieces.PieceVocabulary()), 32000).count() == 2


def test_long_blank_runs_encode_like_short_ones(monkeypatch):
    own = ByteTokenizer()
    assert own.decode(own.encode("a" + " " * 10 ** 6 + "b")) == "a" + " " * 10 ** 6 + "b"
    assert len(own.encode("a" * 10 ** 6)) < 10 ** 6
    monkeypatch.setattr(tokenizer, "LONGEST_BLANK", 3)
    for seed in range(3000):
        text = "".join(random.Random(seed).choices(["a", "b c", " ", "  ", "\n", "\t", "\x1c", "\xa0", ".", "9"], k=seed % 20))
        assert own.encode(text) == own.encoding.encode_ordinary(text)


def plain_codes(rows, parts):
    """Codes, errors and codebooks by the definition, value by value; ``rows``: (key, whole components)."""
    width = len(rows[0][1]) // parts
    cut = lambda v, p: v[p * width:(p + 1) * width]
    rows = sorted(rows)
    books = [[cut(v, p) for _, v in rows[:vector_codes.ENTRIES]] for p in range(parts)]

    def assign():
        out = []
        for _, v in rows:
            far = [[sum((a - b) ** 2 for a, b in zip(cut(v, p), entry)) for entry in books[p]] for p in range(parts)]
            out.append([(d.index(min(d)), min(d)) for d in far])
        return out

    for _ in range(vector_codes.ROUNDS):
        held = defaultdict(list)
        for (_, v), near in zip(rows, assign()):
            for p, (entry, _) in enumerate(near):
                held[p, entry].append(cut(v, p))
        for (p, entry), vectors in held.items():
            books[p][entry] = [sum(c) // len(vectors) for c in zip(*vectors)]
    return {k: ([c for c, _ in near], sum(d for _, d in near)) for (k, _), near in zip(rows, assign())}, books


def test_vector_codes_equal_the_definition(spark):
    draw = np.random.default_rng(6)
    vectors = {i: v.tolist() for i, v in enumerate(draw.normal(0, 0.3, (300, 8)).round(2))}
    vectors |= {i: v.tolist() for i, v in enumerate(draw.normal(0, 0.3, (20, 6)), 400)}
    odd = [(900, None), (901, []), (902, [0.1] * 7 + [None]), (903, [float("nan")] * 8), (904, [float("-inf")] * 8), (905, [1e30] * 8)]
    labels = lambda i: None if i % 7 == 0 else i % 3
    frame = spark.createDataFrame([(i, v, labels(i), "x") for i, v in [*vectors.items(), *odd]],
                                  "vec_id long, embedding array<double>, label int, whole string")
    coded, books = vector_codes.compress_vectors(frame.repartition(5), parts=4)
    want = {}
    for size, padded in ((8, 8), (6, 8)):
        rows = [(i, [math.floor(256 * x) for x in v] + [0] * (padded - size)) for i, v in vectors.items() if len(v) == size]
        codes, book = plain_codes(rows, 4)
        want |= codes
        assert books[size].tolist() == book
    assert {r["vec_id"]: (r["codes"], r["error"]) for r in coded.collect()} == want
    total = Counter()
    for i, (_, error) in want.items():
        total[labels(i)] += error
    for share in (vector_codes.HOT_SHARE, 0.3):
        vector_codes.HOT_SHARE, before = share, vector_codes.HOT_SHARE
        got = vector_codes.with_group_total(coded, "label", "error", "sum").collect()
        vector_codes.HOT_SHARE = before
        assert Counter((r["vec_id"], r["sum"]) for r in got) == Counter((i, total[labels(i)]) for i in want)
    coded, books = vector_codes.compress_vectors(frame.filter("vec_id >= 900"))
    assert coded.count() == 0 and books == {}
