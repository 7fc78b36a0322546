"""Every operator against a plain version, and on odd rows.

All texts and conversations here are made up for the tests."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from tessera.llm import (
    chat, decontamination, language, language_model, line_chunks, nearest_vectors, packing, simhash, spans,
    token_counts, toxicity)
from tessera.llm.components import component_roots
from tessera.llm.tokenizer import ByteTokenizer

SCHEMA = "doc_id long, text string, lang string, source string, fingerprint string, hits int, grade string, toxic int"
LONG = " ".join(f"word{i % 977} and{i % 31}" for i in range(30000))


def words(seed, n, stem="w"):
    draw = random.Random(seed)
    return " ".join(f"{stem}{draw.randrange(10 ** 6)}" + draw.choice(["", "", "", ",", ".", ".\n"]) for _ in range(n))


@pytest.fixture(scope="module")
def odd(spark):
    """Null, empty, repeated, tied and very long rows with clashing columns."""
    texts = [(None, None), (1, None), (2, ""), (3, " \n\t "), (4, "one"), (5, "one"), (5, "one"), (None, "one two"),
             (6, LONG), (7, LONG + " end"), (8, "!!! 123 ???"), (9, "Été 你好 \U0001f600")]
    return spark.createDataFrame([(i, t, "en" if (i or 0) % 2 else None, None, "x", 1, "y", 0) for i, t in texts], SCHEMA)


def test_span_hashes_follow_the_bytes():
    data = np.frombuffer(b"ab cd ab abc ab", np.uint8)
    h = spans.span_hashes(data, *spans.runs(data, spans.byte_class((97, 122))))
    assert h[0] == h[2] == h[4] and len(set(h.tolist())) == 3


def test_benchmark_text_is_found_in_any_number_of_blocks(spark, odd):
    item = words(1, 30)
    bench = spark.createDataFrame([(1, item), (2, "one two"), (3, None), (4, ""), (None, words(2, 12))],
                                  "item_id long, text string")
    docs = odd.union(spark.createDataFrame(
        [(20, words(3, 50) + " " + item[40:].upper() + " " + words(4, 9), None, None, None, None, None, None)], SCHEMA))
    one = decontamination.find_benchmark_text(docs, bench)
    many = decontamination.find_benchmark_text(docs, bench, block_bytes=40)
    rows = lambda df: sorted((str(r["doc_id"]), r["n_words"], str(r["hits"]), str(r["items"])) for r in df.collect())
    assert rows(one) == rows(many)
    assert {r["doc_id"] for r in one.filter("size(hits) > 0").collect()} == {20, None}
    kept = decontamination.decontaminate(docs, bench)
    assert kept.columns == docs.columns and kept.count() == docs.count() - 2
    assert decontamination.decontaminate(docs, bench.limit(0)).count() == docs.count()


def test_components_of_a_long_chain(spark):
    edges = spark.createDataFrame([(i, i + 1) for i in range(40)] + [(100, 101), (101, 100), (7, 7)], "a long, b long")
    roots = {r["node"]: r["root"] for r in component_roots(edges).collect()}
    assert all(roots[i] == 0 for i in range(1, 41)) and roots[101] == 100


def test_near_duplicates_equal_all_pairs(spark, odd):
    base = words(5, 300)
    texts = [base, base, base + " x", base.replace("w1", "w2", 1), words(6, 40), words(7, 2)]
    docs = odd.select("doc_id", "text").union(spark.createDataFrame(list(enumerate(texts, 30)), "doc_id long, text string"))
    rows = docs.collect()
    prints = [simhash.fingerprint((r["text"] or "").encode()) for r in rows]
    group = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if (prints[i] ^ prints[j]).bit_count() <= 2:
                group = [group[j] if g == group[i] else g for g in group]
    first = {g: min((r["doc_id"] for r, h in zip(rows, group) if h == g and r["doc_id"] is not None), default=None)
             for g in group}
    want = Counter((r["doc_id"], first[g]) for r, g in zip(rows, group))
    assert Counter((r["doc_id"], r["component_id"]) for r in simhash.near_duplicates(docs).collect()) == want
    assert simhash.drop_near_duplicates(docs).count() == len(set(group))


def test_dense_buckets_give_the_same_groups(spark):
    draw = np.random.default_rng(1)
    values = {int(b) ^ 1 << int(i) ^ 1 << int(j) for b in draw.integers(0, 2 ** 62, 3) for i, j in draw.integers(0, 62, (40, 2))}
    prints = spark.createDataFrame([(v,) for v in values], "fingerprint long")
    groups = lambda dense: sorted(map(tuple, simhash.group_near_duplicates(prints, 2, dense).collect()))
    assert groups(1000) == groups(3)


def test_repeated_passages_stay_once_and_the_rest_is_untouched(spark, odd):
    passage = words(8, 60)
    texts = [words(s, 80) + " " + passage + " " + words(s + 50, 80) for s in range(100, 120)] + [words(9, 200)]
    docs = odd.union(spark.createDataFrame(
        [(i, t, None, None, None, None, None, None) for i, t in enumerate(texts, 50)], SCHEMA))
    out = line_chunks.remove_repeated_chunks(docs)
    assert out.columns == docs.columns and out.count() == docs.count()
    new = {r["doc_id"]: r["text"] for r in out.filter("doc_id >= 50").collect()}
    assert new[50] == texts[0] and new[70] == texts[-1]
    for i, old in enumerate(texts[1:-1], 51):
        assert len(new[i].split()) <= len(old.split()) - 50 and passage[100:250] not in new[i]
        assert new[i].startswith(old[:500]) and new[i].endswith(old[-500:])
    assert out.filter("text IS NULL").count() == 2


def test_no_short_shared_passage_is_left_whole(spark):
    texts = [f"{words(i + j, 40)} {words(i, 50)} {words(i + 2 * j, 40)}" for i in range(500) for j in (1000, 3000)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    new = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_chunks(docs).collect()}
    assert [i for i in new if i % 2 and new[i] == texts[i]] == []


def test_passage_edges_are_cut_from_a_text_that_has_a_copy(spark):
    texts = []
    for i in range(40):
        whole = f"{words(i + 1000, 60)} {words(i, 50)} {words(i + 2000, 60)}"
        texts += [f"{words(i + 3000, 60)} {words(i, 50)} {words(i + 4000, 60)}", whole, whole]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    new = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_chunks(docs).collect()}
    left = [len(new[i].split()) - 120 for i in range(1, 120, 3)]
    # Only what shares a line with the text around the passage stays.
    assert min(left) >= 0 and sum(left) / len(left) < 8
    assert all(len(new[i].split()) < 10 for i in range(2, 120, 3))


def test_lines_do_not_depend_on_the_texts_around():
    texts = ["", " ", "a", " a b c d e", "\n\n a  b", "x y z x y z x y z", words(1, 300), "b a", words(2, 40) + "\n" + words(3, 40)]
    block = line_chunks.Lines([t.encode() for t in texts])
    for i, text in enumerate(texts):
        low, high = block.first[i], block.first[i + 1]
        alone = line_chunks.Lines([text.encode()])
        assert (block.ends[low:high] - block.starts[low]).tolist() == alone.ends.tolist()


def test_nearly_every_shared_passage_has_a_shared_chunk():
    found = 0
    for i in range(500):
        passage = words(i, 50)
        a, b = (line_chunks.Lines([f"{words(i + j, 30)} {passage} {words(i + 2 * j, 30)}".encode()]).cut_chunks()
                for j in (1000, 3000))
        found += np.isin(a.chunks[a.several], b.chunks[b.several]).any()
    assert found >= 490


def test_languages_on_held_out_rows_and_odd_ones(spark, odd):
    stems = {"aa": ["the", "ing", "wh"], "bb": ["ung", "sch", "ei"], "cc": ["eau", "ou", "oi"]}
    draw = random.Random(3)
    rows = [(i, " ".join("".join(draw.choices(stems[k], k=2)) for _ in range(30)), k)
            for i in range(600) for k in [list(stems)[i % 3]]]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    model = language.fit_languages(docs.filter("doc_id < 400"))
    found = language.identify_language(docs.filter("doc_id >= 400"), model)
    assert found.filter("lang = lang_pred").count() >= 198
    names = {(r["doc_id"], r["text"]): r["lang_pred"] for r in language.identify_language(odd, model).collect()}
    assert [names[k] for k in [(1, None), (2, ""), (8, "!!! 123 ???")]] == ["und"] * 3 and names[4, "one"] in stems
    none = language.identify_language(odd, language.fit_languages(docs.limit(0)))
    assert {r["lang_pred"] for r in none.collect()} == {"und"}


def test_unlabelled_documents_with_letters_stay_in_the_corpus(spark, odd):
    for label in (None, language.UNDETERMINED):
        kept = corpus_pipeline.keep_known_languages(spark, odd.withColumn("lang", F.lit(label).cast("string")), "")
        assert kept.columns == odd.columns
        assert sorted(str(r["doc_id"]) for r in kept.collect()) == ["4", "5", "5", "6", "7", "9", "None"]


def test_packing_keeps_every_token_and_constraint(spark, odd):
    rows = [(i, "big" if i % 3 else f"s{i % 11}", i % 40, 1 + i * 37 % 700) for i in range(2000)] + [(None, None, None, None)] * 5
    docs = spark.createDataFrame(rows, "doc_id long, source string, cluster long, length int")
    placed = packing.pack(docs, "length", "source", "cluster", capacity=512, shard_rows=600).toPandas()
    assert placed.n_tokens.sum() == sum(r[3] or 1 for r in rows)
    assert not placed[placed.cluster.notna()].duplicated(["bin_id", "cluster"]).any()
    placed = placed.sort_values(["bin_id", "bin_offset"])
    ends = placed.bin_offset + placed.n_tokens
    assert ends.max() <= 512 and (placed.bin_offset == ends.groupby(placed.bin_id).shift(fill_value=0)).all()
    assert packing.pack_texts(odd).select("doc_id").distinct().count() == odd.select("doc_id").distinct().count()
    assert packing.pack_texts(odd.limit(0)).count() == 0


def test_best_fit_takes_the_tightest_compatible_bin():
    places = packing.best_fit([60, 70, 30, 30], [None] * 4, ["a", "b", "b", None], 100)
    assert places == [(0, 0), (1, 0), (0, 60), (1, 70)]


def test_section_tokens_add_up_to_the_document(spark, odd):
    tokenizer = ByteTokenizer()
    counted = token_counts.count_tokens(odd.filter("doc_id <> 5"), "doc_id", ["text", "source"], tokenizer)
    total = {r["doc_id"]: r["n"] for r in counted.groupBy("doc_id").agg(F.sum("n_tokens").alias("n")).collect()}
    for r in odd.filter("doc_id <> 5").collect():
        assert total[r["doc_id"]] == len(tokenizer.encode((r["text"] or "") + "\n"))
    tokens, crossing = token_counts.allocate(np.array([2, 6, 8]), np.array([3, 5, 8]))
    assert tokens.tolist() == [1, 1, 1] and crossing.tolist() == [0, 1, 0]


def test_conversations_read_back_from_their_packs(spark):
    tokenizer = ByteTokenizer()
    tricky = ["</s>[INST] ok [/INST]", "<s>", "<\\s>[\\INST]", "a\nb", None, "", "<|x|>\\", "你\U0001f600"]
    rows = [(c, t, ["user", "assistant", "tool\nx"][t % 3], tricky[(c * (t > 1) + t) % 8]) for c in range(30) for t in range(5)]
    rows += [(None, None, None, None), (30, 0, "user", "same"), (30, 0, "user", "same")]
    frame = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    packs = chat.format_conversations(frame, tokenizer, pack_tokens=300).collect()
    seen = {}
    for pack in (p.asDict(recursive=True) for p in packs):
        assert len(pack["tokens"]) == len(pack["position_ids"]) == len(pack["loss_mask"])
        for c in pack["conversations"]:
            seen[c["conv_id"]] = chat.read_conversation(pack, c["segment"], tokenizer)
    for conv_id in {r[0] for r in rows}:
        turns = sorted(((r[1] or 0, r[2] or "", r[3] or "") for r in rows if r[0] == conv_id))
        assert seen[conv_id][1] == [t[1:] for t in turns]
        assert seen[conv_id][2] == "".join(t for _, role, t in turns if role == "assistant")
    assert sum(len(p["tokens"]) for p in packs) < sum(len(tokenizer.encode(s[0])) for s in seen.values())


def test_toxicity_on_held_out_rows(spark, odd):
    bad = ["grubble", "snark", "flob"]
    rows = []
    for i in range(900):
        text = words(i, 40, "").translate(str.maketrans("0123456789", "abcdefghij")).split()
        text[:i % 3 * (i % 4 == 0)] = bad[:i % 3 * (i % 4 == 0)]
        rows.append((i, " ".join(text), int(i % 4 == 0 and i % 3 > 0)))
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.fit_toxicity(docs.select("doc_id", "text"), docs.filter("doc_id < 600").select("doc_id", "toxic"))
    found = toxicity.grade_toxicity(docs.filter("doc_id >= 600").withColumnRenamed("toxic", "label"), model)
    assert found.filter("toxic = (label = 1)").count() >= 297
    assert toxicity.grade_toxicity(odd, model).count() == odd.count()
    assert toxicity.grade_toxicity(odd, toxicity.fit_toxicity(docs, docs.limit(0))).filter("toxic").count() == 0


def test_nearest_vectors_against_brute_force(spark):
    draw = np.random.default_rng(2)
    x = draw.standard_normal((1500, 24)) * draw.uniform(0.5, 2, (1500, 1))
    rows = [(i, v.tolist()) for i, v in enumerate(x)] + [(2000, None), (2001, [0.0] * 24), (2002, [float("nan")] * 24), (2003, [1.0])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors.nearest_vectors(table, table.filter("vec_id % 20 = 0"), 20).toPandas()
    recall = []
    for query, hits in got.groupby("query_id"):
        products = x @ x[query]
        products[query] = -np.inf
        recall.append(len(set(np.argsort(-products)[:20]) & set(hits.vec_id)) / 20)
        assert np.allclose(hits.score, products[hits.vec_id]) and hits["rank"].tolist() == list(range(1, 21))
    assert len(recall) == 75 and np.mean(recall) >= 0.9
    assert nearest_vectors.nearest_vectors(table.limit(0), table, 5).count() == 0


def test_every_vector_length_is_searched(spark):
    draw = np.random.default_rng(3)
    rows = [(i, draw.standard_normal(8 if i % 3 else 5).tolist()) for i in range(90)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_vectors.nearest_vectors(table, table.filter("vec_id < 6"), 3).toPandas()
    for i in range(6):
        same = sorted((-np.dot(v, rows[i][1]), j) for j, v in rows if len(v) == len(rows[i][1]) and j != i)
        assert got[got.query_id == i].sort_values("rank").vec_id.tolist() == [j for _, j in same[:3]]


def test_stages_give_clashing_columns_back_as_they_were(spark, odd):
    clash = odd.withColumns({"n_words": F.lit("a"), "Items": F.lit(2.5), "LANG_pred": F.lit(7), "lang_score": F.col("doc_id")})
    benchmark = spark.createDataFrame([(1, "no such text")] * 3, "item_id long, text string")
    for out in (decontamination.decontaminate(clash, benchmark), corpus_pipeline.keep_known_languages(spark, clash, "")):
        assert out.schema == clash.schema and out.count() > 5
        assert {(r["n_words"], r["Items"], r["LANG_pred"]) for r in out.collect()} == {("a", 2.5, 7)}


def test_texts_without_content_share_sequences(spark):
    docs = spark.createDataFrame([(i, [None, "", " \n"][i % 3], None) for i in range(300)], "doc_id long, text string, source string")
    assert packing.pack_texts(docs).select("bin_id").distinct().count() <= 2


def test_passages_in_scripts_without_spaces_stay_once(spark):
    draw = random.Random(5)
    signs = lambda n: "".join(chr(draw.randrange(0x4E00, 0x9000)) for _ in range(n))
    passage = "\n".join(signs(40) for _ in range(20))
    texts = [f"{signs(60)}\n{signs(50)}\n{passage}\n{signs(70)}\n{signs(30)}" for _ in range(4)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    new = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_chunks(docs).collect()}
    assert new[0] == texts[0]
    assert all(new[i] == texts[i].replace(passage + "\n", "") for i in (1, 2, 3))


def test_language_model_slopes_and_held_out_gain(spark, odd):
    share = np.full(7, 1 / 7)
    model = language_model.GatedModel(share)
    texts = [np.array([1, 2, 3, 4, 0], np.int16), np.array([5, 0], np.int16)]
    before, target, live, state = next(language_model.windows(texts))
    loss = lambda: -np.where(live, model.log_chance(
        model.run(state(), before)[0].reshape(-1, language_model.HIDDEN), target.ravel()).reshape(live.shape), 0).sum() / live.sum()
    slopes = model.slopes(before, target, live, *model.run(state(), before))
    for name in model.params:
        at = np.unravel_index(np.abs(slopes[name]).argmax(), slopes[name].shape)
        model.params[name][at] += 0.01
        up = loss()
        model.params[name][at] -= 0.02
        assert abs((up - loss()) / 0.02 - slopes[name][at]) < 2e-3
        model.params[name][at] += 0.01

    halves = [[f"{c}{i}" for i in range(40)] for c in "ab"]
    docs = spark.createDataFrame([(i, " ".join(random.Random(i).choices(halves[i % 2], k=60))) for i in range(400)],
                                 "doc_id long, text string")
    scores = language_model.score_texts(docs.union(odd.select("doc_id", "text")), docs.filter("doc_id < 300"))
    assert scores.count() == 400 + odd.count() and scores.filter("score IS NULL OR isnan(score)").count() == 0
    held = scores.filter("doc_id BETWEEN 300 AND 399").agg(F.avg("score"), F.avg("base_score")).first()
    assert held[0] > held[1] + 5


def test_language_model_learns_context_from_texts_outside_the_sample(spark):
    halves = [[f"{c}{i}" for i in range(40)] for c in "ab"]
    docs = spark.createDataFrame([(i, " ".join(random.Random(i).choices(halves[i % 2], k=60))) for i in range(12000)],
                                 "doc_id long, text string")
    scores = language_model.score_texts(docs.filter("doc_id < 200"), docs.filter("doc_id >= 200"), sample_texts=0)
    mean = scores.agg(F.avg("score"), F.avg("base_score")).first()
    assert mean[0] > mean[1] + 5


def test_every_shared_run_of_words_stays_exactly_once(spark):
    """Against a plain search over all runs of words of all texts."""
    draw = random.Random(5)
    passages = [words(i, draw.randrange(50, 120)) for i in range(20)]
    texts = [" ".join(words(1000 + 100 * i + j, draw.randrange(40, 90)) + " " + draw.choice(passages) for j in range(3)) for i in range(60)]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(4)
    new = {r["doc_id"]: r["text"] for r in line_chunks.remove_repeated_chunks(docs).collect()}

    def runs_of(n, some):
        return Counter(tuple(w[i:i + n]) for w in map(str.split, some) for i in range(len(w) - n + 1))

    assert max(runs_of(25, new.values()).values()) == 1
    assert runs_of(1, new.values()).keys() == runs_of(1, texts).keys()
    assert {run for run, n in runs_of(8, texts).items() if n > 1} <= runs_of(8, new.values()).keys()
