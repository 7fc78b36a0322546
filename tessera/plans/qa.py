"""Visual question answering jobs over ``vqa_questions``, ``vqa_annotations``
and the ``image_embeddings`` feature store.

From question and annotation records to encoded examples (padded token ids,
answer id, image id), batches, attached image features, coverage reports and
a trained answer classifier.
"""

from __future__ import annotations

import hashlib
import json
import os

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.functions import array_to_vector
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.functions.text import regex_tokens
from tessera.operators import bag_classifier as B
from tessera.operators import features as FS
from tessera.operators import qa as Q
from tessera.operators import sequence as S
from tessera.operators.ordinals import row_numbers
from tessera.operators.scores import batch_mean_accuracy as _batch_mean_accuracy
from tessera.plans.common import output_dir, sub, write_parquet
from tessera.plans.history import history_entries
from tessera.session import work_root
from tessera.sources import stores
from tessera.tables import read_table, table_path

TOP_N = 1000
THRESHOLD = 0
MODEL_ID = "vgg16_fc7"
WIDTH = 128
#: Slots for the counts of hashed question tokens.
BAG_WIDTH = 2048
IMAGE_TEMPLATE = "{split}/{split}_{id}.jpg"
# Part of the parameters of every written dataset stage; a new layout of the
# stage tables gets a new number so old folders are never reused.
STAGE_VERSION = 1
# The same for the saved answer model.
MODEL_VERSION = 2


class MissingEmbeddingError(RuntimeError):
    """Raised by a strict feature attachment when examples lack embeddings."""


def _questions(spark, tables_dir):
    return read_table(spark, tables_dir, "vqa_questions")


def _annotations(spark, tables_dir):
    return read_table(spark, tables_dir, "vqa_annotations")


def qa_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Questions paired with the annotation at the same split and position."""
    return Q.pair_questions_answers(_questions(spark, tables_dir), _annotations(spark, tables_dir))


def answer_vocabulary(spark: SparkSession, tables_dir: str, top_n: int = TOP_N) -> DataFrame:
    ann = _annotations(spark, tables_dir).select(F.col("multiple_choice_answer").alias("answer"))
    return Q.answer_vocabulary(ann, "answer", top_n)


def question_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Word tokens ([\\p{L}\\p{N}_]+, case kept) of every question row."""
    q = _questions(spark, tables_dir)
    return q.select("split", "pos", regex_tokens("question").alias("tokens")) \
        .withColumn("n_tokens", F.size("tokens").cast("int"))


def kept_examples(spark: SparkSession, tables_dir: str, top_n: int = TOP_N) -> DataFrame:
    """Pairs whose answer is in the answer vocabulary, with answer id and tokens."""
    vocab = answer_vocabulary(spark, tables_dir, top_n)
    return (Q.keep_known_answers(qa_pairs(spark, tables_dir), vocab)
            .withColumn("tokens", regex_tokens("question")))


def _question_vocab(kept: DataFrame, threshold: int) -> tuple[DataFrame, int]:
    vocab = Q.token_vocabulary(kept, "tokens", threshold)
    longest = kept.agg(F.max(F.size("tokens"))).first()[0] or 0
    return vocab, int(longest)


def question_vocabulary(spark: SparkSession, tables_dir: str, top_n: int = TOP_N,
                        threshold: int = THRESHOLD) -> DataFrame:
    """Token vocabulary over kept questions and the longest kept question."""
    vocab, longest = _question_vocab(kept_examples(spark, tables_dir, top_n), threshold)
    return vocab.withColumn("max_question_length", F.lit(longest).cast("int"))


def _stage_dir(spark, name, params):
    digest = hashlib.sha1(json.dumps(params, sort_keys=True).encode()).hexdigest()[:16]
    return os.path.join(work_root(spark), "tessera", "stages", f"{name}-{digest}")


def _inputs(spark: SparkSession, tables_dir: str, *names: str) -> dict:
    """Which rows a finished stage was made from."""
    return {name: [table_path(tables_dir, name), stores.table_state(spark, table_path(tables_dir, name))]
            for name in names}


def build_dataset(spark: SparkSession, tables_dir: str, top_n: int = TOP_N,
                  threshold: int = THRESHOLD, out_dir: str | None = None) -> dict:
    """Encoded examples plus both vocabularies and L, each written once and
    reused while the parameters match."""
    params = {"tables": _inputs(spark, tables_dir, "vqa_questions", "vqa_annotations"),
              "top_n": top_n, "threshold": threshold,
              "version": STAGE_VERSION}
    base = out_dir or _stage_dir(spark, "qa_dataset", params)
    cache = {}

    def kept():
        if "kept" not in cache:
            cache["kept"] = kept_examples(spark, tables_dir, top_n)
        return cache["kept"]

    answers = stores.materialize_stage(
        spark, sub(base, "answer_vocabulary"), params,
        lambda: answer_vocabulary(spark, tables_dir, top_n))

    def tokens():
        vocab, longest = _question_vocab(kept(), threshold)
        return vocab.withColumn("max_question_length", F.lit(longest).cast("int"))

    token_vocab = stores.materialize_stage(spark, sub(base, "question_vocabulary"), params, tokens)
    longest = int(token_vocab.agg(F.max("max_question_length")).first()[0] or 0)
    unk_id = int(token_vocab.filter(F.col("frequency").isNull()).agg(F.max("token_id")).first()[0])

    def examples():
        k = kept()
        enc = Q.encode_tokens(k, ["split", "pos"], "tokens",
                              token_vocab.filter(F.col("frequency").isNotNull()), unk_id)
        return (k.select("split", "pos", "image_id", "answer_id").join(enc.hint("merge"), ["split", "pos"])
                .select("split", "pos", "image_id", "answer_id",
                        Q.pad_ids("ids", longest).alias("question_ids")))

    ex = stores.materialize_stage(spark, sub(base, "examples"), params, examples, partition_by="split")
    return {"examples": ex, "answers": answers, "tokens": token_vocab, "max_length": longest,
            "path": base}


def qa_dataset_build(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Encoded examples: padded token ids, answer id and image id."""
    ex = build_dataset(spark, tables_dir)["examples"]
    return ex.select("split", "pos", "image_id", "answer_id", "question_ids")


def batch_assignment(spark: SparkSession, tables_dir: str, size: int = 200) -> DataFrame:
    """Consecutive batches of ``size`` examples per split in position order."""
    ex = build_dataset(spark, tables_dir)["examples"].select("split", "pos")
    numbered = row_numbers(ex, ["pos"], groups=["split"], name="n")
    return numbered.select("split", "pos", F.floor(F.col("n") / size).cast("int").alias("batch_no"))


def attach_features(spark: SparkSession, tables_dir: str, model_id: str = MODEL_ID,
                    width: int = WIDTH, strict: bool = True,
                    out_dir: str | None = None) -> DataFrame:
    """Each example's latest valid embedding.  Strict: fail, writing nothing,
    if any example has none.  Otherwise such examples are quarantined."""
    ex = build_dataset(spark, tables_dir)["examples"].select("split", "pos", "image_id")
    emb = FS.latest_embeddings(read_table(spark, tables_dir, "image_embeddings"), model_id, width)
    joined = FS.attach(ex, emb.hint("merge"))
    missing = joined.filter(F.col("embedding").isNull())
    if strict:
        n = missing.count()
        if n:
            raise MissingEmbeddingError(f"{n} examples have no valid {model_id} embedding")
        return joined.select("split", "pos", "image_id", "embedding")
    out = output_dir(spark, "qa_attach_features", out_dir)
    missing.select("split", "pos", "image_id").write.mode("overwrite").parquet(sub(out, "quarantine"))
    return joined.filter(F.col("embedding").isNotNull()).select("split", "pos", "image_id", "embedding")


def qa_attach_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each example's embedding; those without a valid one are quarantined."""
    return attach_features(spark, tables_dir, strict=False)


def question_type_baseline(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy on 'val' of always giving the commonest 'train' answer of the
    question's type, or of all types where the type is new.  Equal counts go to
    the answer that comes first."""
    ann = _annotations(spark, tables_dir).select("split", "question_type", F.col("multiple_choice_answer").alias("answer"))
    counts = ann.groupBy("split", "question_type", "answer").agg(F.count(F.lit(1)).alias("n"))
    best = F.min(F.struct((-F.col("n")).alias("rank"), "answer"))["answer"]
    train = counts.filter("split = 'train'")
    by_type = train.groupBy("question_type").agg(best.alias("own"))
    overall = train.groupBy("answer").agg(F.sum("n").alias("n")).agg(best.alias("common"))
    chosen = (counts.filter("split = 'val'").join(by_type, "question_type", "left").crossJoin(overall)
              .withColumn("guess", F.coalesce("own", "common")))
    rows = chosen.groupBy("question_type", F.col("guess").alias("answer")).agg(
        F.sum("n").alias("n_rows"), F.sum(F.when(chosen["answer"] == F.col("guess"), F.col("n")).otherwise(0)).alias("n_correct"))
    total = rows.agg((F.sum("n_correct") / F.sum("n_rows")).alias("overall_accuracy"))
    return rows.crossJoin(total).select("question_type", "answer", "n_rows", "n_correct",
                                        (F.col("n_correct") / F.col("n_rows")).alias("accuracy"), "overall_accuracy")


def unknown_question_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words of the phone question log that the question vocabulary lacks:
    uses, questions and devices per word."""
    asked, _ = history_entries(spark, tables_dir)
    words = (asked.select("device_id", "row_id", F.explode(regex_tokens("question")).alias("token"))
             .groupBy("token", "device_id", "row_id").agg(F.count(F.lit(1)).alias("n"))
             .groupBy("token", "device_id").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("questions"))
             .groupBy("token").agg(F.sum("n").alias("n_uses"), F.sum("questions").alias("n_questions"),
                                   F.count(F.lit(1)).alias("n_devices")))
    known = kept_examples(spark, tables_dir).select(F.explode("tokens").alias("token")).distinct()
    return words.join(known, "token", "left_anti")


def image_path(template: str = IMAGE_TEMPLATE):
    """File path of an image from its split and id padded to 12 digits."""
    fmt = template.replace("{split}", "%1$s").replace("{id}", "%2$012d")
    return F.format_string(fmt, F.col("split"), F.col("image_id"))


def distinct_qa_images(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each split's distinct images, once each, with their file path."""
    imgs = qa_pairs(spark, tables_dir).select("split", "image_id").distinct()
    return imgs.select("split", "image_id", image_path().alias("path"))


def answer_coverage(spark: SparkSession, tables_dir: str, top_n: int = TOP_N) -> DataFrame:
    """Share of annotations whose answer is in the vocabulary, per split and 'all'."""
    vocab = Q.known_answers(answer_vocabulary(spark, tables_dir, top_n)).select(
        "answer", F.lit(True).alias("known"))
    ann = _annotations(spark, tables_dir).select(
        "split", F.col("multiple_choice_answer").alias("answer"))
    flagged = ann.join(F.broadcast(vocab), "answer", "left")
    per = flagged.groupBy("split").agg(F.count(F.lit(1)).alias("n_annotations"),
                                       F.count_if(F.coalesce("known", F.lit(False))).alias("n_covered"))
    per = per.cache()
    total = per.agg(F.lit("all").alias("split"), F.sum("n_annotations").alias("n_annotations"),
                    F.sum("n_covered").alias("n_covered"))
    both = per.unionByName(total)
    return both.select("split", F.col("n_annotations").cast("long").alias("n_annotations"),
                       F.col("n_covered").cast("long").alias("n_covered"),
                       (F.col("n_covered") / F.col("n_annotations")).alias("coverage"))


def embedding_cache_gaps(spark: SparkSession, tables_dir: str, model_id: str = MODEL_ID,
                         width: int = WIDTH) -> DataFrame:
    """Question images without a valid stored embedding, and why."""
    images = _questions(spark, tables_dir).select("image_id")
    store = read_table(spark, tables_dir, "image_embeddings")
    return FS.cache_gaps(images, store, model_id, width)


def vector_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Value statistics of the stored embeddings per model; vectors that are
    null or hold a NaN are left out, copies count."""
    from tessera.functions.arrays import has_nan
    store = read_table(spark, tables_dir, "image_embeddings").select("model_id", "embedding")
    ok = store.filter(F.col("embedding").isNotNull() & ~has_nan("embedding"))
    return FS.vector_summary(ok, "model_id", "embedding")


def random_split_rows(spark: SparkSession, tables_dir: str, seed: int = 11) -> DataFrame:
    """Questions split at random into training (0.7) and test (0.3)."""
    from tessera.operators.splits import random_split
    q = _questions(spark, tables_dir).select("split", "pos")
    return random_split(q, {"training": 0.7, "test": 0.3}, seed)


def answer_model_path(spark: SparkSession, tables_dir: str, passes: int = 10, reg: float = 0.01,
                      width: int = BAG_WIDTH) -> str:
    """Registry folder of the answer model trained on these tables with these
    settings (the pipeline in ``model``, its vocabularies beside it)."""
    params = {"tables": _inputs(spark, tables_dir, "vqa_questions", "vqa_annotations", "image_embeddings"),
              "passes": passes, "reg": reg, "width": width, "version": MODEL_VERSION}
    return _stage_dir(spark, "qa_answer_model", params)


def qa_answer_model(spark: SparkSession, tables_dir: str, passes: int = 10, reg: float = 0.01,
                    width: int = BAG_WIDTH, out_dir: str | None = None) -> DataFrame:
    """Bag of question tokens plus the image embedding into a multinomial
    logistic regression over answer ids, trained on 'train' in ``passes`` passes;
    predictions for every 'val' example.  Coefficients grow as answers x features,
    so all tokens, however rare, are counted in ``width`` hashed slots.
    The model is saved with both vocabularies and the
    batch mean accuracy on val is written."""
    out = output_dir(spark, "qa_answer_model", out_dir)
    built = build_dataset(spark, tables_dir)
    feats = attach_features(spark, tables_dir, strict=False, out_dir=out)
    words = question_tokens(spark, tables_dir).select("split", "pos", F.col("tokens").alias("words"))
    data = write_parquet(
        built["examples"].select("split", "pos", "answer_id").join(
            feats.select("split", "pos", "embedding").hint("merge"), ["split", "pos"]).join(words.hint("merge"), ["split", "pos"]),
        sub(out, "examples"), partition_by="split").withColumn("emb", array_to_vector(F.col("embedding").cast("array<double>")))
    train = data.filter("split = 'train'")
    spread = train.select(Summarizer.metrics("mean", "std").summary(F.col("emb")).alias("s")).select("s.*").first()
    model = B.BagModel.new(width, np.array(spread["mean"]), np.array(spread["std"]), TOP_N, reg)
    slots = train.withColumn("slots", B.word_slots("words", width)).withColumn("slots", Q.pad_ids("slots", built["max_length"]))
    model = PipelineModel([B.BagClassifier(S.train(slots, model, "pos", range(passes), ids="slots"))])
    registry = answer_model_path(spark, tables_dir, passes, reg, width)
    for folder in (out, registry):
        model.write().overwrite().save(sub(folder, "model"))
        built["answers"].write.mode("overwrite").parquet(sub(folder, "answer_vocabulary"))
        built["tokens"].write.mode("overwrite").parquet(sub(folder, "question_vocabulary"))
    pred = model.transform(data.filter(F.col("split") == "val")).select(
        "pos", "answer_id", F.col("prediction").cast("int").alias("prediction"))
    return _report_predictions(pred, out)


def _report_predictions(pred: DataFrame, out: str) -> DataFrame:
    """Write val predictions and their batch mean accuracy."""
    pred = write_parquet(pred, sub(out, "predictions"))
    scored = pred.select(F.col("pos").alias("score_id"), F.lit(True).alias("scored"),
                         F.col("answer_id").alias("true_id"), "prediction")
    _batch_mean_accuracy(scored, 200).write.mode("overwrite").parquet(sub(out, "batch_mean_accuracy"))
    return pred


def question_sequence_model(spark: SparkSession, tables_dir: str, passes: int = 5, resume_from: str | None = None,
                            out_dir: str | None = None) -> DataFrame:
    """A recurrent network that reads a question's token ids in order, then its
    image embedding, and picks an answer id; trained on 'train', with
    predictions for every 'val' example.

    After each pass the model is saved with both vocabularies in ``pass-<n>``.
    ``resume_from`` names such a folder of the same tables, from which training
    goes on.  The batch mean accuracy on val is written."""
    out = output_dir(spark, "question_sequence_model", out_dir)
    built = build_dataset(spark, tables_dir)
    feats = attach_features(spark, tables_dir, strict=False, out_dir=out)
    data = write_parquet(built["examples"].select("split", "pos", "question_ids", "answer_id").join(
        feats.select("split", "pos", "embedding").hint("merge"), ["split", "pos"]), sub(out, "examples"), partition_by="split")

    def save(model: S.SequenceModel, number: int) -> None:
        folder = sub(out, f"pass-{number + 1}")
        built["answers"].write.mode("overwrite").parquet(sub(folder, "answer_vocabulary"))
        built["tokens"].write.mode("overwrite").parquet(sub(folder, "question_vocabulary"))
        S.save_model(spark, model, number + 1, sub(folder, "weights"))

    model, done = (S.load_model(spark, sub(resume_from, "weights")) if resume_from else
                   (S.SequenceModel.new(built["tokens"].count(), WIDTH, TOP_N), 0))
    model = S.train(data.filter("split = 'train'"), model, "pos", range(done, passes), after_pass=save)
    return _report_predictions(S.classify(data.filter("split = 'val'"), model, ["pos", "answer_id"]), out)


# ------------------------------------------------------ the same results in SQL

QA_PAIRS_SQL = """
SELECT q.split, q.pos, q.question_id, a.image_id, q.question, a.multiple_choice_answer AS answer
FROM vqa_questions q JOIN vqa_annotations a ON a.split = q.split AND a.pos = q.pos
"""

_VOCAB_SQL = """
WITH counts AS (
    SELECT multiple_choice_answer AS answer, count(*) AS frequency FROM vqa_annotations
    WHERE multiple_choice_answer IS NOT NULL GROUP BY multiple_choice_answer
),
top AS (
    SELECT answer, CAST(row_number() OVER (ORDER BY frequency DESC, answer) - 1 AS INTEGER) AS answer_id,
           frequency
    FROM counts ORDER BY frequency DESC, answer LIMIT 999
),
pairs AS (
    SELECT q.split, q.pos, q.question_id, a.image_id, q.question, a.multiple_choice_answer AS answer
    FROM vqa_questions q JOIN vqa_annotations a ON a.split = q.split AND a.pos = q.pos
),
kept AS (
    SELECT p.*, t.answer_id,
           coalesce(regexp_extract_all(p.question, '[\\p{L}\\p{N}_]+'), []) AS tokens
    FROM pairs p JOIN top t ON t.answer = p.answer
),
tok AS (
    SELECT token, count(*) AS frequency FROM (SELECT unnest(tokens) AS token FROM kept)
    GROUP BY token
),
tok_ids AS (
    SELECT token, CAST(row_number() OVER (ORDER BY frequency DESC, token) AS INTEGER) AS token_id,
           frequency FROM tok WHERE frequency > 0
),
longest AS (SELECT CAST(coalesce(max(len(tokens)), 0) AS INTEGER) AS l FROM kept)
"""

ANSWER_VOCABULARY_SQL = _VOCAB_SQL + """
SELECT answer, answer_id, frequency FROM top
UNION ALL SELECT 'UNK', 999, NULL
"""

QUESTION_TOKENS_SQL = """
SELECT split, pos, coalesce(regexp_extract_all(question, '[\\p{L}\\p{N}_]+'), []) AS tokens,
       CAST(len(coalesce(regexp_extract_all(question, '[\\p{L}\\p{N}_]+'), [])) AS INTEGER) AS n_tokens
FROM vqa_questions
"""

QUESTION_VOCABULARY_SQL = _VOCAB_SQL + """
SELECT token, token_id, frequency, (SELECT l FROM longest) AS max_question_length FROM tok_ids
UNION ALL
SELECT 'UNK', CAST((SELECT count(*) FROM tok_ids) + 1 AS INTEGER), NULL, (SELECT l FROM longest)
"""

QA_DATASET_BUILD_SQL = _VOCAB_SQL + """
, flat AS (SELECT split, pos, unnest(tokens) AS token, generate_subscripts(tokens, 1) AS tpos FROM kept),
enc AS (
    SELECT f.split, f.pos,
           list(coalesce(i.token_id, (SELECT count(*) + 1 FROM tok_ids)) ORDER BY f.tpos) AS ids
    FROM flat f LEFT JOIN tok_ids i ON i.token = f.token
    GROUP BY f.split, f.pos
)
SELECT k.split, k.pos, k.image_id, k.answer_id,
       CAST(list_concat(list_transform(range(lg.l), lambda x: 0), coalesce(e.ids, []))
            [len(coalesce(e.ids, [])) + 1:] AS INTEGER[]) AS question_ids
FROM kept k LEFT JOIN enc e ON e.split = k.split AND e.pos = k.pos, longest lg
"""

BATCH_ASSIGNMENT_SQL = _VOCAB_SQL + """
SELECT split, pos, CAST(floor((row_number() OVER (PARTITION BY split ORDER BY pos) - 1) / 200) AS INTEGER)
       AS batch_no
FROM kept
"""

DISTINCT_QA_IMAGES_SQL = """
SELECT DISTINCT a.split, a.image_id,
       a.split || '/' || a.split || '_' || lpad(CAST(a.image_id AS VARCHAR), 12, '0') || '.jpg' AS path
FROM vqa_questions q JOIN vqa_annotations a ON a.split = q.split AND a.pos = q.pos
"""

ANSWER_COVERAGE_SQL = _VOCAB_SQL + """
, flagged AS (
    SELECT a.split, t.answer IS NOT NULL AS known
    FROM vqa_annotations a LEFT JOIN top t ON t.answer = a.multiple_choice_answer
)
SELECT split, count(*) AS n_annotations, count(*) FILTER (WHERE known) AS n_covered,
       (count(*) FILTER (WHERE known)) / count(*) AS coverage
FROM flagged GROUP BY split
UNION ALL
SELECT 'all', count(*), count(*) FILTER (WHERE known), (count(*) FILTER (WHERE known)) / count(*)
FROM flagged
"""

VECTOR_SUMMARY_SQL = """
WITH v AS (
    SELECT model_id, embedding FROM image_embeddings
    WHERE embedding IS NOT NULL AND len(list_filter(embedding, lambda x: isnan(x))) = 0
),
n AS (SELECT model_id, count(*) AS n_vectors FROM v GROUP BY model_id),
s AS (
    SELECT model_id, count(x) AS n_values, avg(x) AS mean, stddev_pop(x) AS stddev,
           min(x) AS min, max(x) AS max
    FROM (SELECT model_id, CAST(unnest(embedding) AS DOUBLE) AS x FROM v) GROUP BY model_id
)
SELECT n.model_id, n.n_vectors, s.n_values, s.mean, s.stddev, s.min, s.max
FROM n JOIN s ON s.model_id = n.model_id
"""

EMBEDDING_CACHE_GAPS_SQL = """
WITH imgs AS (SELECT DISTINCT image_id FROM vqa_questions),
rows AS (
    SELECT image_id,
           count(*) FILTER (WHERE embedding IS NOT NULL AND len(embedding) = 128
                            AND len(list_filter(embedding, lambda x: isnan(x))) = 0) AS n_valid
    FROM image_embeddings WHERE model_id = 'vgg16_fc7' GROUP BY image_id
)
SELECT i.image_id, CASE WHEN r.image_id IS NULL THEN 'missing' ELSE 'invalid' END AS reason
FROM imgs i LEFT JOIN rows r ON r.image_id = i.image_id
WHERE coalesce(r.n_valid, 0) = 0
"""
