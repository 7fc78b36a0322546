"""Visual question answering preparation: pairing, vocabularies, encoding.

Questions and annotations are separate record lists aligned by position; a
question pairs with the annotation at the same (split, pos).  Vocabularies
are ordered by (frequency down, text up), so ids do not depend on input
order.  Token ids are assigned across range partitions (no single-task
window), and token lookup is a join, so the vocabulary may be large.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from tessera.functions.arrays import pad_left
from tessera.operators.ordinals import row_numbers

UNK = "UNK"


def union_splits(**frames: DataFrame) -> DataFrame:
    """Training, validation (or any named) record sets as one table with a
    ``split`` column; duplicates are kept."""
    out = None
    for name, df in frames.items():
        tagged = df.withColumn("split", F.lit(name))
        out = tagged if out is None else out.unionByName(tagged, allowMissingColumns=True)
    return out


def pair_questions_answers(questions: DataFrame, annotations: DataFrame) -> DataFrame:
    """Question and annotation rows matched on (split, pos).  Both sides grow
    with the data, so neither is broadcast, however small its files are."""
    q = questions.select("split", "pos", "question_id", "question")
    a = annotations.select("split", "pos", "image_id",
                           F.col("multiple_choice_answer").alias("answer"))
    return q.join(a.hint("merge"), ["split", "pos"]).select(
        "split", "pos", "question_id", "image_id", "question", "answer")


def answer_vocabulary(answers: DataFrame, col: str = "answer", top_n: int = 1000) -> DataFrame:
    """The ``top_n - 1`` most frequent non-null answers with ids 0.. in
    (frequency down, text up) order, plus UNK with id ``top_n - 1``.
    Only the limited rows are numbered, so the window is bounded by top_n."""
    spark = answers.sparkSession
    counts = (answers.filter(F.col(col).isNotNull())
              .groupBy(F.col(col).alias("answer")).agg(F.count(F.lit(1)).alias("frequency")))
    top = counts.orderBy(F.desc("frequency"), F.asc("answer")).limit(top_n - 1)
    w = Window.orderBy(F.desc("frequency"), F.asc("answer"))
    ids = top.withColumn("answer_id", (F.row_number().over(w) - 1).cast("int"))
    unk = spark.createDataFrame([(UNK, top_n - 1, None)], "answer string, answer_id int, frequency long")
    return ids.select("answer", "answer_id", "frequency").unionByName(unk)


def known_answers(vocab: DataFrame) -> DataFrame:
    return vocab.filter(F.col("frequency").isNotNull()).select("answer", "answer_id")


def keep_known_answers(pairs: DataFrame, vocab: DataFrame) -> DataFrame:
    """Examples whose answer is in the vocabulary (UNK excluded), with its id;
    the vocabulary has at most top_n rows, so it is broadcast."""
    return pairs.join(F.broadcast(known_answers(vocab)), "answer")


def token_vocabulary(tokens: DataFrame, col: str = "tokens", threshold: int = 0) -> DataFrame:
    """Tokens with frequency > threshold, ids 1.. by (frequency down, token
    up); 0 is padding and UNK is the count + 1."""
    spark = tokens.sparkSession
    counts = (tokens.select(F.explode(col).alias("token"))
              .groupBy("token").agg(F.count(F.lit(1)).alias("frequency"))
              .filter(F.col("frequency") > threshold))
    ranked = row_numbers(counts, [F.desc("frequency"), F.asc("token")], name="token_id", start=1)
    ranked = ranked.withColumn("token_id", F.col("token_id").cast("int"))
    n = ranked.count()
    unk = spark.createDataFrame([(UNK, n + 1, None)], "token string, token_id int, frequency long")
    return ranked.select("token", "token_id", "frequency").unionByName(unk)


def encode_tokens(df: DataFrame, keys: list[str], tokens: str, vocab: DataFrame,
                  unk_id: int, name: str = "ids") -> DataFrame:
    """Token -> id in order; tokens outside the vocabulary take ``unk_id``.
    An example with no tokens gets an empty array."""
    exploded = df.select(*keys, F.posexplode_outer(tokens).alias("tpos", "token"))
    looked = exploded.join(vocab.select("token", "token_id"), "token", "left")
    ids = F.when(F.col("tpos").isNull(), F.lit(None)).otherwise(
        F.struct("tpos", F.coalesce("token_id", F.lit(unk_id)).alias("id")))
    grouped = looked.groupBy(*keys).agg(F.sort_array(F.collect_list(ids)).alias("_s"))
    return grouped.select(*keys, F.transform("_s", lambda s: s["id"]).alias(name))


def pad_ids(ids: str, length: int):
    return pad_left(ids, length)
