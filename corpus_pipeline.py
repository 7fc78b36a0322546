"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept.  Its result is
written as Parquet to the shared work folder and read again, so a lost
executor never costs more than the stage at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.llm.decontamination import decontaminate
from tessera.llm.language import UNDETERMINED, fit_languages, identify_language
from tessera.llm.line_chunks import remove_repeated_chunks
from tessera.llm.packing import pack_texts
from tessera.llm.simhash import drop_near_duplicates
from tessera.llm.spans import set_aside
from tessera.plans.common import output_dir, write_parquet
from tessera.tables import read_table


def keep_known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language can be told; texts without letters go.  Where no
    document has a language label, all texts with letters stay."""
    model = fit_languages(docs.filter(F.col("lang") != UNDETERMINED))
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    named, back = set_aside(docs, "lang_pred", "lang_score", "lang_unclear")
    known = identify_language(named, model).filter(F.col("lang_pred") != UNDETERMINED)
    return known.select(*named.columns).withColumnsRenamed(back)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each shared passage left in its first one only."""
    return remove_repeated_chunks(docs)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near-duplicates."""
    return drop_near_duplicates(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that share no passage with the benchmark."""
    return decontaminate(docs, read_table(spark, sf_dir, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where every token of the remaining documents goes."""
    return pack_texts(docs)


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", cut_repeated_passages),
    ("near_dedup", keep_one_of_each_group),
    ("decontamination", drop_benchmark_texts),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table of a folder."""
    docs = read_table(spark, sf_dir, "documents")
    folder = output_dir(spark, "corpus-pipeline")
    for number, (name, stage) in enumerate(STAGES, 1):
        docs = write_parquet(stage(spark, docs, sf_dir), f"{folder}/{number}-{name}")
    return docs
