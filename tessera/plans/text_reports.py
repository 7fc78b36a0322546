"""Corpus and column reports: word length totals and unpaired values."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tessera.operators import text as T
from tessera.plans.common import output_dir, sub
from tessera.sources.sinks import pair_line
from tessera.tables import read_table, spread


def word_length_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Total length per word over ``documents.text``, ranked largest first,
    and written as '(word,total)' lines in rank order."""
    docs = spread(read_table(spark, tables_dir, "documents").select("text"))
    totals = T.word_length_totals(docs, "text")
    ranked = T.rank_by_total(totals, "total_length", "word")
    # The join that adds the ranks may have moved the rows.
    n = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (ranked.repartitionByRange(n, "rank").sortWithinPartitions("rank").select(pair_line("word", "total_length").alias("value"))
     .write.mode("overwrite").text(sub(output_dir(spark, "word_length_report", out_dir), "lines")))
    return ranked.select("word", "total_length", "rank")


def unpaired_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order keys of ``lineitem`` that occur in exactly one row."""
    lineitem = read_table(spark, tables_dir, "lineitem").select("l_orderkey")
    return T.unpaired_values(lineitem, "l_orderkey")


WORD_LENGTH_REPORT_SQL = r"""
WITH words AS (
    SELECT unnest(string_split(regexp_replace(text, '\r\n|\r|\n', ' ', 'g'), ' ')) AS word
    FROM documents WHERE text IS NOT NULL
),
totals AS (
    SELECT word, CAST(sum(length(word)) AS BIGINT) AS total_length
    FROM words WHERE word <> '' GROUP BY word
)
SELECT word, total_length,
       CAST(row_number() OVER (ORDER BY total_length DESC, word) AS INTEGER) AS rank
FROM totals
"""

UNPAIRED_VALUES_SQL = """
SELECT l_orderkey AS value FROM lineitem GROUP BY l_orderkey HAVING count(*) = 1
"""
