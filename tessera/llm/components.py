"""Connected components of a large graph by alternating star contractions.

Each round points every node's larger neighbours at its smallest neighbour,
then every node and its smaller neighbours at the smallest of them.  Edges
never outnumber the input, and the rounds grow with the logarithm of the
longest chain.  Every round is written to the shared work folder, so a lost
executor costs no more than the round at hand.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.plans.common import output_dir, write_parquet


def _larger_to_smallest(edges: DataFrame) -> DataFrame:
    both = edges.select(F.col("a").alias("u"), F.col("b").alias("v")).union(
        edges.select(F.col("b").alias("u"), F.col("a").alias("v")))
    least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return both.filter("v > u").join(least, "u").select(F.col("v").alias("a"), F.col("m").alias("b"))


def _smaller_to_smallest(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("a", "b").alias("u"), F.least("a", "b").alias("v"))
    least = down.groupBy("u").agg(F.min("v").alias("m"))
    others = down.join(least, "u").filter("v <> m").select(F.col("v").alias("a"), F.col("m").alias("b"))
    return others.union(least.select(F.col("u").alias("a"), F.col("m").alias("b")))


def component_roots(edges: DataFrame) -> DataFrame:
    """``node``, ``root`` for every node of ``edges`` (columns ``a``, ``b``)
    but the roots themselves; a root is the smallest node of its component.
    Loops and repeated edges are allowed."""
    folder = output_dir(edges.sparkSession, "components")
    seen, number = None, 0
    edges = write_parquet(edges.filter("a <> b").distinct(), f"{folder}/0")
    while True:
        digest = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if digest == seen or not digest[0]:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root"))
        seen, number = digest, number + 1
        edges = write_parquet(_smaller_to_smallest(_larger_to_smallest(edges)).distinct(), f"{folder}/{number}")
