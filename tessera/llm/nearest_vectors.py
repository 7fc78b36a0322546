"""Approximate nearest neighbours by collision counting on sorted projections.

Vectors are projected on random orthonormal bases (one, or more for short
vectors), one sorted array per direction.
A query opens a window around its own projection in every array and widens all
windows step by step (virtual rehashing).  A vector that falls into the windows
of at least ``SHARE`` of the directions is a candidate; widening stops once a
block has enough of them.  Candidates are verified on the original vectors.

To serve the largest inner product, vectors get one more component that makes
their lengths equal; then the nearest vector has the largest product.

Queries are broadcast in chunks of bounded size; vectors are dealt evenly over
tasks, each of which returns its own best ``k`` for every query.
"""

from __future__ import annotations

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tessera.tables import read_table

BLOCK = 16384
TASK_ROWS = 1 << 16
QUERY_CHUNK = 16384
#: Least number of directions.
DIRECTIONS = 64
#: Share of directions in which a candidate must be near the query.
SHARE = 0.8
#: Least share of a block that is verified, besides k.
VERIFY = 0.05
FIRST_WIDTH, WIDEN = 0.16, 1.2


def usable(vector: str) -> Column:
    """Whether a vector is neither null nor zero and has finite components only."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


class Block:
    """Sorted projections of up to ``BLOCK`` vectors."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray, longest: float, basis: np.ndarray):
        self.ids, self.vectors = ids, vectors
        unit = vectors / longest
        rest = np.sqrt(np.maximum(0, 1 - (unit ** 2).sum(axis=1, keepdims=True)))
        projected = np.hstack([unit, rest]) @ basis
        self.order = np.argsort(projected, axis=0, kind="stable").T.astype(np.int32).copy()
        self.sorted = np.sort(projected, axis=0).T.copy()
        self.steps: dict[int, tuple] = {}

    def windows(self, queries: np.ndarray, step: int) -> tuple[np.ndarray, np.ndarray]:
        """Begin and end of every query's window in each sorted array."""
        if step not in self.steps:
            width = FIRST_WIDTH * WIDEN ** step
            pairs = list(zip(self.sorted, queries.T))
            self.steps[step] = (np.stack([s.searchsorted(q - width) for s, q in pairs], axis=1),
                                np.stack([s.searchsorted(q + width, "right") for s, q in pairs], axis=1))
        return self.steps[step]

    def candidates(self, queries: np.ndarray, at: int, k: int) -> np.ndarray:
        """Rows that collide often enough with query number ``at``."""
        n, directions = len(self.ids), len(self.sorted)
        wanted, need = min(n, k + int(VERIFY * n)), int(np.ceil(SHARE * directions))
        hits = np.zeros(n, dtype=np.uint16)
        inner = None
        for step in count():
            begin, end = (x[at].tolist() for x in self.windows(queries, step))
            if inner is None:
                for row, a, d in zip(self.order, begin, end):
                    hits[row[a:d]] += 1
            else:
                for row, a, b, c, d in zip(self.order, begin, *inner, end):
                    hits[row[a:b]] += 1
                    hits[row[c:d]] += 1
            found = np.flatnonzero(hits >= need)
            if len(found) >= wanted:
                return found
            inner = begin, end

    def nearest(self, query_id: int, query: np.ndarray, queries: np.ndarray, at: int, k: int):
        """(ids, products) of the best k candidates of query number ``at``."""
        rows = self.candidates(queries, at, k + 1)
        rows = rows[self.ids[rows] != query_id]
        products = self.vectors[rows] @ query
        order = np.lexsort((self.ids[rows], -products))[:k]
        return self.ids[rows][order], products[order]


def nearest_vectors(vectors: DataFrame, queries: DataFrame, k: int = 20, key: str = "vec_id",
                    vector: str = "embedding") -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``key`` and ``score`` of each query's
    ``k`` best found, by largest inner product, ties to the smaller key.

    A vector never finds its own key.  Vectors are compared with those of their
    own length.  Null, zero and not finite ones take no part.  Repeated keys count once."""
    spark = vectors.sparkSession
    take = lambda df: df.filter(usable(vector)).select(
        F.col(key).alias("id"), F.col(vector).cast("array<double>").alias("v"))
    rows, asked = take(vectors), take(queries)
    sizes = rows.groupBy(F.size("v").alias("size")).agg(
        F.count(F.lit(1)).alias("n"), F.max(F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))).alias("longest"))
    found = None
    for top in sizes.join(asked.select(F.size("v").alias("size")).distinct(), "size").orderBy("size").collect():
        same = F.size("v") == top["size"]
        part = _search(rows.filter(same), asked.filter(same), top["size"], top["n"], top["longest"], k)
        found = part if found is None else found.union(part)
    if found is None:
        return spark.createDataFrame([], f"query_id long, rank int, {key} long, score double")
    best = F.slice(F.array_distinct(F.sort_array(F.flatten(F.collect_list("near")))), 1, k)
    return (found.groupBy("query_id").agg(best.alias("near")).select("query_id", F.posexplode("near").alias("at", "hit"))
            .select("query_id", (F.col("at") + 1).alias("rank"), F.col("hit.id").alias(key), (-F.col("hit.loss")).alias("score")))


def _search(rows: DataFrame, asked: DataFrame, size: int, n_rows: int, longest: float, k: int) -> DataFrame:
    """``query_id`` and ``near``, the best ``k`` of each task, over vectors of one length."""
    spark = rows.sparkSession
    schema = "query_id long, near array<struct<loss:double,id:long>>"
    rows = rows.repartition(max(spark.sparkContext.defaultParallelism, -(-n_rows // TASK_ROWS)))
    size += 1
    draw = np.random.default_rng(5)
    basis = np.hstack([np.linalg.qr(draw.standard_normal((size, size)))[0] for _ in range(-(-DIRECTIONS // size))])
    chunks = max(1, -(-asked.count() // QUERY_CHUNK))
    found = None
    for chunk in range(chunks):
        part = asked.filter(F.pmod(F.xxhash64("id"), F.lit(chunks)) == chunk).dropDuplicates(["id"]).toArrow()
        shared = spark.sparkContext.broadcast((part["id"].to_numpy(), _matrix(part["v"].combine_chunks())))

        def search(batches, shared=shared):
            ids, asked = shared.value
            batches = list(batches)
            if not batches or not len(ids):
                return
            table = pa.Table.from_batches(batches).sort_by("id")
            keys, matrix = table["id"].to_numpy(), _matrix(table["v"].combine_chunks())
            keys, once = np.unique(keys, return_index=True)
            matrix = matrix[once]
            blocks = [Block(keys[i:i + BLOCK], matrix[i:i + BLOCK], longest, basis) for i in range(0, len(keys), BLOCK)]
            unit = asked / np.linalg.norm(asked, axis=1, keepdims=True)
            projected = np.hstack([unit, np.zeros((len(unit), 1))]) @ basis
            near = []
            for at, (query_id, query) in enumerate(zip(ids.tolist(), asked)):
                best = [b.nearest(query_id, query, projected, at, k) for b in blocks]
                found, products = (np.concatenate(x) for x in zip(*best))
                order = np.lexsort((found, -products))[:k]
                near.append([{"loss": -s, "id": i} for s, i in zip(products[order].tolist(), found[order].tolist())])
            yield pa.RecordBatch.from_arrays([pa.array(ids), pa.array(near, pa.list_(pa.struct(
                [("loss", pa.float64()), ("id", pa.int64())])))], ["query_id", "near"])

        result = rows.mapInArrow(search, schema)
        found = result if found is None else found.union(result)
    return found


def _matrix(column: pa.Array) -> np.ndarray:
    flat = column.flatten().to_numpy(zero_copy_only=False)
    return flat.reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all."""
    vectors = read_table(spark, tables_dir, "embeddings").select("vec_id", "embedding")
    return nearest_vectors(vectors, vectors.filter("vec_id % 20 = 0"), 20)
