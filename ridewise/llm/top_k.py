"""Exact top-k inner-product search with ball trees, shard by shard.

Vectors are rounded down to integers after scaling, so scores are exact (up to 2**53).  The rows are dealt
to shards of bounded size; each shard becomes one ball tree (nested balls with a centre and a
radius).  Queries travel in blocks.  For a block the nodes are visited in the order of their
bound ``query . centre + |query| * radius``; a query leaves a branch whose bound cannot beat its
current k-th score.  The k-th scores found in each query's first shard are shared with all the
others, which then mostly prune.

Results: vectors that are missing, empty, or hold a missing or non-finite component take no
part; vectors of another length than the query's are no candidates.  Ties go to the smaller id.
A query with fewer than k candidates gets all of them.  Repeated ids are rows of their own, but a
row never matches its own id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ridewise.session import run_dir

SCALE = 64
K = 20
#: Rows of one shard, vectors of one leaf and queries of one block.
SHARD_ROWS = 16_384
LEAF = 256
BLOCK = 1024

SCHEMA = "query_id long, vec_id long, score long"


def whole_vectors(vectors: DataFrame, id_column: str = "vec_id", column: str = "embedding") -> DataFrame:
    """``(id, vector)`` with scaled integer components, for the rows that can take part."""
    value = F.col(column).cast("array<double>")
    finite = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    scaled = F.transform(value, lambda x: F.floor(x * SCALE).cast("double"))
    return (vectors.filter(F.col(id_column).isNotNull() & value.isNotNull() & (F.size(value) > 0) & finite)
            .select(F.col(id_column).cast("long").alias("id"), scaled.alias("vector")))


class BallTree:
    """Nested balls over the rows of one shard, split at the median of their widest direction."""

    def __init__(self, ids: np.ndarray, rows: np.ndarray):
        self.order = np.lexsort((ids,))
        self.ids, self.rows = ids[self.order], rows[self.order]
        self.nodes: list[tuple[int, int, np.ndarray, float, int, int]] = []
        self._grow(0, len(ids))

    def _grow(self, a: int, b: int) -> int:
        part = self.rows[a:b]
        centre = part.mean(axis=0)
        radius = float(np.sqrt(((part - centre) ** 2).sum(axis=1).max())) * (1 + 1e-9) + 1e-6
        at = len(self.nodes)
        self.nodes.append((a, b, centre, radius, -1, -1))
        if b - a > LEAF and radius > 1e-5:
            far = part[((part - centre) ** 2).sum(axis=1).argmax()]
            other = part[((part - far) ** 2).sum(axis=1).argmax()]
            order = np.argsort(part @ (far - other), kind="stable")
            self.rows[a:b], self.ids[a:b] = part[order], self.ids[a:b][order]
            middle = (a + b) // 2
            self.nodes[at] = (a, b, centre, radius, self._grow(a, middle), self._grow(middle, b))
        return at

    def search(self, query_ids: np.ndarray, queries: np.ndarray, floor: np.ndarray, k: int):
        """The best scores and ids of every query, given a k-th score already known elsewhere."""
        scores = np.full((len(queries), k), -np.inf)
        ids = np.full((len(queries), k), np.iinfo(np.int64).max)
        norms = np.sqrt((queries**2).sum(axis=1)) * (1 + 1e-9)

        def bound(node: int, rows: np.ndarray) -> np.ndarray:
            _, _, centre, radius, _, _ = self.nodes[node]
            rounding = 1e-12 * np.sqrt((centre**2).sum())
            return queries[rows] @ centre + norms[rows] * (radius + rounding) + 1e-6

        def visit(node: int, rows: np.ndarray, bounds: np.ndarray) -> None:
            rows = rows[bounds >= np.maximum(floor[rows], scores[rows, -1])]
            if not len(rows):
                return
            a, b, _, _, left, right = self.nodes[node]
            if left < 0:
                found = queries[rows] @ self.rows[a:b].T
                found[query_ids[rows][:, None] == self.ids[a:b]] = -np.inf
                found[found < floor[rows][:, None]] = -np.inf
                all_scores = np.concatenate([scores[rows], found], axis=1)
                all_ids = np.concatenate([ids[rows], np.broadcast_to(self.ids[a:b], found.shape)], axis=1)
                best = np.lexsort((all_ids, -all_scores), axis=1)[:, :k]
                scores[rows] = np.take_along_axis(all_scores, best, axis=1)
                ids[rows] = np.take_along_axis(all_ids, best, axis=1)
                return
            children = sorted(((x, bound(x, rows)) for x in (left, right)), key=lambda c: -c[1].mean())
            for child, bounds in children:
                visit(child, rows, bounds)

        if len(self.rows):
            everyone = np.arange(len(queries))
            visit(0, everyone, bound(0, everyone))
        return scores, ids


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy().reshape(len(flat), -1).copy()


def _searcher(k: int):
    def search(table: pa.Table) -> pa.Table:
        """One shard against one block of queries; query rows carry the k-th score known so far."""
        query = table.column("query").to_numpy()
        rows, asked = table.filter(pa.array(~query)), table.filter(pa.array(query))
        empty = pa.table({"query_id": pa.array([], pa.int64()), "vec_id": pa.array([], pa.int64()),
                          "score": pa.array([], pa.int64())})
        if not rows.num_rows or not asked.num_rows:
            return empty
        tree = BallTree(rows.column("id").to_numpy(), _matrix(rows.column("vector")))
        ids = asked.column("id").to_numpy()
        scores, found = tree.search(ids, _matrix(asked.column("vector")), asked.column("floor").to_numpy(), k)
        keep = np.isfinite(scores)
        return pa.table({"query_id": np.repeat(ids, keep.sum(axis=1)), "vec_id": found[keep],
                         "score": scores[keep].astype(np.int64)})
    return search


def top_k_inner_products(vectors: DataFrame, is_query: Column, k: int = K) -> DataFrame:
    """The k best partners of every query among all rows of ``vectors(id, vector)`` but itself.

    Returns ``query_id, rank, vec_id, score``.  ``is_query`` is a condition on ``id``.
    """
    spark = vectors.sparkSession
    folder = run_dir(spark, "top-k")

    def stored(df: DataFrame, name: str) -> DataFrame:
        df.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    vectors = stored(vectors.withColumn("width", F.size("vector")), "vectors")
    total = vectors.count()
    shards = max(1, -(-total // SHARD_ROWS))
    asked = vectors.filter(is_query)
    blocks = max(1, -(-asked.count() // BLOCK))
    rows = vectors.withColumn("shard", F.pmod(F.xxhash64("id"), F.lit(shards)).cast("int"))
    asked = (asked.withColumn("block", F.pmod(F.xxhash64("id", F.lit("block")), F.lit(blocks)).cast("int"))
             .withColumn("first", F.pmod("block", F.lit(shards)).cast("int")))
    columns = ["width", "shard", "block", "id", "vector", "floor", "query"]

    def searched(queries: DataFrame, pairs: DataFrame) -> DataFrame:
        """Send each shard's rows to the query blocks that ``pairs(shard, block)`` lists for it."""
        near = rows.join(pairs, "shard").withColumns({"floor": F.lit(0.0), "query": F.lit(False)})
        return (near.select(columns).union(queries.withColumn("query", F.lit(True)).select(columns))
                .groupBy("width", "shard", "block").applyInArrow(_searcher(k), SCHEMA))

    own = asked.withColumn("shard", F.col("first")).withColumn("floor", F.lit(float("-inf")))
    first = stored(searched(own, own.select("shard", "block").distinct()), "first")
    if shards > 1:
        known = first.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("kth"))
        others = (asked.join(known.withColumnRenamed("query_id", "id"), "id", "left")
                  .withColumn("floor", F.when(F.col("n") >= k, F.col("kth").cast("double"))
                              .otherwise(float("-inf")))
                  .withColumn("shard", F.explode(F.sequence(F.lit(0), F.lit(shards - 1))))
                  .filter("shard != first"))
        first = first.union(searched(others, others.select("shard", "block").distinct()))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (first.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
