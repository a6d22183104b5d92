"""Exact search for the vectors with the highest inner products.

Vectors are dealt over shards of bounded size.  A task builds a k-d tree over its shard, with
median splits and tight bounding boxes, and then reads the queries as a stream.  The largest
inner product a box allows bounds its points from above, so boxes are visited best first
until none can beat the k-th best score.  All queries search one shard first; the k-th best
scores they find there are passed on to the searches of all other shards.

Work grows as queries times shards, which an exact search of unbounded queries can't avoid.
Vectors that are null or hold null or non-finite components take no part.  Missing trailing
components count as 0.  Rows that share an id are separate vectors; equal scores are ordered
by id.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.session import fresh_path, ship_package
from tabulon.sources.tables import table_path

LEAF = 256
SHARD_ROWS = 16_384
#: Queries searched at once.
BLOCK = 1024
FOUND = "query long, id long, score long"


class Tree:
    """Leaves of a k-d tree over integer vectors, with the box around each."""

    def __init__(self, ids: np.ndarray, points: np.ndarray, leaf: int = LEAF):
        order = np.argsort(ids, kind="stable")
        self.ids, self.points = ids[order], points[order]
        self.leaves: list[np.ndarray] = []
        self._split(np.arange(len(ids)), leaf)
        self.low = np.array([self.points[x].min(axis=0) for x in self.leaves])
        self.high = np.array([self.points[x].max(axis=0) for x in self.leaves])
        self.first_id = np.array([self.ids[x].min() for x in self.leaves])

    def _split(self, rows: np.ndarray, leaf: int) -> None:
        if len(rows) <= leaf:
            self.leaves.append(rows)
            return
        points = self.points[rows]
        wide = int((points.max(axis=0) - points.min(axis=0)).argmax()) if points.shape[1] else 0
        rows = rows[np.argsort(points[:, wide], kind="stable")] if points.shape[1] else rows  # equal points stay in order of id
        self._split(rows[: len(rows) // 2], leaf)
        self._split(rows[len(rows) // 2 :], leaf)

    def search(self, queries: np.ndarray, k: int, floor: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """(query, id, score) of each query's ``k`` best points that score at least its floor."""
        n = len(queries)
        bounds = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        order = np.argsort(-bounds, axis=1, kind="stable")
        kth, kth_id = floor.copy(), np.full(n, np.iinfo(np.int64).max)
        best = tuple(np.zeros(0, t) for t in (np.int64, np.int64, queries.dtype))
        active = np.arange(n)
        for turn in range(len(self.leaves)):
            leaf = order[active, turn]
            bound = bounds[active, leaf]
            active = active[bound >= kth[active]]
            if not len(active):
                break
            leaf, bound = order[active, turn], bounds[active, order[active, turn]]
            use = (bound > kth[active]) | (self.first_id[leaf] <= kth_id[active])
            found = [best]
            for box in np.unique(leaf[use]):
                who, rows = active[use & (leaf == box)], self.leaves[box]
                scores = queries[who] @ self.points[rows].T
                least = kth[who]
                if len(rows) > k:
                    least = np.maximum(least, -np.partition(-scores, k - 1, axis=1)[:, k - 1])
                at, row = np.nonzero(scores >= least[:, None])
                found.append((who[at], self.ids[rows[row]], scores[at, row]))
            query, ids, scores = (np.concatenate(x) for x in zip(*found))
            order_now = np.lexsort((ids, -scores, query))
            query, ids, scores = query[order_now], ids[order_now], scores[order_now]
            rank = np.arange(len(query)) - np.searchsorted(query, query)
            query, ids, scores, rank = (x[rank < k] for x in (query, ids, scores, rank))
            best = query, ids, scores
            full = rank == k - 1
            kth[query[full]], kth_id[query[full]] = scores[full], ids[full]
        return best


def _matrix(column: pa.Array, width: int | None = None) -> np.ndarray:
    """Rows of a list column, padded with 0 or cut to one width.

    Floating point is exact while sums stay below 2**53, and much faster than integers.
    """
    lengths = np.diff(column.offsets.to_numpy())
    width = int(lengths.max(initial=0)) if width is None else width
    values = column.flatten().to_numpy(zero_copy_only=False)
    out = np.zeros((len(column), width), np.int64)
    row = np.repeat(np.arange(len(column)), lengths)
    at = np.arange(len(values)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    out[row[at < width], at[at < width]] = values[at < width]
    return out


def _search(points: DataFrame, queries: DataFrame, shards: list[int], k: int) -> DataFrame:
    """The ``k`` best points in each of the shards: (query, id, score)."""
    held = points.where(F.col("shard").isin(shards)).select("shard", F.lit(0).alias("kind"), "id", "vector", F.lit(None).cast("long").alias("floor"))
    asked = queries.withColumn("shard", F.explode(F.array(*[F.lit(s) for s in shards])))
    asked = asked.select("shard", F.lit(1).alias("kind"), F.col("query").alias("id"), "vector", "floor")
    both = held.union(asked).repartition(len(shards), "shard").sortWithinPartitions("shard", "kind")

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        shard, parts, tree = None, [], None
        for batch in batches:
            keys = batch.column(0).to_numpy() * 2 + batch.column(1).to_numpy()
            cuts = [0, *(np.flatnonzero(np.diff(keys)) + 1), len(keys)]
            for a, b in zip(cuts, cuts[1:]):
                rows = batch.slice(a, b - a)
                if not len(rows):
                    continue
                if rows.column(0)[0].as_py() != shard:
                    shard, parts, tree = rows.column(0)[0].as_py(), [], None
                if rows.column(1)[0].as_py() == 0:
                    parts.append((rows.column(2).to_numpy(), rows.column(3)))
                    continue
                if tree is None:
                    if not parts:
                        continue
                    vectors = pa.concat_arrays([x for _, x in parts])
                    tree, parts = Tree(np.concatenate([x for x, _ in parts]), _matrix(vectors)), []
                for at in range(0, len(rows), BLOCK):
                    yield _answer(tree, rows.slice(at, BLOCK), k)

    return both.mapInArrow(search, FOUND)


def _answer(tree: Tree, rows: pa.RecordBatch, k: int) -> pa.RecordBatch:
    asked = _matrix(rows.column(3), tree.points.shape[1])
    most = float(np.abs(asked).max(initial=0)) * float(np.abs(tree.points).max(initial=0)) * max(1, asked.shape[1])
    kind = np.float64 if most < 2**53 else np.int64
    if tree.points.dtype != kind:
        tree.points, tree.low, tree.high = (x.astype(kind) for x in (tree.points, tree.low, tree.high))
    least = -(2.0**53) if kind is np.float64 else np.iinfo(np.int64).min
    floor = np.array([least if x is None else x for x in rows.column(4).to_pylist()], kind)
    query, ids, scores = tree.search(asked.astype(kind), k, floor)
    columns = [pa.array(rows.column(2).to_numpy()[query]), pa.array(ids), pa.array(scores.astype(np.int64))]
    return pa.RecordBatch.from_arrays(columns, ["query", "id", "score"])


def top_products(vectors: DataFrame, is_query: Column, k: int = 5, shard_rows: int = SHARD_ROWS) -> DataFrame:
    """The ``k`` other rows with the highest inner product with each query row.

    ``vectors`` holds (id long, vector array<long>), ``is_query`` picks the query rows.
    Returns (query_id, rank, id, score), with ranks from 1; fewer rows if there are fewer vectors.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = vectors.where("id is not null and vector is not null and forall(vector, x -> x is not null)").select("id", "vector")
    shards = max(1, -(-usable.count() // shard_rows))
    points = usable.withColumn("shard", F.pmod(F.xxhash64("id", "vector"), F.lit(shards)).cast("int"))
    # Rows with equal id and vector have equal answers: they are searched once and repeated at the end.
    own = F.aggregate("vector", F.lit(0).cast("long"), lambda total, x: total + x * x)
    queries = usable.where(is_query).groupBy("id", "vector").agg(F.count("*").cast("int").alias("copies"))
    queries = queries.withColumn("own", own).withColumn("query", F.xxhash64("id", "vector"))
    no_floor = queries.withColumn("floor", F.lit(None).cast("long"))
    # One more than k, as a query row finds itself.
    path = fresh_path(spark, "vector-search")
    _search(points, no_floor, [0], k + 1).write.parquet(path)
    found = spark.read.schema(FOUND).parquet(path)
    if shards > 1:
        floors = found.groupBy("query").agg(F.when(F.count("*") > k, F.min("score")).alias("floor"))
        found = found.union(_search(points, queries.join(floors, "query", "left"), list(range(1, shards)), k + 1))
    asked = queries.select("query", "own", "copies", F.col("id").alias("query_id"))
    itself = (F.col("id") == F.col("query_id")) & (F.col("score") == F.col("own"))
    order = F.col("score").desc(), F.col("id")
    found = found.join(asked, "query").withColumn("itself", itself)
    found = found.withColumn("nth", F.row_number().over(Window.partitionBy("query", "itself").orderBy(*order)))
    others = found.where("not (itself and nth = 1)")
    ranked = others.withColumn("rank", F.row_number().over(Window.partitionBy("query").orderBy(*order))).where(F.col("rank") <= k)
    return ranked.withColumn("copy", F.explode(F.expr("sequence(1, copies)"))).select("query_id", "rank", "id", "score")


def nearest_vectors(spark: SparkSession, root: str) -> DataFrame:
    """For every 50th id, the five other embeddings of highest inner product in steps of 1/256."""
    rows = spark.read.parquet(table_path(root, "embeddings")).where(
        "forall(embedding, x -> x is not null and not isnan(x) and abs(x) < double('infinity'))"
    )
    steps = F.transform("embedding", lambda x: F.floor(F.lit(256) * x.cast("double")).cast("long"))
    vectors = rows.select(F.col("vec_id").alias("id"), steps.alias("vector"))
    return top_products(vectors, F.col("id") % 50 == 0).withColumnRenamed("id", "vec_id")
