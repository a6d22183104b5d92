"""Exact k-nearest-neighbour join by Euclidean distance, through a search tree kept in tables.

1. Reference rows at one position are collapsed: a position keeps only the ids that an answer
   can need.  Queries at one position are answered once.
2. Positions are sorted along a Hilbert curve over quantiles, so outliers don't coarsen it, and cut
   into leaves of at most ``2 * LEAF`` positions.  Up to ``FAN`` neighbouring leaves or nodes share a parent; each
   has a bounding box.
3. A query first goes down to the nearest leaf, whose points bound the distance of its k-th
   neighbour.  It then visits the leaves whose boxes are within that distance.  Each step is a join on the node,
   so no task or driver needs the whole tree, and no step pairs all rows.

``approximate=True`` visits only leaves within half that distance: every returned pair is real
with its true distance, but some neighbours may be missed.

Distances are ranked after rounding to ``TIE_PLACES`` decimals, so distances that are
equal in exact arithmetic (common with measurements on a fixed grid) tie regardless of
rounding noise, and the smaller id wins.  The returned distance is not rounded.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.operators.order import ordinal
from tabulon.session import ensure_checkpoint_dir, ship_package

TIE_PLACES = 10
LEAF = 32
FAN = 16
#: Quantiles of each coordinate that the curve tells apart.
STEPS = 1023


@dataclass
class SearchTree:
    """``leaves`` (node, points), and from the root down ``levels`` (node, children with their boxes)."""

    leaves: DataFrame
    levels: list[DataFrame]
    dimensions: int


def _length(parts: list[Column]) -> Column:
    total = parts[0] * parts[0]
    for part in parts[1:]:
        total = total + part * part
    return F.sqrt(total)


def _distance(a: Column, b: Column, d: int) -> Column:
    return _length([F.get(a, j) - F.get(b, j) for j in range(d)])


def _to_box(vec: Column, box: Column, d: int) -> Column:
    """Distance from a point to the nearest point of a box (low, high)."""
    return _length([F.greatest(F.get(box["low"], j) - F.get(vec, j), F.get(vec, j) - F.get(box["high"], j), F.lit(0.0)) for j in range(d)])


def hilbert(cells: np.ndarray, bits: int) -> np.ndarray:
    """Place of grid cells (one row each, coordinates below 2**bits) on a Hilbert curve (Skilling 2004)."""
    x = cells.T.astype(np.int64)
    for bit in range(bits - 1, 0, -1):
        low = (1 << bit) - 1
        for axis in x:
            inverted = (axis >> bit & 1) == 1
            swapped = np.where(inverted, 0, (x[0] ^ axis) & low)
            axis ^= swapped
            x[0] ^= np.where(inverted, low, swapped)
    x = np.bitwise_xor.accumulate(x, axis=0)
    flips = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, 0, -1):
        flips ^= np.where(x[-1] >> bit & 1, (1 << bit) - 1, 0)
    x ^= flips
    key = np.zeros(x.shape[1], np.int64)
    for bit in range(bits - 1, -1, -1):
        for axis in x:
            key = key << 1 | (axis >> bit & 1)
    return key


def _on_curve(positions: DataFrame, d: int) -> DataFrame:
    """``positions`` with ``__key``, the place of ``vec`` on a Hilbert curve over quantiles."""
    used = min(d, 63)
    bits = min(10, 63 // used)
    shares = [i / (STEPS + 1) for i in range(1, STEPS + 1)]
    edges = positions.agg(*[F.percentile_approx(F.get("vec", j), shares, 10 * STEPS).alias(f"q{j}") for j in range(used)]).first()
    edges = [np.array(q) for q in edges]
    at = positions.columns.index("vec")

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vec = batch.column(at).flatten().to_numpy(zero_copy_only=False).reshape(len(batch), -1)
            ranks = [np.searchsorted(edges[j], vec[:, j]) >> (10 - bits) for j in range(used)]
            key = hilbert(np.stack(ranks, axis=1), bits)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(key)], [*batch.schema.names, "__key"])

    return positions.mapInArrow(place, positions.withColumn("__key", F.lit(0).cast("long")).schema)


def search_tree(positions: DataFrame, leaf: int = LEAF, fan: int = FAN) -> SearchTree:
    """A tree over different ``positions`` (vec, rids), of which there is at least one."""
    ship_package(positions.sparkSession)
    ensure_checkpoint_dir(positions.sparkSession)
    n, d = positions.count(), len(positions.first()["vec"])
    numbered = ordinal(_on_curve(positions, d), [], ["__key", "vec"], name="__place")
    count = max(1, n // leaf)  # what is left over joins the last leaf
    node = F.least(F.floor((F.col("__place") - 1) / leaf), F.lit(count - 1)).cast("long")
    corner = [F.array(*[f(F.get("vec", j)) for j in range(d)]) for f in (F.min, F.max)]
    points = F.collect_list(F.struct("vec", "rids"))
    found = numbered.groupBy(node.alias("node")).agg(points.alias("points"), corner[0].alias("low"), corner[1].alias("high")).checkpoint()
    boxes, levels = found.select("node", "low", "high"), []
    while count > 1 or not levels:
        count = -(-count // fan)
        corner = [F.array(*[f(F.get(x, j)) for j in range(d)]).alias(x) for f, x in ((F.min, "low"), (F.max, "high"))]
        children = F.collect_list(F.struct("node", "low", "high")).alias("children")
        level = boxes.groupBy(F.floor(F.col("node") / fan).alias("parent")).agg(children, *corner).withColumnRenamed("parent", "node").checkpoint()
        boxes = level.select("node", "low", "high")
        levels.insert(0, level.select("node", "children"))
    return SearchTree(found.select("node", "points"), levels, d)


def _reach(tree: SearchTree, keep: int) -> Column:
    """Distance within which a leaf has ``keep`` points, for a query joined with it; infinite if it has fewer."""
    near = F.transform("points", lambda p: F.array_repeat(_distance(F.col("vec"), p["vec"], tree.dimensions), F.size(p["rids"])))
    return F.coalesce(F.get(F.sort_array(F.flatten(near)), keep - 1), F.lit(float("inf")))


def visits(queries: DataFrame, tree: SearchTree, keep: int, reach: float = 1.0) -> DataFrame:
    """(vec, bound, node): the leaves that can hold one of the ``keep`` nearest points of each of ``queries`` (vec).

    No such point is farther away than ``bound``.
    """
    rows = queries.select("vec", F.lit(0).cast("long").alias("node"))
    for level in tree.levels:

        def nearness(child: Column) -> Column:
            middle = [F.get(F.col("vec"), j) * 2 - F.get(child["low"], j) - F.get(child["high"], j) for j in range(tree.dimensions)]
            return F.struct(_to_box(F.col("vec"), child, tree.dimensions), _length(middle), child["node"].alias("node"))

        rows = rows.join(level, "node").select("vec", F.array_min(F.transform("children", nearness))["node"].alias("node"))
    bounded = rows.join(tree.leaves, "node").select("vec", (_reach(tree, keep) * (1 + 1e-9) + 2 * 10.0**-TIE_PLACES).alias("bound")).checkpoint()
    rows = bounded.withColumn("node", F.lit(0).cast("long"))
    for level in tree.levels:
        close = F.filter("children", lambda child: _to_box(F.col("vec"), child, tree.dimensions) <= reach * F.col("bound"))
        rows = rows.join(level, "node").select("vec", "bound", F.explode(close).alias("child")).select("vec", "bound", "child.node")
    return rows


def knn_join(
    queries: DataFrame,
    refs: DataFrame,
    k: int = 5,
    exclude_self: bool = True,
    approximate: bool = False,
) -> DataFrame:
    """For each query (qid, vec) the k nearest refs (rid, vec): (qid, rank, rid, distance).

    Ties in distance go to the smaller rid.  With ``exclude_self`` a ref with the
    same id as the query is skipped.  Vectors must have one common length.
    """
    spark = queries.sparkSession
    ensure_checkpoint_dir(spark)
    if not queries.take(1) or not refs.take(1):
        return spark.createDataFrame([], "qid long, rank int, rid long, distance double")
    keep = k + 1 if exclude_self else k
    by_position = Window.partitionBy("vec").orderBy("rid")
    positions = refs.withColumn("__r", F.row_number().over(by_position)).where(F.col("__r") <= keep)
    positions = positions.groupBy("vec").agg(F.sort_array(F.collect_list("rid")).alias("rids")).checkpoint()
    tree = search_tree(positions, max(LEAF, 2 * keep))

    asked = visits(queries.select("vec").distinct(), tree, keep, 0.5 if approximate else 1.0)
    points = asked.join(tree.leaves, "node").select("vec", "bound", F.explode("points").alias("point"))
    points = points.withColumn("distance", _distance(F.col("vec"), F.col("point.vec"), tree.dimensions)).where("distance <= bound")
    points = points.select("vec", "distance", F.explode("point.rids").alias("rid"))
    near = F.struct(F.round("distance", TIE_PLACES).alias("rounded"), "rid", "distance")
    answers = points.groupBy("vec").agg(F.slice(F.sort_array(F.collect_list(near)), 1, keep).alias("best"))
    other = F.filter("best", lambda x: x["rid"] != F.col("qid")) if exclude_self else F.col("best")
    ranked = queries.select("qid", "vec").join(answers, "vec").select("qid", F.posexplode(F.slice(other, 1, k)).alias("at", "near"))
    return ranked.select("qid", (F.col("at") + 1).cast("int").alias("rank"), "near.rid", "near.distance")
