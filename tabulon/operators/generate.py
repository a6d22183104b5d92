"""Seeded table generators over ``spark.range``: no Python runs per row.

Every draw is ``seeded_uniform(id, seed, tag)``, a hash of the row id, so equal
(n, seed) give equal rows under any partitioning or cluster size.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions.columns import round_half_even, seeded_uniform


def uniform(id_col: Column | str, seed: int, tag: str, lo: float, hi: float) -> Column:
    """Uniform float in [lo, hi)."""
    return F.lit(lo) + seeded_uniform(id_col, seed, tag) * F.lit(hi - lo)


def uniform_int(id_col: Column | str, seed: int, tag: str, lo: int, hi: int) -> Column:
    """Uniform integer in [lo, hi], both ends included."""
    return (F.lit(lo) + F.floor(seeded_uniform(id_col, seed, tag) * F.lit(hi - lo + 1))).cast("int")


def normal(id_col: Column | str, seed: int, tag: str, mean: float = 0.0, sd: float = 1.0) -> Column:
    """Normal draw by the Box-Muller transform of two seeded uniforms."""
    u1 = seeded_uniform(id_col, seed, f"{tag}:1")
    u2 = seeded_uniform(id_col, seed, f"{tag}:2")
    z = F.sqrt(F.lit(-2.0) * F.log(u1)) * F.cos(F.lit(2 * math.pi) * u2)
    return F.lit(mean) + F.lit(sd) * z


def banded_int(id_col: Column | str, seed: int, tag: str, bands: Sequence[tuple[int, int, float]]) -> Column:
    """Pick a band (lo, hi, weight) by weight, then a uniform integer inside it."""
    total = float(sum(w for _, _, w in bands))
    pick = seeded_uniform(id_col, seed, f"{tag}:band") * F.lit(total)
    expr, edge = None, 0.0
    for i, (lo, hi, w) in enumerate(bands):
        edge += w
        value = uniform_int(id_col, seed, f"{tag}:value", lo, hi)
        if expr is None:
            expr = F.when(pick < F.lit(edge), value)
        elif i < len(bands) - 1:
            expr = expr.when(pick < F.lit(edge), value)
        else:
            expr = expr.otherwise(value)
    return expr if len(bands) > 1 else uniform_int(id_col, seed, f"{tag}:value", bands[0][0], bands[0][1])


def weighted_choice(id_col: Column | str, seed: int, tag: str, items: Sequence[tuple[object, float]]) -> Column:
    """Index (0-based) of an item drawn with the given weights."""
    total = float(sum(w for _, w in items))
    pick = seeded_uniform(id_col, seed, tag) * F.lit(total)
    expr, edge = None, 0.0
    for i, (_, w) in enumerate(items[:-1]):
        edge += w
        expr = F.when(pick < F.lit(edge), F.lit(i)) if expr is None else expr.when(pick < F.lit(edge), F.lit(i))
    last = F.lit(len(items) - 1)
    return last if expr is None else expr.otherwise(last)


def clipped_normal_money(id_col: Column | str, seed: int, tag: str, mean: float, sd: float) -> Column:
    """max(0, Normal(mean, sd)) rounded half to even at 2 places."""
    return round_half_even(F.greatest(F.lit(0.0), normal(id_col, seed, tag, mean, sd)), 2)


def draw_from(df: DataFrame, id_col: str, vocabulary: DataFrame, kind: str, out: str, seed: int) -> DataFrame:
    """Add ``out``: a value of ``kind`` drawn uniformly from the vocabulary.

    Values are numbered within their kind by vocab_id; each row draws a number.
    """
    values = vocabulary.where(F.col("kind") == kind).select(
        F.row_number().over(Window.orderBy("vocab_id")).alias("__k"),
        F.col("value").alias(out),
    )
    size = values.count()
    if size == 0:
        return df.withColumn(out, F.lit(None).cast("string"))
    pick = (F.floor(seeded_uniform(id_col, seed, f"vocab:{kind}") * F.lit(size)) + 1).cast("int").alias("__k")
    return df.withColumn("__k", pick).join(values, "__k", "left").drop("__k")
