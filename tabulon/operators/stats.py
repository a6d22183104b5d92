"""Profiling aggregates.

Each operator is one aggregation pass (partial aggregation on the map side, a small
merge after the shuffle) whose single result row is unpivoted inside the JVM with
``inline``; nothing row-level is collected.  Exact percentiles take a few passes.  Missing means NULL, and NaN too for
floating-point columns.
"""

from __future__ import annotations

import math
from collections import defaultdict
from collections.abc import Sequence
from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.columns import missing_to_null, round_half_even


def _is_float(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def present(df: DataFrame, name: str) -> Column:
    """The column as double, with NaN turned into NULL."""
    c = F.col(name)
    return missing_to_null(c).cast("double") if _is_float(df, name) else c.cast("double")


def is_missing(df: DataFrame, name: str) -> Column:
    c = F.col(name)
    return (c.isNull() | F.isnan(c)) if _is_float(df, name) else c.isNull()


def sql_type(dt: T.DataType) -> str:
    """Spark type name as SQL text, e.g. BIGINT, INT, DOUBLE, STRING."""
    return dt.simpleString().upper()


def table_info(df: DataFrame) -> DataFrame:
    """One row per column: name, position, SQL type, non-missing count, and the row count."""
    names = df.columns
    aggs = [F.count(F.lit(1)).alias("__rows")]
    aggs += [F.count_if(~is_missing(df, n)).alias(f"__nn{i}") for i, n in enumerate(names)]
    one = df.agg(*aggs)
    rows = [
        F.struct(
            F.lit(n).alias("column"),
            F.lit(i + 1).alias("position"),
            F.lit(sql_type(df.schema[n].dataType)).alias("spark_type"),
            F.col(f"__nn{i}").alias("non_null"),
            F.col("__rows").alias("rows"),
        )
        for i, n in enumerate(names)
    ]
    return one.select(F.inline(F.array(*rows)))


def missing_report(df: DataFrame, places: int | None = 2) -> DataFrame:
    """Missing count and percent of all rows per column, in column order."""
    return missing_rows(df.agg(*missing_aggs(df)), df.columns, places)


def missing_aggs(df: DataFrame) -> list[Column]:
    """The aggregates that ``missing_rows`` reads."""
    counts = [F.count_if(is_missing(df, n)).alias(f"__m{i}") for i, n in enumerate(df.columns)]
    return [F.count(F.lit(1)).alias("__rows"), *counts]


def missing_rows(one: DataFrame, names: Sequence[str], places: int | None = 2) -> DataFrame:
    """The missing report of columns ``names`` from one row of ``missing_aggs``."""

    def pct(i: int) -> Column:
        return F.try_divide(F.col(f"__m{i}") * F.lit(100.0), F.col("__rows"))

    rows = [
        F.struct(
            F.lit(n).alias("column"),
            F.lit(i + 1).alias("position"),
            F.col(f"__m{i}").alias("missing"),
            (round_half_even(pct(i), places) if places is not None else pct(i)).alias("percent"),
        )
        for i, n in enumerate(names)
    ]
    return one.select(F.inline(F.array(*rows)))


def duplicate_count(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows that repeat an earlier row in every listed column (NULL = NULL, NaN = NaN).

    Grouping on all columns is a partially aggregated shuffle, so a row repeated
    millions of times collapses to one counter before it leaves its task.
    """
    cols = list(columns or df.columns)
    groups = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("n"))
    return groups.agg(F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).cast("bigint").alias("duplicates"))


def _shape_aggs(v: Column, key: str) -> list[Column]:
    return [
        F.count(v).alias(f"{key}_count"),
        F.avg(v).alias(f"{key}_mean"),
        F.stddev_samp(v).alias(f"{key}_std"),
        F.min(v).alias(f"{key}_min"),
        F.percentile(v, F.array(F.lit(0.25), F.lit(0.5), F.lit(0.75))).alias(f"{key}_q"),
        F.max(v).alias(f"{key}_max"),
        F.var_samp(v).alias(f"{key}_var"),
        F.skewness(v).alias(f"{key}_g1"),
        F.kurtosis(v).alias(f"{key}_g2"),
    ]


def corrected_skewness(n: Column, g1: Column, std: Column) -> Column:
    """Bias-corrected sample skewness from the population ratio g1 (0 for a constant)."""
    nd = n.cast("double")
    return (
        F.when(n < 3, F.lit(None).cast("double"))
        .when(std == 0, F.lit(0.0))
        .otherwise(g1 * F.sqrt(nd * (nd - 1)) / (nd - 2))
    )


def corrected_kurtosis(n: Column, g2: Column, std: Column) -> Column:
    """Bias-corrected sample excess kurtosis from the population excess g2 (0 for a constant)."""
    nd = n.cast("double")
    return (
        F.when(n < 4, F.lit(None).cast("double"))
        .when(std == 0, F.lit(0.0))
        .otherwise(((nd + 1) * g2 + 6) * (nd - 1) / ((nd - 2) * (nd - 3)))
    )


def describe(df: DataFrame, columns: Sequence[str], shape: bool = False) -> DataFrame:
    """Count, mean, sample std, min, interpolated quartiles and max per column.

    With ``shape`` the sample variance and corrected skewness and kurtosis are added.
    Quartiles are exact (linear interpolation at (n-1)p).
    """
    return describe_rows(df.agg(*describe_aggs(df, columns)), columns, shape)


def describe_aggs(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """The aggregates that ``describe_rows`` reads: c0_mean, c0_std and so on for the first column."""
    return [agg for i, name in enumerate(columns) for agg in _shape_aggs(present(df, name), f"c{i}")]


def describe_rows(one: DataFrame, columns: Sequence[str], shape: bool = False) -> DataFrame:
    """The description of ``columns`` from one row of ``describe_aggs``."""
    rows = []
    for i, name in enumerate(columns):
        k = f"c{i}"
        q = F.col(f"{k}_q")
        fields = [
            F.lit(name).alias("column"),
            F.col(f"{k}_count").alias("count"),
            F.col(f"{k}_mean").alias("mean"),
            F.col(f"{k}_std").alias("std"),
            F.col(f"{k}_min").alias("min"),
            F.get(q, 0).alias("q25"),
            F.get(q, 1).alias("q50"),
            F.get(q, 2).alias("q75"),
            F.col(f"{k}_max").alias("max"),
        ]
        if shape:
            n, std = F.col(f"{k}_count"), F.col(f"{k}_std")
            fields += [
                F.col(f"{k}_var").alias("variance"),
                corrected_skewness(n, F.col(f"{k}_g1"), std).alias("skewness"),
                corrected_kurtosis(n, F.col(f"{k}_g2"), std).alias("kurtosis"),
            ]
        rows.append(F.struct(*fields))
    return one.select(F.inline(F.array(*rows)))


def value_counts(df: DataFrame, name: str, places: int = 2) -> DataFrame:
    """Count and percent of every non-missing value; missing rows stay in the denominator.

    One grouped pass: the NULL group is counted with the others, the total is the sum
    over the (small) grouped result, and the NULL group is dropped last.
    """
    return shares(df.groupBy(name).agg(F.count(F.lit(1)).alias("count")), name, places)


def shares(grouped: DataFrame, name: str, places: int = 2) -> DataFrame:
    """``value_counts`` from one row (value, count) for each value, the missing one included."""
    total = grouped.agg(F.sum("count")).scalar()
    return grouped.where(F.col(name).isNotNull()).select(
        name,
        "count",
        round_half_even(F.col("count") * 100.0 / total, places).alias("percent"),
    )


def histogram(
    df: DataFrame,
    name: str,
    bins: int = 10,
    places: int = 2,
    weight: str | None = None,
    bounds: tuple[float, float] | None = None,
) -> DataFrame:
    """Equal-width histogram over [min, max] of the non-missing values.

    Bin j covers [from, to); the last bin also holds max.  A constant column is
    widened by 0.5 on both sides.  Bin numbers come from arithmetic and are then
    corrected against the unrounded edges, so a value lying on an edge lands in the
    same bin as a comparison with that edge would put it.  Empty bins are kept.

    With ``weight`` a row stands for as many as that column says.  ``bounds`` are the smallest
    and largest value, if known; they save a pass.
    """
    v = present(df, name)
    spark = df.sparkSession
    vals = df.select(v.alias("v"), (F.col(weight) if weight else F.lit(1)).alias("n")).where(F.col("v").isNotNull())
    mn, mx = (F.lit(bounds[0]), F.lit(bounds[1])) if bounds else (F.min("v"), F.max("v"))
    rng = F.struct(
        F.when(mn == mx, mn - 0.5).otherwise(mn).alias("lo"),
        F.when(mn == mx, mx + 0.5).otherwise(mx).alias("hi"),
    )
    rng = rng if bounds else vals.select(rng).scalar()
    lo, hi = F.col("__r.lo"), F.col("__r.hi")
    w = (hi - lo) / F.lit(float(bins))

    def edge(j: Column) -> Column:
        return lo + j.cast("double") * w

    raw = (F.floor((F.col("v") - lo) / w) + 1).cast("int")
    b0 = F.least(F.greatest(raw, F.lit(1)), F.lit(bins))
    fixed = (
        F.when((b0 > 1) & (F.col("v") < edge(b0 - 1)), b0 - 1)
        .when((b0 < bins) & (F.col("v") >= edge(b0)), b0 + 1)
        .otherwise(b0)
    )
    counts = (
        vals.withColumn("__r", rng).select(fixed.alias("bin"), "n").groupBy("bin").agg(F.sum("n").alias("count"))
    )
    grid = (
        spark.range(1, bins + 1)
        .select(F.col("id").cast("int").alias("bin"))
        .withColumn("__r", rng)
        .where(lo.isNotNull())
        .select(
            "bin",
            round_half_edge(edge(F.col("bin") - 1), places).alias("bin_from"),
            round_half_edge(F.when(F.col("bin") == bins, hi).otherwise(edge(F.col("bin"))), places).alias("bin_to"),
        )
    )
    return grid.join(counts, "bin", "left").select(
        "bin", "bin_from", "bin_to", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def round_half_edge(c: Column, places: int | None) -> Column:
    return c if places is None else round_half_even(c, places)


PERCENT_LEVELS = [1, 5, 10, 25, 50, 75, 90, 95, 99]


def percentiles(
    df: DataFrame,
    name: str,
    levels: Sequence[int] = PERCENT_LEVELS,
    places: int | None = 2,
    approx_accuracy: int | None = None,
) -> DataFrame:
    """Percentiles of the non-missing values, labelled '1%', '5%', ...

    Exact by default (linear interpolation at (n-1)p, see ``exact_percentiles``), for any
    number of distinct values.  ``approx_accuracy`` takes one pass over the Greenwald-Khanna
    sketch instead, whose rank error is at most n / accuracy.
    """
    ps = [lv / 100.0 for lv in levels]
    if approx_accuracy is None:
        values = exact_percentiles(df, name, ps)
        rows = [(f"{lv}%", p, value) for lv, p, value in zip(levels, ps, values)]
        found = df.sparkSession.createDataFrame(rows, "percentile string, p double, value double")
    else:
        one = df.agg(F.percentile_approx(present(df, name), F.array(*map(F.lit, ps)), approx_accuracy).alias("q"))
        rows = [
            F.struct(F.lit(f"{lv}%").alias("percentile"), F.lit(p).alias("p"), F.get("q", i).cast("double").alias("value"))
            for i, (lv, p) in enumerate(zip(levels, ps))
        ]
        found = one.select(F.inline(F.array(*rows)))
    return found if places is None else found.withColumn("value", round_half_even(F.col("value"), places))


#: Ranges that a range still in question is cut into at each pass of an exact selection.
PARTS = 4096


def exact_percentiles(df: DataFrame, name: str, ps: Sequence[float]) -> list[float | None]:
    """Exact percentiles (linear interpolation at (n-1)p) of a column with any number of distinct values.

    Values are counted in ranges, at first 16 to each power of two.  Only ranges that hold a wanted
    rank are then cut further, until each holds one value.  That takes two passes over the
    column for money amounts and at most six for any doubles.  Each pass returns at most
    ``PARTS`` counters for each wanted rank, however large the table; no task keeps a counter per value.
    """
    v = F.col("v")
    rows = df.select(present(df, name).alias("v")).where(v.isNotNull())
    # Monotone in v; infinity has a range of its own.
    octave = F.signum(v) * (F.floor(F.least(F.log2(F.abs(v)), F.lit(1025.0)) * 16) + 20_000)
    found = _count_ranges(rows, F.lit(0), F.when(v == 0, 0.0).otherwise(octave))[0] if ps else []
    n = sum(count for _, _, count in found)
    if not n:
        return [None] * len(ps)
    wanted = sorted({rank for p in ps for rank in (math.floor((n - 1) * p), math.ceil((n - 1) * p))})
    spans = _holding(wanted, 0, found)
    while unsure := sorted({span for span in spans.values() if span[1] < span[2]}):
        at, low, high = F.lit(None).cast("int"), F.lit(None).cast("double"), F.lit(None).cast("double")
        for k, (_, lo, hi) in enumerate(unsure):
            inside = v.between(lo, hi)
            at, low, high = F.when(inside, k).otherwise(at), F.when(inside, lo).otherwise(low), F.when(inside, hi).otherwise(high)
        near = rows.where(v.between(unsure[0][1], unsure[-1][2])).select("v", at.alias("at"), low.alias("low"), high.alias("high"))
        part = F.floor((v - F.col("low")) / (F.col("high") - F.col("low")) * PARTS)
        cut = _count_ranges(near.where("at is not null"), F.col("at"), part)
        for k, span in enumerate(unsure):
            spans |= _holding([rank for rank in wanted if spans[rank] == span], span[0], cut[k])

    def value(p: float) -> float:
        at = (n - 1) * p
        low, high = spans[math.floor(at)][1], spans[math.ceil(at)][1]
        return low if low == high else low * (math.ceil(at) - at) + high * (at - math.floor(at))

    return [value(p) for p in ps]


def _count_ranges(rows: DataFrame, at: Column, part: Column) -> dict[int, list[tuple[float, float, int]]]:
    """(smallest value, largest value, rows) of each part in order, by ``at``."""
    counted = rows.groupBy(at.alias("at"), part.alias("part")).agg(F.min("v"), F.max("v"), F.count("*")).drop("part")
    out: dict[int, list[tuple[float, float, int]]] = defaultdict(list)
    for k, *span in sorted(map(tuple, counted.collect())):
        out[k].append(tuple(span))
    return out


def _holding(ranks: Sequence[int], before: int, ranges: list[tuple[float, float, int]]) -> dict[int, tuple[int, float, float]]:
    """(rows before it, smallest value, largest value) of the range that holds each of the ascending ranks."""
    out, waiting = {}, list(ranks)
    for low, high, count in ranges:
        while waiting and waiting[0] < before + count:
            out[waiting.pop(0)] = (before, low, high)
        before += count
    return out


def group_stats(
    df: DataFrame,
    key: str,
    value: str,
    places: int | None = 2,
    extra: dict[str, Column] | None = None,
) -> DataFrame:
    """Non-missing count, mean, exact median, min, max and sample std of ``value`` per key.

    Groups with a NULL key are dropped.  ``extra`` adds further named aggregates,
    rounded the same way.
    """
    return df.where(F.col(key).isNotNull()).groupBy(key).agg(*group_aggs(df, value, places, extra))


def group_aggs(
    df: DataFrame, value: str, places: int | None = 2, extra: dict[str, Column] | None = None
) -> list[Column]:
    """The aggregates of ``group_stats``."""
    v = present(df, value)
    r = (lambda c: round_half_even(c, places)) if places is not None else (lambda c: c)
    aggs = [
        F.count(v).alias("count"),
        r(F.avg(v)).alias("mean"),
        r(F.median(v)).alias("median"),
        r(F.min(v)).alias("min"),
        r(F.max(v)).alias("max"),
        r(F.stddev_samp(v)).alias("std"),
    ]
    for alias, c in (extra or {}).items():
        aggs.append(r(c).alias(alias))
    return aggs


def pearson(x: Column, y: Column) -> Column:
    """Pearson coefficient over rows where both are present; NULL for a constant input."""
    both = x.isNotNull() & y.isNotNull()
    xm = F.when(both, x)
    ym = F.when(both, y)
    sx, sy = F.stddev_samp(xm), F.stddev_samp(ym)
    return F.when((sx == 0) | (sy == 0), F.lit(None).cast("double")).otherwise(
        F.try_divide(F.covar_samp(xm, ym), sx * sy)
    )


def correlation_matrix(df: DataFrame, columns: Sequence[str], places: int | None = 4) -> DataFrame:
    """Long-form Pearson matrix (row_column, col_column, pearson), pairwise-complete rows."""
    return correlation_rows(df.agg(*correlation_aggs(df, columns)), columns, places)


def correlation_aggs(df: DataFrame, columns: Sequence[str]) -> list[Column]:
    """The aggregates that ``correlation_rows`` reads."""
    vals = [present(df, c) for c in columns]
    return [pearson(a, b).alias(f"__r{i}") for i, (a, b) in enumerate(product(vals, vals))]


def correlation_rows(one: DataFrame, columns: Sequence[str], places: int | None = 4) -> DataFrame:
    """The matrix of ``columns`` from one row of ``correlation_aggs``."""
    pairs = list(product(columns, columns))
    rows = [
        F.struct(
            F.lit(a).alias("row_column"),
            F.lit(b).alias("col_column"),
            (round_half_even(F.col(f"__r{i}"), places) if places is not None else F.col(f"__r{i}")).alias("pearson"),
        )
        for i, (a, b) in enumerate(pairs)
    ]
    return one.select(F.inline(F.array(*rows)))


def crosstab_margins(
    df: DataFrame,
    row: str,
    col: str,
    total_label: str = "All",
) -> DataFrame:
    """Long-form crosstab with zero cells and 'All' margins.

    Rows missing either key are dropped.  The values of ``row`` must be few: each value of ``col``
    carries its counts by them.
    """
    return crosstab_rows(df.groupBy(row, col).agg(F.count(F.lit(1)).alias("count")), row, col, total_label)


def crosstab_rows(counts: DataFrame, row: str, col: str, total_label: str = "All") -> DataFrame:
    """The crosstab from one row (row key, column key, count) for each pair that occurs."""
    counts = counts.where(F.col(row).isNotNull() & F.col(col).isNotNull())
    values = counts.agg(F.collect_set(row)).scalar()
    by_col = counts.groupBy(col).agg(
        F.map_from_entries(F.collect_list(F.struct(row, "count"))).alias("cells"), F.sum("count").alias("total")
    )
    cells = by_col.select(F.explode(values).alias(row), col, "cells").select(
        row, col, F.coalesce(F.try_element_at("cells", F.col(row)), F.lit(0)).cast("bigint").alias("count")
    )
    long = cells.unionByName(by_col.select(F.lit(total_label).alias(row), col, F.col("total").alias("count")))
    margins = long.groupBy(row).agg(F.sum("count").alias("count"))
    return long.unionByName(margins.select(row, F.lit(total_label).alias(col), "count"))
