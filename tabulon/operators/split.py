"""Seeded, exact-size train/test splits and cross-validation folds.

Rows are ordered by a per-row hash draw of (seed, id), so the choice depends only
on the seed and the ids, never on partitioning or file order.  Exact sizes need a
position within each class; ``ordinal`` computes it with a distributed sort, so a
class holding most of the table is still spread over every task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.functions.columns import seeded_uniform
from tabulon.operators.order import ordinal


def random_split(df: DataFrame, id_col: str, test_fraction: float = 0.2, seed: int = 42) -> DataFrame:
    """Add ``split``: exactly ceil(f * n) rows are 'test', chosen by the seeded draw."""
    n = df.select(F.count(F.lit(1))).scalar()
    n_test = F.ceil(F.lit(test_fraction) * n.cast("double"))
    drawn = df.withColumn("__u", seeded_uniform(id_col, seed, "split"))
    ranked = ordinal(drawn, [], [F.asc("__u"), F.asc(id_col)], name="__pos")
    return ranked.withColumn(
        "split", F.when(F.col("__pos") <= n_test, F.lit("test")).otherwise(F.lit("train"))
    ).drop("__u", "__pos")


def class_quotas(df: DataFrame, label: str, test_fraction: float) -> DataFrame:
    """Test rows per class: floor(f * n_c), plus one for the classes with the largest
    remainders until ceil(f * n) rows are reached (ties to the smaller class)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("__nc"))
    exact = F.lit(test_fraction) * F.col("__nc").cast("double")
    counts = counts.withColumn("__base", F.floor(exact)).withColumn("__rem", exact - F.floor(exact))
    total = counts.select(F.ceil(F.lit(test_fraction) * F.sum("__nc").cast("double"))).scalar()
    extra = total - counts.select(F.sum("__base")).scalar()
    w = Window.orderBy(F.desc("__rem"), F.asc(label))
    return counts.withColumn("__order", F.row_number().over(w)).select(
        label,
        (F.col("__base") + F.when(F.col("__order") <= extra, 1).otherwise(0)).cast("bigint").alias("__quota"),
    )


def stratified_split(
    df: DataFrame, id_col: str, label: str, test_fraction: float = 0.3, seed: int = 42
) -> DataFrame:
    """Add ``split`` with class quotas as in ``class_quotas``, rows chosen by seeded draw."""
    quotas = class_quotas(df, label, test_fraction)
    drawn = df.withColumn("__u", seeded_uniform(id_col, seed, "split"))
    ranked = ordinal(drawn, [label], [F.asc("__u"), F.asc(id_col)], name="__pos")
    return (
        ranked.join(F.broadcast(quotas), label, "left")
        .withColumn("split", F.when(F.col("__pos") <= F.col("__quota"), F.lit("test")).otherwise(F.lit("train")))
        .drop("__u", "__pos", "__quota")
    )


def stratified_folds(df: DataFrame, id_col: str, label: str, k: int = 5, seed: int = 42) -> DataFrame:
    """Add ``fold`` in 0..k-1: within each class, rows in seeded order are dealt
    round-robin, so fold sizes per class differ by at most one."""
    drawn = df.withColumn("__u", seeded_uniform(id_col, seed, "fold"))
    ranked = ordinal(drawn, [label], [F.asc("__u"), F.asc(id_col)], name="__pos")
    return ranked.withColumn("fold", ((F.col("__pos") - 1) % k).cast("int")).drop("__u", "__pos")


def _u_sql(id_col: str, seed: int, tag: str) -> str:
    """DuckDB form of the seeded draw, for the SQL definitions."""
    return (
        f"((('0x' || substr(md5('{seed}:{tag}:' || {id_col}::VARCHAR), 1, 13))::BIGINT)::DOUBLE + 0.5) "
        f"/ 4503599627370496.0"
    )


def stratified_split_sql(table: str, id_col: str, label: str, test_fraction: float, seed: int) -> str:
    """SQL definition of ``stratified_split`` over a table or subquery."""
    u = _u_sql(id_col, seed, "split")
    return f"""
WITH t AS (SELECT {id_col}, {label}, {u} AS u FROM {table}),
c AS (SELECT {label}, count(*) AS nc, floor({test_fraction} * count(*)::DOUBLE) AS base,
             {test_fraction} * count(*)::DOUBLE - floor({test_fraction} * count(*)::DOUBLE) AS rem FROM t GROUP BY {label}),
tot AS (SELECT ceil({test_fraction} * sum(nc)::DOUBLE) - sum(base) AS extra FROM c),
q AS (SELECT c.{label}, base + CASE WHEN row_number() OVER (ORDER BY rem DESC, c.{label}) <= extra THEN 1 ELSE 0 END AS quota
      FROM c, tot)
SELECT t.{id_col}, t.{label},
       CASE WHEN row_number() OVER (PARTITION BY t.{label} ORDER BY u, t.{id_col}) <= q.quota THEN 'test' ELSE 'train' END AS split
FROM t JOIN q ON t.{label} = q.{label}
"""


def random_split_sql(table: str, id_col: str, test_fraction: float, seed: int) -> str:
    u = _u_sql(id_col, seed, "split")
    return f"""
SELECT {id_col}, CASE WHEN row_number() OVER (ORDER BY {u}, {id_col}) <= ceil({test_fraction} * count(*) OVER ())
                      THEN 'test' ELSE 'train' END AS split
FROM {table}
"""


def stratified_folds_sql(table: str, id_col: str, label: str, k: int, seed: int) -> str:
    u = _u_sql(id_col, seed, "fold")
    return f"""
SELECT {id_col}, {label}, ((row_number() OVER (PARTITION BY {label} ORDER BY {u}, {id_col}) - 1) % {k})::INTEGER AS fold
FROM {table}
"""
