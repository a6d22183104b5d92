"""Row positions within a few very large groups, without sorting a group in one task.

A window ``row_number() OVER (PARTITION BY g ORDER BY o)`` sends every row of a
group to one task.  That is fine for many small groups but not for a split by
class or a ranking per model, where one group can hold a third of the table.
``ordinal`` instead range-partitions and sorts the whole table across all tasks,
counts rows per (task partition, group), and adds the counts of earlier
partitions.  Only that count table (at most partitions + groups rows) is shared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tabulon.session import ensure_checkpoint_dir, stored


def ordinal(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[Column | str],
    name: str = "ordinal",
    partitions: int | None = None,
) -> DataFrame:
    """Add ``name``: the 1-based position of each row within its group by ``order_cols``.

    ``order_cols`` must make the order total (end with a unique key).  The sorted
    table is stored with each row's partition and place, so the positions fit the
    counts even if a task is retried.
    """
    spark = df.sparkSession
    ensure_checkpoint_dir(spark)  # callers checkpoint what they get
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    keys = [F.col(c) for c in group_cols]
    orders = [F.col(c) if isinstance(c, str) else c for c in order_cols]
    ranged = stored(
        df.repartitionByRange(n, *keys, *orders)
        .sortWithinPartitions(*keys, *orders)
        .withColumn("__pid", F.spark_partition_id())
        .withColumn("__mid", F.monotonically_increasing_id()),
        "ordered-rows",
    )
    counts = ranged.groupBy("__pid", *group_cols).agg(
        F.count(F.lit(1)).alias("__n"), F.min("__mid").alias("__first")
    )
    w = Window.partitionBy(*group_cols).orderBy("__pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("__before", F.coalesce(F.sum("__n").over(w), F.lit(0)))
    joined = ranged.join(
        F.broadcast(offsets.select("__pid", *group_cols, "__first", "__before")),
        on=["__pid", *group_cols],
        how="inner",
    )
    pos = F.col("__before") + (F.col("__mid") - F.col("__first")) + F.lit(1)
    return joined.withColumn(name, pos.cast("bigint")).drop("__pid", "__mid", "__first", "__before")
