"""Statistical profile of the people questionnaire table.

Each function below is one table of the profile.  The ``*_of`` functions take the
people DataFrame (so they compose and are easy to test); the functions named after
the report tables take a session and the folder holding the input tables.

Scale notes: every table is one or two aggregation passes over column-pruned scans.
Global statistics (mean, deviation, quartiles, ranges) are scalar subqueries that
Spark merges into a single aggregate and evaluates once per query.  Row-level
outputs (the enriched table and both outlier lists) stream through and are never
collected.  Quartiles and medians keep one counter per distinct value; amounts are money
with two decimals and ages are small integers, so that map stays small even for
billions of rows.  The whole report shares three aggregations, see ``profile_tables``.
"""

from __future__ import annotations

from collections.abc import Callable

import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tabulon.functions.columns import AGE_CATCH_ALL, age_band, missing_to_null, round_half_even
from tabulon.operators import stats
from tabulon.session import fresh_path, ship_package
from tabulon.sources.csv import read_csv, write_csv
from tabulon.sources.report import read_report_table, write_report
from tabulon.sources.tables import SCHEMAS, read_table

PEOPLE_COLUMNS = ["person_id", "first_name", "last_name", "city", "age", "amount", "color", "color_rgb"]
# The four named colours of the expected-share table; all other values count as 'other'.
MAIN_COLORS = ["red", "green", "gold", "white"]
OTHER = "other"


def _amount() -> Column:
    return missing_to_null(F.col("amount"))


def with_band(people: DataFrame) -> DataFrame:
    return people.withColumn("age_band", age_band("age"))


def enrich_of(people: DataFrame, mean: Column | None = None, std: Column | None = None) -> DataFrame:
    """All input columns plus age_band and amount_z (sample z-score of the amount).

    Mean and deviation come from one scalar subquery (a single aggregation pass),
    bound once per row as a struct column.
    """
    a = _amount()
    if mean is None or std is None:
        st = people.select(F.struct(F.avg(a).alias("m"), F.stddev_samp(a).alias("s"))).scalar()
        people = people.withColumn("__st", st)
        mean, std = F.col("__st.m"), F.col("__st.s")
    z = F.when(a.isNull() | std.isNull() | (std == 0), F.lit(None).cast("double")).otherwise((a - mean) / std)
    return people.select(*PEOPLE_COLUMNS, age_band("age").alias("age_band"), z.alias("amount_z"))


def summary_metrics_of(people: DataFrame) -> DataFrame:
    """Thirteen (metric, value) rows: size, missing cells, duplicates, age and amount stats."""
    banded = with_band(people)
    cols = PEOPLE_COLUMNS + ["age_band"]
    missing = sum((F.count_if(stats.is_missing(banded, c)) for c in cols), F.lit(0))
    dups = stats.duplicate_count(banded, cols).scalar()
    age = F.col("age").cast("double")
    amt = _amount()
    one = banded.agg(
        F.count(F.lit(1)).cast("double").alias("rows"),
        F.lit(float(len(cols))).alias("columns"),
        missing.cast("double").alias("missing_cells"),
        F.avg(age).alias("age_mean"),
        F.median(age).alias("age_median"),
        F.min(age).alias("age_min"),
        F.max(age).alias("age_max"),
        F.avg(amt).alias("amount_mean"),
        F.median(amt).alias("amount_median"),
        F.min(amt).alias("amount_min"),
        F.max(amt).alias("amount_max"),
        F.stddev_samp(amt).alias("amount_std"),
    )
    return _summary_rows(one.withColumn("duplicate_rows", dups.cast("double")))


def _summary_rows(one: DataFrame) -> DataFrame:
    order = [
        "rows", "columns", "missing_cells", "duplicate_rows", "age_mean", "age_median", "age_min",
        "age_max", "amount_mean", "amount_median", "amount_min", "amount_max", "amount_std",
    ]
    rows = [F.struct(F.lit(m).alias("metric"), F.col(m).cast("double").alias("value")) for m in order]
    return one.select(F.inline(F.array(*rows)))


def numeric_stats_of(people: DataFrame) -> DataFrame:
    return stats.describe(people, ["age", "amount"], shape=True)


def missing_report_of(people: DataFrame) -> DataFrame:
    return stats.missing_report(enrich_of(people))


def band_vs_expected_of(people: DataFrame, expected: DataFrame) -> DataFrame:
    """Observed share of each age band against the expected share (percentage points)."""
    counts = with_band(people).groupBy("age_band").agg(F.count(F.lit(1)).alias("count"))
    return _compare(counts, expected, "age_band", "age_band")


def _compare(counts: DataFrame, expected: DataFrame, key: str, dimension: str) -> DataFrame:
    total = counts.agg(F.sum("count")).scalar()
    exp = expected.where(F.col("dimension") == dimension).select(
        F.col("category").alias(key), F.col("expected_percent")
    )
    pct = round_half_even(F.col("count") * 100.0 / F.col("__total"))
    return counts.withColumn("__total", total).join(exp, key, "left").select(
        key,
        F.col("count").cast("bigint").alias("count"),
        pct.alias("percent"),
        F.col("expected_percent"),
        round_half_even(pct - F.col("expected_percent")).alias("difference_pp"),
    )


def color_vs_expected_of(people: DataFrame, expected: DataFrame) -> DataFrame:
    """Shares of the four main colours (exact match) and of everything else as 'other'."""
    return _color_vs_expected(people.groupBy("color").agg(F.count(F.lit(1)).alias("count")), expected)


def _color_vs_expected(by_color: DataFrame, expected: DataFrame) -> DataFrame:
    cat = F.when(F.col("color").isin(MAIN_COLORS), F.col("color")).otherwise(F.lit(OTHER))
    observed = by_color.select(cat.alias("color"), "count")
    spark = by_color.sparkSession
    other_row = spark.createDataFrame([(OTHER, 0)], "color string, count bigint")
    counts = observed.unionByName(other_row).groupBy("color").agg(F.sum("count").alias("count"))
    return _compare(counts, expected, "color", "color")


def top_cities_of(people: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent cities (ties by binary order), share of all rows."""
    return _top_cities(people.groupBy("city").agg(F.count(F.lit(1)).alias("count")), k)


def _top_cities(grouped: DataFrame, k: int = 20) -> DataFrame:
    total = grouped.agg(F.sum("count")).scalar()
    top = grouped.where(F.col("city").isNotNull()).orderBy(F.desc("count"), F.asc("city")).limit(k)
    w = Window.orderBy(F.desc("count"), F.asc("city"))
    return top.select(
        F.row_number().over(w).cast("int").alias("rank"),
        "city",
        "count",
        round_half_even(F.col("count") * 100.0 / total).alias("percent"),
    )


def amount_by_band_of(people: DataFrame) -> DataFrame:
    return stats.group_stats(with_band(people), "age_band", "amount", extra={"mean_age": F.avg("age")})


def amount_by_color_of(people: DataFrame) -> DataFrame:
    return stats.group_stats(people, "color", "amount")


def outliers_iqr_of(people: DataFrame, factor: float = 1.5, quartiles: Column | None = None) -> DataFrame:
    """Rows strictly outside [q1 - factor*IQR, q3 + factor*IQR], tagged below or above.

    ``quartiles`` is an array of q1 and q3, if they are known already.
    """
    a = _amount()
    q = quartiles
    if q is None:
        q = people.select(F.percentile(a, F.array(F.lit(0.25), F.lit(0.75)))).scalar()
    bound = with_band(people).withColumn("__q", q)
    q1, q3 = F.get(F.col("__q"), 0), F.get(F.col("__q"), 1)
    low = q1 - F.lit(factor) * (q3 - q1)
    high = q3 + F.lit(factor) * (q3 - q1)
    kind = F.when(a < low, F.lit("below_lower_bound")).when(a > high, F.lit("above_upper_bound"))
    return (
        bound.withColumn("outlier_type", kind)
        .where(F.col("outlier_type").isNotNull())
        .select(*PEOPLE_COLUMNS, "age_band", "outlier_type")
    )


def outliers_zscore_of(
    people: DataFrame, limit: float = 3.0, mean: Column | None = None, std: Column | None = None
) -> DataFrame:
    return enrich_of(people, mean, std).where(F.abs(F.col("amount_z")) > limit)


def band_age_value(age):
    """Plain-Python age banding, for use as a user function (same rule as ``age_band``)."""
    if age is None:
        return AGE_CATCH_ALL
    if 18 <= age <= 30:
        return "18-30"
    if 31 <= age <= 60:
        return "31-60"
    return AGE_CATCH_ALL


def apply_user_function(
    df: DataFrame, column: str, fn: Callable, return_type: T.DataType = T.StringType()
) -> Column:
    """Apply a user's Python function to each value of ``column`` in Arrow batches.

    Integer columns with NULLs arrive in pandas as floats with NaN; the function
    sees Python ints and None, as it would on the original values.
    """
    is_int = isinstance(df.schema[column].dataType, (T.IntegerType, T.LongType, T.ShortType, T.ByteType))

    ship_package(df.sparkSession)

    @F.pandas_udf(return_type)
    def run(s: pd.Series) -> pd.Series:
        vals = [None if pd.isna(v) else (int(v) if is_int else v) for v in s]
        return pd.Series([fn(v) for v in vals], dtype=object)

    return run(F.col(column))


# --- jobs over the input folder -------------------------------------------------


def _people(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "people")


def people_enriched(spark: SparkSession, root: str) -> DataFrame:
    """Every people row with age_band and amount_z."""
    return enrich_of(_people(spark, root))


def people_summary_metrics(spark: SparkSession, root: str) -> DataFrame:
    return summary_metrics_of(_people(spark, root))


def people_numeric_stats(spark: SparkSession, root: str) -> DataFrame:
    return numeric_stats_of(_people(spark, root))


def people_missing_report(spark: SparkSession, root: str) -> DataFrame:
    return missing_report_of(_people(spark, root))


def people_duplicate_rows(spark: SparkSession, root: str) -> DataFrame:
    return stats.duplicate_count(_people(spark, root), PEOPLE_COLUMNS)


def people_table_info(spark: SparkSession, root: str) -> DataFrame:
    return stats.table_info(_people(spark, root))


def age_band_vs_expected(spark: SparkSession, root: str) -> DataFrame:
    return band_vs_expected_of(_people(spark, root), read_table(spark, root, "expected_shares"))


def age_histogram(spark: SparkSession, root: str, bins: int = 10) -> DataFrame:
    return stats.histogram(_people(spark, root), "age", bins)


def amount_histogram(spark: SparkSession, root: str, bins: int = 12) -> DataFrame:
    return stats.histogram(_people(spark, root), "amount", bins)


def amount_percentiles(spark: SparkSession, root: str) -> DataFrame:
    return stats.percentiles(_people(spark, root), "amount")


def amount_percentiles_approx(spark: SparkSession, root: str, accuracy: int = 10_000) -> DataFrame:
    """Sketch-based percentiles: rank error at most n / accuracy (1e-4 n by default)."""
    return stats.percentiles(_people(spark, root), "amount", places=None, approx_accuracy=accuracy)


def color_counts(spark: SparkSession, root: str) -> DataFrame:
    return stats.value_counts(_people(spark, root), "color")


def color_vs_expected(spark: SparkSession, root: str) -> DataFrame:
    return color_vs_expected_of(_people(spark, root), read_table(spark, root, "expected_shares"))


def top_cities(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    return top_cities_of(_people(spark, root), k)


def band_color_crosstab(spark: SparkSession, root: str) -> DataFrame:
    return stats.crosstab_margins(with_band(_people(spark, root)), "age_band", "color")


def amount_by_band(spark: SparkSession, root: str) -> DataFrame:
    return amount_by_band_of(_people(spark, root))


def amount_by_color(spark: SparkSession, root: str) -> DataFrame:
    return amount_by_color_of(_people(spark, root))


def age_amount_correlation(spark: SparkSession, root: str) -> DataFrame:
    return stats.correlation_matrix(_people(spark, root), ["age", "amount"])


def amount_outliers_iqr(spark: SparkSession, root: str) -> DataFrame:
    return outliers_iqr_of(_people(spark, root))


def amount_outliers_zscore(spark: SparkSession, root: str) -> DataFrame:
    return outliers_zscore_of(_people(spark, root))


def age_band_by_user_function(spark: SparkSession, root: str, fn: Callable = band_age_value) -> DataFrame:
    people = _people(spark, root)
    return people.select("person_id", "age", apply_user_function(people, "age", fn).alias("value"))


REPORT_TABLES = [
    "data", "summary", "numeric_stats", "missing_data", "age_bands", "age_histogram",
    "amount_histogram", "amount_percentiles", "color_counts", "color_comparison", "top_cities",
    "band_color_crosstab", "amount_by_band", "amount_by_color", "correlations", "outliers_iqr",
    "outliers_zscore",
]


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = fresh_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _row_counts(people: DataFrame) -> dict[str, DataFrame]:
    """Rows by age, by city, by colour, and by age band and colour, all counted in one pass."""
    keys = ["age", "age_band", "city", "color"]
    sets = [["age"], ["city"], ["color"], ["age_band", "color"]]
    counted = with_band(people).groupingSets(sets, *keys).agg(F.grouping_id().alias("id"), F.count("*").alias("count"))
    counted = _stored(counted, "people-counts")
    ids = {"_".join(s): sum((key not in s) << (len(keys) - 1 - i) for i, key in enumerate(keys)) for s in sets}
    return {"_".join(s): counted.where(F.col("id") == ids["_".join(s)]).select(*s, "count") for s in sets}


def _value_stats(people: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Missing cells and statistics of age and amount, over all rows, by age band and by colour, in one pass."""
    banded = with_band(people.select(*PEOPLE_COLUMNS))
    numbers = ["age", "amount"]
    by_group = stats.group_aggs(banded, "amount", extra={"mean_age": F.avg("age")})
    all_rows = [*stats.missing_aggs(banded), *stats.describe_aggs(banded, numbers), *stats.correlation_aggs(banded, numbers)]
    grouped = banded.groupingSets([["age_band"], ["color"]], "age_band", "color").agg(F.grouping_id().alias("id"), *by_group)
    return _stored(banded.agg(*all_rows), "people-statistics"), *_by_key(_stored(grouped, "people-groups"))


def _by_key(grouped: DataFrame) -> tuple[DataFrame, DataFrame]:
    by_band = grouped.where("id = 1 and age_band is not null").drop("id", "color")
    return by_band, grouped.where("id = 2 and color is not null").drop("id", "age_band", "mean_age")


def profile_tables(people: DataFrame, expected: DataFrame) -> list[tuple[str, DataFrame]]:
    """The seventeen report tables, in report order.

    Row counts and value statistics are aggregated first, in three passes over ``people``, and
    stored; most tables are made from these few rows.  Only the repeated rows, the percentiles, the
    amount histogram and the tables that list people themselves read ``people`` again.
    """
    counts = _row_counts(people)
    total, by_band, by_color = _value_stats(people)
    known = total.first()
    mean, std = (F.lit(known[c]).cast("double") for c in ("c1_mean", "c1_std"))
    quartiles = F.lit([known.c1_q[0], known.c1_q[2]]) if known.c1_q else F.lit(None).cast("array<double>")

    banded = [*PEOPLE_COLUMNS, "age_band"]
    no_spread = F.col("c1_std").isNull() | (F.col("c1_std") == 0)
    missing_z = F.when(no_spread, F.col("__rows")).otherwise(F.col(f"__m{banded.index('amount')}"))
    summary = total.select(
        F.col("__rows").alias("rows"),
        F.lit(len(banded)).alias("columns"),
        sum((F.col(f"__m{i}") for i in range(len(banded))), F.lit(0)).alias("missing_cells"),
        stats.duplicate_count(people, PEOPLE_COLUMNS).scalar().alias("duplicate_rows"),
        *[
            (F.get(f"c{i}_q", F.lit(1)) if part == "median" else F.col(f"c{i}_{part}")).alias(f"{name}_{part}")
            for i, name in enumerate(["age", "amount"])
            for part in ("mean", "median", "min", "max", "std")
        ],
    )
    by_age_band = counts["age_band_color"].groupBy("age_band").agg(F.sum("count").alias("count"))
    bounds = None if known.c1_min is None else (known.c1_min, known.c1_max)
    tables = [
        enrich_of(people, mean, std),
        _summary_rows(summary),
        stats.describe_rows(total, ["age", "amount"], shape=True),
        stats.missing_rows(total.withColumn(f"__m{len(banded)}", missing_z), [*banded, "amount_z"]),
        _compare(by_age_band, expected, "age_band", "age_band"),
        stats.histogram(counts["age"], "age", 10, weight="count"),
        stats.histogram(people, "amount", 12, bounds=bounds),
        stats.percentiles(people, "amount"),
        stats.shares(counts["color"], "color"),
        _color_vs_expected(counts["color"], expected),
        _top_cities(counts["city"]),
        stats.crosstab_rows(counts["age_band_color"], "age_band", "color"),
        by_band,
        by_color,
        stats.correlation_rows(total, ["age", "amount"]),
        outliers_iqr_of(people, quartiles=quartiles),
        outliers_zscore_of(people, mean=mean, std=std),
    ]
    return list(zip(REPORT_TABLES, tables))


def write_profile_report(spark: SparkSession, input_root: str, output_path: str) -> DataFrame:
    """Profile ``people`` under ``input_root`` into ``output_path``; returns the manifest.

    Each table is its own folder of Parquet files; the manifest is written last and replaces
    an earlier report at the same path as a whole.
    """
    people = _people(spark, input_root)
    expected = read_table(spark, input_root, "expected_shares")
    return write_report(spark, profile_tables(people, expected), output_path)


def people_profile_report(spark: SparkSession, root: str) -> DataFrame:
    return write_profile_report(spark, root, fresh_path(spark, "people-report"))


def people_report_table(spark: SparkSession, root: str, name: str = "data") -> DataFrame:
    """One of ``REPORT_TABLES``, read back from a newly written profile report."""
    path = fresh_path(spark, "people-report")
    write_profile_report(spark, root, path)
    return read_report_table(spark, path, name)


def export_people_csv(spark: SparkSession, input_root: str, output_path: str) -> DataFrame:
    """Write people as a UTF-8 CSV folder with a header, then read it back with its schema."""
    write_csv(_people(spark, input_root), output_path, PEOPLE_COLUMNS)
    return read_csv(spark, output_path, schema=SCHEMAS["people"], header=True)


def people_csv_export(spark: SparkSession, root: str) -> DataFrame:
    return export_people_csv(spark, root, fresh_path(spark, "people-csv"))


# --- SQL definitions (DuckDB, tables registered as views under their names) ----

_BAND = "CASE WHEN age BETWEEN 18 AND 30 THEN '18-30' WHEN age BETWEEN 31 AND 60 THEN '31-60' ELSE '61+' END"
_AMT = "CASE WHEN isnan(amount) THEN NULL ELSE amount END"


def _r(x: str, places: int = 2) -> str:
    return f"round_even(({x}) * {10 ** places}, 0) / {10 ** places}"


PEOPLE_ENRICHED_SQL = f"""
WITH p AS (SELECT *, {_AMT} AS a FROM people),
s AS (SELECT avg(a) AS m, stddev_samp(a) AS sd FROM p)
SELECT person_id, first_name, last_name, city, age, amount, color, color_rgb,
       {_BAND} AS age_band,
       CASE WHEN a IS NULL OR sd IS NULL OR sd = 0 THEN NULL ELSE (a - m) / sd END AS amount_z
FROM p, s
"""

PEOPLE_DUPLICATE_ROWS_SQL = """
SELECT (SELECT count(*) FROM people) - (SELECT count(*) FROM (SELECT DISTINCT * FROM people)) AS duplicates
"""

PEOPLE_SUMMARY_METRICS_SQL = f"""
WITH p AS (SELECT *, {_AMT} AS a FROM people),
s AS (
  SELECT count(*)::DOUBLE AS rows_, 9.0 AS columns_,
    (count(*) FILTER (WHERE person_id IS NULL) + count(*) FILTER (WHERE first_name IS NULL)
     + count(*) FILTER (WHERE last_name IS NULL) + count(*) FILTER (WHERE city IS NULL)
     + count(*) FILTER (WHERE age IS NULL) + count(*) FILTER (WHERE a IS NULL)
     + count(*) FILTER (WHERE color IS NULL) + count(*) FILTER (WHERE color_rgb IS NULL))::DOUBLE AS missing_cells,
    avg(age) AS age_mean, median(age::DOUBLE) AS age_median, min(age)::DOUBLE AS age_min, max(age)::DOUBLE AS age_max,
    avg(a) AS amount_mean, median(a) AS amount_median, min(a) AS amount_min, max(a) AS amount_max,
    stddev_samp(a) AS amount_std
  FROM p),
d AS (SELECT ((SELECT count(*) FROM people) - (SELECT count(*) FROM (SELECT DISTINCT * FROM people)))::DOUBLE AS dup)
SELECT metric, value FROM (
  SELECT 'rows' AS metric, rows_ AS value FROM s UNION ALL
  SELECT 'columns', columns_ FROM s UNION ALL
  SELECT 'missing_cells', missing_cells FROM s UNION ALL
  SELECT 'duplicate_rows', dup FROM d UNION ALL
  SELECT 'age_mean', age_mean FROM s UNION ALL
  SELECT 'age_median', age_median FROM s UNION ALL
  SELECT 'age_min', age_min FROM s UNION ALL
  SELECT 'age_max', age_max FROM s UNION ALL
  SELECT 'amount_mean', amount_mean FROM s UNION ALL
  SELECT 'amount_median', amount_median FROM s UNION ALL
  SELECT 'amount_min', amount_min FROM s UNION ALL
  SELECT 'amount_max', amount_max FROM s UNION ALL
  SELECT 'amount_std', amount_std FROM s)
"""


def _numeric_stats_sql_part(name: str, expr: str) -> str:
    return f"""
  SELECT '{name}' AS "column", count(v) AS count, avg(v) AS mean, stddev_samp(v) AS std, min(v) AS min,
    quantile_cont(v, 0.25) AS q25, quantile_cont(v, 0.5) AS q50, quantile_cont(v, 0.75) AS q75, max(v) AS max,
    var_samp(v) AS variance,
    CASE WHEN count(v) < 3 THEN NULL WHEN stddev_samp(v) = 0 THEN 0.0 ELSE skewness(v) END AS skewness,
    CASE WHEN count(v) < 4 THEN NULL WHEN stddev_samp(v) = 0 THEN 0.0 ELSE kurtosis(v) END AS kurtosis
  FROM (SELECT ({expr})::DOUBLE AS v FROM people)"""


PEOPLE_NUMERIC_STATS_SQL = (
    _numeric_stats_sql_part("age", "age") + "\nUNION ALL" + _numeric_stats_sql_part("amount", _AMT)
)

PEOPLE_MISSING_REPORT_SQL = f"""
WITH p AS (SELECT *, {_AMT} AS a FROM people),
s AS (SELECT avg(a) AS m, stddev_samp(a) AS sd FROM p),
e AS (SELECT p.*, CASE WHEN a IS NULL OR sd IS NULL OR sd = 0 THEN NULL ELSE (a - m) / sd END AS z FROM p, s),
c AS (SELECT count(*) AS n,
  count(*) FILTER (WHERE person_id IS NULL) AS m1, count(*) FILTER (WHERE first_name IS NULL) AS m2,
  count(*) FILTER (WHERE last_name IS NULL) AS m3, count(*) FILTER (WHERE city IS NULL) AS m4,
  count(*) FILTER (WHERE age IS NULL) AS m5, count(*) FILTER (WHERE a IS NULL) AS m6,
  count(*) FILTER (WHERE color IS NULL) AS m7, count(*) FILTER (WHERE color_rgb IS NULL) AS m8,
  0 AS m9, count(*) FILTER (WHERE z IS NULL) AS m10 FROM e)
SELECT "column", position, missing, {_r("missing * 100.0 / n")} AS percent FROM (
  SELECT 'person_id' AS "column", 1 AS position, m1 AS missing, n FROM c UNION ALL
  SELECT 'first_name', 2, m2, n FROM c UNION ALL SELECT 'last_name', 3, m3, n FROM c UNION ALL
  SELECT 'city', 4, m4, n FROM c UNION ALL SELECT 'age', 5, m5, n FROM c UNION ALL
  SELECT 'amount', 6, m6, n FROM c UNION ALL SELECT 'color', 7, m7, n FROM c UNION ALL
  SELECT 'color_rgb', 8, m8, n FROM c UNION ALL SELECT 'age_band', 9, m9, n FROM c UNION ALL
  SELECT 'amount_z', 10, m10, n FROM c)
"""

PEOPLE_TABLE_INFO_SQL = f"""
WITH c AS (SELECT count(*) AS n, count(person_id) AS c1, count(first_name) AS c2, count(last_name) AS c3,
  count(city) AS c4, count(age) AS c5, count({_AMT}) AS c6, count(color) AS c7, count(color_rgb) AS c8 FROM people)
SELECT * FROM (
  SELECT 'person_id' AS "column", 1 AS position, 'BIGINT' AS spark_type, c1 AS non_null, n AS rows FROM c UNION ALL
  SELECT 'first_name', 2, 'STRING', c2, n FROM c UNION ALL SELECT 'last_name', 3, 'STRING', c3, n FROM c UNION ALL
  SELECT 'city', 4, 'STRING', c4, n FROM c UNION ALL SELECT 'age', 5, 'INT', c5, n FROM c UNION ALL
  SELECT 'amount', 6, 'DOUBLE', c6, n FROM c UNION ALL SELECT 'color', 7, 'STRING', c7, n FROM c UNION ALL
  SELECT 'color_rgb', 8, 'STRING', c8, n FROM c)
"""

AGE_BAND_VS_EXPECTED_SQL = f"""
WITH b AS (SELECT {_BAND} AS age_band FROM people),
c AS (SELECT age_band, count(*) AS count FROM b GROUP BY age_band),
t AS (SELECT sum(count) AS n FROM c),
e AS (SELECT category, expected_percent FROM expected_shares WHERE dimension = 'age_band')
SELECT c.age_band, c.count, {_r("c.count * 100.0 / t.n")} AS percent, e.expected_percent,
       {_r(_r("c.count * 100.0 / t.n") + " - e.expected_percent")} AS difference_pp
FROM c CROSS JOIN t LEFT JOIN e ON e.category = c.age_band
"""

COLOR_VS_EXPECTED_SQL = f"""
WITH b AS (SELECT CASE WHEN color IN ('red', 'green', 'gold', 'white') THEN color ELSE 'other' END AS color FROM people),
c0 AS (SELECT color, count(*) AS count FROM b GROUP BY color UNION ALL SELECT 'other', 0),
c AS (SELECT color, sum(count) AS count FROM c0 GROUP BY color),
t AS (SELECT count(*) AS n FROM people),
e AS (SELECT category, expected_percent FROM expected_shares WHERE dimension = 'color')
SELECT c.color, c.count::BIGINT AS count, {_r("c.count * 100.0 / t.n")} AS percent, e.expected_percent,
       {_r(_r("c.count * 100.0 / t.n") + " - e.expected_percent")} AS difference_pp
FROM c CROSS JOIN t LEFT JOIN e ON e.category = c.color
"""


def _histogram_sql(expr: str, bins: int) -> str:
    return f"""
WITH v AS (SELECT ({expr})::DOUBLE AS v FROM people WHERE ({expr}) IS NOT NULL),
r0 AS (SELECT min(v) AS mn, max(v) AS mx FROM v),
r AS (SELECT CASE WHEN mn = mx THEN mn - 0.5 ELSE mn END AS lo, CASE WHEN mn = mx THEN mx + 0.5 ELSE mx END AS hi
      FROM r0 WHERE mn IS NOT NULL),
g AS (SELECT b AS bin, lo + (b - 1)::DOUBLE * ((hi - lo) / {float(bins)}) AS e0,
             CASE WHEN b = {bins} THEN hi ELSE lo + b::DOUBLE * ((hi - lo) / {float(bins)}) END AS e1
      FROM r, range(1, {bins + 1}) t(b))
SELECT g.bin::INTEGER AS bin, {_r("g.e0")} AS bin_from, {_r("g.e1")} AS bin_to,
       (SELECT count(*) FROM v WHERE v.v >= g.e0 AND (v.v < g.e1 OR (g.bin = {bins} AND v.v <= g.e1))) AS count
FROM g
"""


AGE_HISTOGRAM_SQL = _histogram_sql("age", 10)
AMOUNT_HISTOGRAM_SQL = _histogram_sql(_AMT, 12)

AMOUNT_PERCENTILES_SQL = f"""
WITH v AS (SELECT {_AMT} AS a FROM people),
l AS (SELECT * FROM (VALUES ('1%', 0.01, 1), ('5%', 0.05, 2), ('10%', 0.10, 3), ('25%', 0.25, 4), ('50%', 0.50, 5),
      ('75%', 0.75, 6), ('90%', 0.90, 7), ('95%', 0.95, 8), ('99%', 0.99, 9)) t(percentile, p, k)),
q AS (SELECT quantile_cont(a, [0.01, 0.05, 0.10, 0.25, 0.50, 0.75, 0.90, 0.95, 0.99]) AS qs FROM v)
SELECT l.percentile, l.p::DOUBLE AS p, {_r("q.qs[l.k]")} AS value FROM l, q
"""

COLOR_COUNTS_SQL = f"""
SELECT color, count(*) AS count, {_r("count(*) * 100.0 / (SELECT count(*) FROM people)")} AS percent
FROM people WHERE color IS NOT NULL GROUP BY color
"""

TOP_CITIES_SQL = f"""
SELECT (row_number() OVER (ORDER BY count(*) DESC, city))::INTEGER AS rank, city, count(*) AS count,
       {_r("count(*) * 100.0 / (SELECT count(*) FROM people)")} AS percent
FROM people WHERE city IS NOT NULL GROUP BY city
ORDER BY count(*) DESC, city LIMIT 20
"""

BAND_COLOR_CROSSTAB_SQL = f"""
WITH b AS (SELECT {_BAND} AS age_band, color FROM people WHERE color IS NOT NULL),
bands AS (SELECT DISTINCT age_band FROM b), colors AS (SELECT DISTINCT color FROM b),
cells AS (SELECT bands.age_band, colors.color,
          (SELECT count(*) FROM b WHERE b.age_band = bands.age_band AND b.color = colors.color) AS count
          FROM bands, colors)
SELECT age_band, color, count FROM cells
UNION ALL SELECT age_band, 'All', count(*) FROM b GROUP BY age_band
UNION ALL SELECT 'All', color, count(*) FROM b GROUP BY color
UNION ALL SELECT 'All', 'All', count(*) FROM b
"""


def _group_stats_sql(key: str, key_expr: str, extra: str = "") -> str:
    return f"""
SELECT {key}, count(a) AS count, {_r("avg(a)")} AS mean, {_r("median(a)")} AS median, {_r("min(a)")} AS min,
       {_r("max(a)")} AS max, {_r("stddev_samp(a)")} AS std{extra}
FROM (SELECT {key_expr} AS {key}, age, {_AMT} AS a FROM people) WHERE {key} IS NOT NULL GROUP BY {key}
"""


AMOUNT_BY_BAND_SQL = _group_stats_sql("age_band", _BAND, f", {_r('avg(age)')} AS mean_age")
AMOUNT_BY_COLOR_SQL = _group_stats_sql("color", "color")


def _pearson_sql(x: str, y: str) -> str:
    return (
        f"(SELECT CASE WHEN stddev_samp(x) = 0 OR stddev_samp(y) = 0 THEN NULL "
        f"ELSE {_r('covar_samp(x, y) / (stddev_samp(x) * stddev_samp(y))', 4)} END "
        f"FROM (SELECT ({x})::DOUBLE AS x, ({y})::DOUBLE AS y FROM people) WHERE x IS NOT NULL AND y IS NOT NULL)"
    )


AGE_AMOUNT_CORRELATION_SQL = f"""
SELECT 'age' AS row_column, 'age' AS col_column, {_pearson_sql('age', 'age')} AS pearson UNION ALL
SELECT 'age', 'amount', {_pearson_sql('age', _AMT)} UNION ALL
SELECT 'amount', 'age', {_pearson_sql(_AMT, 'age')} UNION ALL
SELECT 'amount', 'amount', {_pearson_sql(_AMT, _AMT)}
"""

AMOUNT_OUTLIERS_IQR_SQL = f"""
WITH p AS (SELECT *, {_AMT} AS a FROM people),
q AS (SELECT quantile_cont(a, 0.25) AS q1, quantile_cont(a, 0.75) AS q3 FROM p)
SELECT person_id, first_name, last_name, city, age, amount, color, color_rgb, {_BAND} AS age_band,
       CASE WHEN a < q1 - 1.5 * (q3 - q1) THEN 'below_lower_bound' ELSE 'above_upper_bound' END AS outlier_type
FROM p, q WHERE a < q1 - 1.5 * (q3 - q1) OR a > q3 + 1.5 * (q3 - q1)
"""

AMOUNT_OUTLIERS_ZSCORE_SQL = f"""
SELECT * FROM ({PEOPLE_ENRICHED_SQL}) WHERE abs(amount_z) > 3
"""

AGE_BAND_BY_USER_FUNCTION_SQL = f"SELECT person_id, age, {_BAND} AS value FROM people"

PEOPLE_CSV_EXPORT_SQL = "SELECT * FROM people"
