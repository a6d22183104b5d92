"""Weather readings and stored temperature forecasts.

Splits, seasonal features, forecast alignment and forecast error metrics.  The
regression forest itself lives in ``tabulon.plans.forest``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import seasonal_term
from tabulon.operators import metrics
from tabulon.operators.split import random_split, random_split_sql
from tabulon.sources.tables import read_table

SEED = 42
# Yearly and daily cycles of the temperature target: (amplitude, phase, period).
YEARLY = (12.0, 80.0, 365.0)
DAILY = (5.0, 6.0, 24.0)


def seasonal_terms_of(weather: DataFrame, yearly=YEARLY, daily=DAILY) -> DataFrame:
    return weather.select(
        "reading_id",
        seasonal_term("day_of_year", *yearly).alias("yearly"),
        seasonal_term("hour", *daily).alias("daily"),
    )


def alignment_of(forecasts: DataFrame, weather: DataFrame) -> DataFrame:
    """Each forecast with its reading's observed temperature (inner join on reading_id).

    Both sides are joined on reading_id; a reading forecast many times is a hot key
    on the forecast side only, which adaptive skew-join handling splits.
    """
    obs = weather.select("reading_id", F.col("temperature").alias("actual"))
    return forecasts.join(obs, "reading_id", "inner").select(
        "forecast_id", "reading_id", "model", "actual", "predicted"
    )


def forecast_metrics_of(forecasts: DataFrame, weather: DataFrame) -> DataFrame:
    rows = alignment_of(forecasts, weather).where(F.col("predicted").isNotNull())
    return metrics.regression_metrics(rows, by=["model"])


def forecast_range_of(forecasts: DataFrame, weather: DataFrame) -> DataFrame:
    rows = alignment_of(forecasts, weather).where(F.col("predicted").isNotNull())
    return rows.groupBy("model").agg(
        F.least(F.min("actual"), F.min("predicted")).alias("low"),
        F.greatest(F.max("actual"), F.max("predicted")).alias("high"),
    )


def weather_random_split(spark: SparkSession, root: str, test_fraction: float = 0.2, seed: int = SEED) -> DataFrame:
    w = read_table(spark, root, "weather").select("reading_id")
    return random_split(w, "reading_id", test_fraction, seed).select("reading_id", "split")


def weather_seasonal_terms(spark: SparkSession, root: str) -> DataFrame:
    return seasonal_terms_of(read_table(spark, root, "weather"))


def forecast_alignment(spark: SparkSession, root: str) -> DataFrame:
    return alignment_of(read_table(spark, root, "forecasts"), read_table(spark, root, "weather"))


def forecast_metrics(spark: SparkSession, root: str) -> DataFrame:
    return forecast_metrics_of(read_table(spark, root, "forecasts"), read_table(spark, root, "weather"))


def forecast_range(spark: SparkSession, root: str) -> DataFrame:
    return forecast_range_of(read_table(spark, root, "forecasts"), read_table(spark, root, "weather"))


WEATHER_RANDOM_SPLIT_SQL = random_split_sql("weather", "reading_id", 0.2, SEED)
WEATHER_SEASONAL_TERMS_SQL = """
SELECT reading_id, 12.0 * sin(2 * pi() * (day_of_year - 80.0) / 365.0) AS yearly,
       5.0 * sin(2 * pi() * (hour - 6.0) / 24.0) AS daily
FROM weather
"""
FORECAST_ALIGNMENT_SQL = """
SELECT f.forecast_id, f.reading_id, f.model, w.temperature AS actual, f.predicted
FROM forecasts f JOIN weather w ON f.reading_id = w.reading_id
"""
FORECAST_METRICS_SQL = f"""
SELECT model, count(*) AS rows, avg(abs(actual - predicted)) AS mae, avg((actual - predicted) ^ 2) AS mse,
       sqrt(avg((actual - predicted) ^ 2)) AS rmse,
       CASE WHEN var_pop(actual) = 0 THEN NULL ELSE 1 - avg((actual - predicted) ^ 2) / var_pop(actual) END AS r2
FROM ({FORECAST_ALIGNMENT_SQL}) WHERE predicted IS NOT NULL GROUP BY model
"""
FORECAST_RANGE_SQL = f"""
SELECT model, least(min(actual), min(predicted)) AS low, greatest(max(actual), max(predicted)) AS high
FROM ({FORECAST_ALIGNMENT_SQL}) WHERE predicted IS NOT NULL GROUP BY model
"""
