"""Flower measurements of three species: standardization (nearest-neighbour jobs
live in ``tabulon.plans.neighbors``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulon.operators.features import Standardizer
from tabulon.sources.tables import read_table

MEASURES = ["sepal_length", "sepal_width", "petal_length", "petal_width"]


def standardize_of(specimens: DataFrame, fit_rows: DataFrame | None = None) -> DataFrame:
    model = Standardizer(inputCols=MEASURES).fit(fit_rows if fit_rows is not None else specimens)
    return model.transform(specimens).select("specimen_id", *MEASURES)


def specimens_standardize(spark: SparkSession, root: str) -> DataFrame:
    return standardize_of(read_table(spark, root, "specimens"))


SPECIMENS_STANDARDIZE_SQL = "WITH s AS (SELECT " + ", ".join(
    f"avg({m}) AS m_{m}, CASE WHEN coalesce(stddev_pop({m}), 0) = 0 THEN 1.0 ELSE stddev_pop({m}) END AS s_{m}"
    for m in MEASURES
) + " FROM specimens) SELECT specimen_id, " + ", ".join(
    f"(CASE WHEN isnan({m}) THEN NULL ELSE {m} END - m_{m}) / s_{m} AS {m}" for m in MEASURES
) + " FROM specimens, s"

