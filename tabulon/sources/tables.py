"""Declared schemas of the input tables and a reader that applies them.

Reading with a declared schema (rather than inferring one) keeps types stable from
run to run and lets Parquet skip the footer-driven inference pass.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

L, I, D, S = T.LongType(), T.IntegerType(), T.DoubleType(), T.StringType()


def _schema(*fields: tuple[str, T.DataType]) -> T.StructType:
    return T.StructType([T.StructField(n, t, True) for n, t in fields])


PATIENT_FEATURES = [
    "pregnancies", "glucose", "blood_pressure", "skin_thickness",
    "insulin", "bmi", "pedigree", "age",
]
# Columns where a stored zero means "not measured".
PATIENT_SENTINEL_COLUMNS = ["glucose", "blood_pressure", "skin_thickness", "insulin", "bmi"]

SCHEMAS: dict[str, T.StructType] = {
    "people": _schema(
        ("person_id", L), ("first_name", S), ("last_name", S), ("city", S),
        ("age", I), ("amount", D), ("color", S), ("color_rgb", S),
    ),
    "vocabulary": _schema(("vocab_id", L), ("kind", S), ("value", S)),
    "expected_shares": _schema(
        ("share_id", L), ("dimension", S), ("category", S), ("expected_percent", I),
    ),
    "patients": _schema(
        ("patient_id", L), ("pregnancies", I), ("glucose", I), ("blood_pressure", I),
        ("skin_thickness", I), ("insulin", I), ("bmi", D), ("pedigree", D), ("age", I),
        ("outcome", I),
    ),
    "intake": _schema(
        ("intake_id", L), ("pregnancies", I), ("glucose", I), ("blood_pressure", I),
        ("skin_thickness", I), ("insulin", I), ("bmi", D), ("pedigree", D), ("age", I),
        ("recorded_at", T.TimestampType()), ("arrived_at", T.TimestampType()),
    ),
    "weather": _schema(
        ("reading_id", L), ("day_of_year", I), ("hour", I), ("humidity", D),
        ("pressure", D), ("wind_speed", D), ("temperature", D),
    ),
    "forecasts": _schema(("forecast_id", L), ("reading_id", L), ("model", S), ("predicted", D)),
    "specimens": _schema(
        ("specimen_id", L), ("sepal_length", D), ("sepal_width", D),
        ("petal_length", D), ("petal_width", D), ("species", S),
    ),
    "images": _schema(
        ("image_id", L), ("collection", S), ("label", I), ("height", I), ("width", I),
        ("pixels", T.ArrayType(D, True)),
    ),
    "score_log": _schema(
        ("score_id", L), ("model", S), ("image_id", L), ("label", I),
        ("logits", T.ArrayType(D, True)),
    ),
    "signals": _schema(("series_id", L), ("i", L), ("x", D), ("y", D)),
    "trials": _schema(("trial_id", L), ("run_id", L), ("round", I), ("bits", T.ArrayType(I, True))),
}
# The same survey, delivered later.
SCHEMAS["people_later"] = SCHEMAS["people"]


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one input table from ``root`` with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(table_path(root, name))


def table_state(spark: SparkSession, root: str, name: str) -> list[list[str]]:
    """Path, size and time of change of each file of a table, to tell whether it was replaced."""
    files = spark.read.format("binaryFile").load(table_path(root, name)).select("path", "length", "modificationTime")
    return sorted([str(value) for value in row] for row in files.collect())
