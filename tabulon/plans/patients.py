"""Clinical measurements with a binary outcome: inspection, cleanup, splits, folds,
fill values and class weights.

Zero is stored for "not measured" in five columns; the cleanup turns those zeros
into NULLs (zeros in ``pregnancies`` are real).  Model training and scoring on top
of these steps lives in ``tabulon.plans.patient_tree``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import round_half_even
from tabulon.operators import stats
from tabulon.operators.features import balanced_weights, fill_values_frame, sentinel_to_null
from tabulon.operators.split import (
    stratified_folds,
    stratified_folds_sql,
    stratified_split,
    stratified_split_sql,
)
from tabulon.session import fresh_path
from tabulon.sources.csv import read_csv, write_csv
from tabulon.sources.tables import PATIENT_FEATURES, PATIENT_SENTINEL_COLUMNS, SCHEMAS, read_table

SEED = 42
TEST_FRACTION = 0.3
FOLDS = 5
PATIENT_COLUMNS = ["patient_id", *PATIENT_FEATURES, "outcome"]


def clean_of(patients: DataFrame) -> DataFrame:
    return sentinel_to_null(patients, PATIENT_SENTINEL_COLUMNS, 0)


def sentinel_counts_of(patients: DataFrame) -> DataFrame:
    one = patients.agg(*[F.count_if(F.col(c) == 0).alias(c) for c in PATIENT_SENTINEL_COLUMNS])
    rows = [F.struct(F.lit(c).alias("column"), F.col(c).alias("zeros")) for c in PATIENT_SENTINEL_COLUMNS]
    return one.select(F.inline(F.array(*rows)))


def split_of(patients: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    return stratified_split(patients, "patient_id", "outcome", test_fraction, seed)


def training_rows(patients: DataFrame, test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    return split_of(patients, test_fraction, seed).where(F.col("split") == "train").drop("split")


def _patients(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "patients")


def clean_patients(spark: SparkSession, input_root: str, output_path: str) -> DataFrame:
    """Read patients with the declared schema, clean the sentinels, write and read back."""
    clean_of(_patients(spark, input_root)).write.mode("overwrite").parquet(output_path)
    return spark.read.schema(SCHEMAS["patients"]).parquet(output_path)


def patients_clean(spark: SparkSession, root: str) -> DataFrame:
    return clean_patients(spark, root, fresh_path(spark, "patients-clean"))


def patients_sentinel_counts(spark: SparkSession, root: str) -> DataFrame:
    return sentinel_counts_of(_patients(spark, root))


def patients_missing_after_cleanup(spark: SparkSession, root: str) -> DataFrame:
    return stats.missing_report(clean_of(_patients(spark, root))).select("column", "position", "missing")


def patients_outcome_counts(spark: SparkSession, root: str) -> DataFrame:
    return stats.value_counts(_patients(spark, root), "outcome")


def patients_stratified_split(
    spark: SparkSession, root: str, test_fraction: float = TEST_FRACTION, seed: int = SEED
) -> DataFrame:
    p = _patients(spark, root).select("patient_id", "outcome")
    return split_of(p, test_fraction, seed).select("patient_id", "outcome", "split")


def patients_cv_folds(spark: SparkSession, root: str, k: int = FOLDS, seed: int = SEED) -> DataFrame:
    train = training_rows(_patients(spark, root).select("patient_id", "outcome"), seed=seed)
    return stratified_folds(train, "patient_id", "outcome", k, seed).select("patient_id", "outcome", "fold")


def patients_fill_values(spark: SparkSession, root: str) -> DataFrame:
    train = clean_of(training_rows(_patients(spark, root)))
    return fill_values_frame(train, PATIENT_FEATURES)


def patients_balanced_weights(spark: SparkSession, root: str) -> DataFrame:
    return balanced_weights(_patients(spark, root), "outcome")


def patients_describe(spark: SparkSession, root: str) -> DataFrame:
    cols = [c for c in PATIENT_COLUMNS if c != "patient_id"]
    return stats.describe(_patients(spark, root), cols)


def patients_table_info(spark: SparkSession, root: str) -> DataFrame:
    return stats.table_info(_patients(spark, root))


def ingest_patients_csv(spark: SparkSession, input_root: str, folder: str) -> DataFrame:
    """Write patients as headerless CSV, then read it back with declared names and types."""
    write_csv(_patients(spark, input_root), folder, PATIENT_COLUMNS, header=False)
    return read_csv(spark, folder, schema=SCHEMAS["patients"], header=False, bad_rows="drop", multi_line=False)


def patients_csv_ingest(spark: SparkSession, root: str) -> DataFrame:
    return ingest_patients_csv(spark, root, fresh_path(spark, "patients-csv"))


# --- SQL definitions (DuckDB) --------------------------------------------------------

_CLEAN = """(SELECT patient_id, pregnancies, nullif(glucose, 0) AS glucose, nullif(blood_pressure, 0) AS blood_pressure,
  nullif(skin_thickness, 0) AS skin_thickness, nullif(insulin, 0) AS insulin, nullif(bmi, 0) AS bmi, pedigree, age, outcome
  FROM patients)"""
PATIENTS_CLEAN_SQL = f"SELECT * FROM {_CLEAN}"
PATIENTS_SENTINEL_COUNTS_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", count(*) FILTER (WHERE {c} = 0) AS zeros FROM patients" for c in PATIENT_SENTINEL_COLUMNS
)
PATIENTS_MISSING_AFTER_CLEANUP_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {i + 1} AS position, count(*) FILTER (WHERE {c} IS NULL) AS missing FROM {_CLEAN}"
    for i, c in enumerate(PATIENT_COLUMNS)
)
PATIENTS_OUTCOME_COUNTS_SQL = """
SELECT outcome, count(*) AS count, round_even(count(*) * 100.0 / (SELECT count(*) FROM patients) * 100, 0) / 100 AS percent
FROM patients WHERE outcome IS NOT NULL GROUP BY outcome
"""
PATIENTS_STRATIFIED_SPLIT_SQL = stratified_split_sql("patients", "patient_id", "outcome", TEST_FRACTION, SEED)
_TRAIN = f"(SELECT patient_id, outcome FROM ({PATIENTS_STRATIFIED_SPLIT_SQL}) WHERE split = 'train')"
PATIENTS_CV_FOLDS_SQL = stratified_folds_sql(_TRAIN, "patient_id", "outcome", FOLDS, SEED)
PATIENTS_FILL_VALUES_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", avg({c}::DOUBLE) AS mean_fill, median({c}::DOUBLE) AS median_fill "
    f"FROM {_CLEAN} c WHERE c.patient_id IN (SELECT patient_id FROM {_TRAIN})"
    for c in PATIENT_FEATURES
)
PATIENTS_BALANCED_WEIGHTS_SQL = """
SELECT outcome, count(*) AS count,
       (SELECT count(*) FROM patients) / ((SELECT count(DISTINCT outcome) FROM patients) * count(*)) AS weight
FROM patients GROUP BY outcome
"""
PATIENTS_DESCRIBE_SQL = " UNION ALL ".join(
    f"""SELECT '{c}' AS "column", count({c}) AS count, avg({c}::DOUBLE) AS mean, stddev_samp({c}::DOUBLE) AS std,
       min({c})::DOUBLE AS min, quantile_cont({c}::DOUBLE, 0.25) AS q25, quantile_cont({c}::DOUBLE, 0.5) AS q50,
       quantile_cont({c}::DOUBLE, 0.75) AS q75, max({c})::DOUBLE AS max FROM patients"""
    for c in PATIENT_COLUMNS
    if c != "patient_id"
)
_TYPES = {"patient_id": "BIGINT", "bmi": "DOUBLE", "pedigree": "DOUBLE"}
PATIENTS_TABLE_INFO_SQL = " UNION ALL ".join(
    f"SELECT '{c}' AS \"column\", {i + 1} AS position, '{_TYPES.get(c, 'INT')}' AS spark_type, "
    f"count({c}) AS non_null, count(*) AS rows FROM patients"
    for i, c in enumerate(PATIENT_COLUMNS)
)
PATIENTS_CSV_INGEST_SQL = "SELECT * FROM patients"
