"""Nearest-neighbour jobs on flower specimens: exact and approximate 5-NN joins
over standardized measures, and a 5-NN species classifier with held-out metrics."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.operators import metrics
from tabulon.operators.features import Standardizer
from tabulon.operators.neighbors import knn_join
from tabulon.operators.split import stratified_split
from tabulon.plans.specimens import MEASURES
from tabulon.sources.tables import read_table

K = 5
SEED = 42
TEST_FRACTION = 0.25


def complete_specimens(specimens: DataFrame) -> DataFrame:
    cond = None
    for m in MEASURES:
        c = F.col(m).isNotNull() & ~F.isnan(F.col(m))
        cond = c if cond is None else cond & c
    return specimens.where(cond)


def _vectors(df: DataFrame, id_col: str, name: str) -> DataFrame:
    return df.select(F.col(id_col).alias(name), F.array(*[F.col(m).cast("double") for m in MEASURES]).alias("vec"))


def knn_of(specimens: DataFrame, k: int = K, approximate: bool = False) -> DataFrame:
    """k nearest other complete specimens of every complete specimen (standardized measures)."""
    complete = complete_specimens(specimens)
    z = Standardizer(inputCols=MEASURES).fit(complete).transform(complete)
    vec = _vectors(z, "specimen_id", "qid")
    pairs = knn_join(vec, vec.withColumnRenamed("qid", "rid"), k=k, exclude_self=True, approximate=approximate)
    return pairs.select(
        F.col("qid").alias("specimen_id"), "rank", F.col("rid").alias("neighbor_id"), "distance"
    )


def specimens_knn_join(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    return knn_of(read_table(spark, root, "specimens"), k)


def specimens_knn_approx(spark: SparkSession, root: str, k: int = K) -> DataFrame:
    return knn_of(read_table(spark, root, "specimens"), k, approximate=True)


def knn_classify_of(specimens: DataFrame, k: int = K, test_fraction: float = TEST_FRACTION, seed: int = SEED) -> DataFrame:
    """Stratified 25% hold-out, scaling fitted on training rows, majority vote of k
    nearest training specimens (ties to the alphabetically first species)."""
    labelled = complete_specimens(specimens).withColumn("species", F.lower(F.trim(F.col("species")))).where(
        F.col("species").isNotNull()
    )
    split = stratified_split(labelled, "specimen_id", "species", test_fraction, seed).checkpoint(eager=True)
    train = split.where(F.col("split") == "train")
    test = split.where(F.col("split") == "test")
    scaler = Standardizer(inputCols=MEASURES).fit(train)
    tr, te = scaler.transform(train), scaler.transform(test)
    pairs = knn_join(_vectors(te, "specimen_id", "qid"), _vectors(tr, "specimen_id", "rid"), k=k, exclude_self=False)
    votes = pairs.join(tr.select(F.col("specimen_id").alias("rid"), "species"), "rid").groupBy("qid", "species").agg(
        F.count(F.lit(1)).alias("votes")
    )
    w = Window.partitionBy("qid").orderBy(F.desc("votes"), F.asc("species"))
    predicted = votes.withColumn("__r", F.row_number().over(w)).where(F.col("__r") == 1).select(
        F.col("qid").alias("specimen_id"), F.col("species").alias("prediction")
    )
    scored = te.select("specimen_id", F.col("species").alias("label")).join(predicted, "specimen_id", "left")
    return metrics.classification_report(scored, "label", "prediction")


def specimens_knn_classify(spark: SparkSession, root: str) -> DataFrame:
    return knn_classify_of(read_table(spark, root, "specimens"))


_STD = "WITH c AS (SELECT * FROM specimens WHERE " + " AND ".join(
    f"{m} IS NOT NULL AND NOT isnan({m})" for m in MEASURES
) + "), s AS (SELECT " + ", ".join(
    f"avg({m}) AS m_{m}, CASE WHEN coalesce(stddev_pop({m}), 0) = 0 THEN 1.0 ELSE stddev_pop({m}) END AS s_{m}" for m in MEASURES
) + " FROM c), z AS (SELECT specimen_id, " + ", ".join(f"({m} - m_{m}) / s_{m} AS {m}" for m in MEASURES) + " FROM c, s)"

SPECIMENS_KNN_JOIN_SQL = _STD + """
SELECT specimen_id, rank, neighbor_id, distance FROM (
  SELECT a.specimen_id, b.specimen_id AS neighbor_id,
         sqrt(""" + " + ".join(f"(a.{m} - b.{m}) ^ 2" for m in MEASURES) + """) AS distance,
         (row_number() OVER (PARTITION BY a.specimen_id ORDER BY round(sqrt(""" + " + ".join(
    f"(a.{m} - b.{m}) ^ 2" for m in MEASURES
) + """), 10), b.specimen_id))::INTEGER AS rank
  FROM z a JOIN z b ON a.specimen_id <> b.specimen_id)
WHERE rank <= 5
"""
