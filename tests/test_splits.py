import math

from pyspark.sql import functions as F

from tabulon.operators.order import ordinal
from tabulon.operators.split import random_split, stratified_folds, stratified_split


def _labelled(spark, n=1003):
    # Made-up labels: a rare class, a medium one and a majority class.
    rows = [(i * 7 + 3, 0 if i % 10 == 0 else (1 if i % 3 == 0 else 2)) for i in range(n)]
    return spark.createDataFrame(rows, "id long, label int")


def test_stratified_split_exact_quotas_and_partition_independence(spark):
    df = _labelled(spark)
    a = {r["id"]: r["split"] for r in stratified_split(df, "id", "label", 0.3, 7).collect()}
    b = {r["id"]: r["split"] for r in stratified_split(df.repartition(5).orderBy(F.rand(1)), "id", "label", 0.3, 7).collect()}
    assert a == b
    assert sum(v == "test" for v in a.values()) == math.ceil(0.3 * 1003)
    counts = {r["label"]: r["count"] for r in df.groupBy("label").count().collect()}
    per = {}
    for r in df.collect():
        per.setdefault(r["label"], []).append(a[r["id"]] == "test")
    for lab, flags in per.items():
        assert abs(sum(flags) - 0.3 * counts[lab]) < 1.0


def test_random_split_exact_size(spark):
    df = spark.range(997).withColumnRenamed("id", "rid")
    got = random_split(df, "rid", 0.2, 3)
    assert got.where(F.col("split") == "test").count() == math.ceil(0.2 * 997)


def test_folds_balanced_within_class(spark):
    df = _labelled(spark)
    folds = stratified_folds(df, "id", "label", 5, 9)
    sizes = folds.groupBy("label", "fold").count().collect()
    by_label = {}
    for r in sizes:
        by_label.setdefault(r["label"], []).append(r["count"])
    for vals in by_label.values():
        assert len(vals) == 5 and max(vals) - min(vals) <= 1


def test_ordinal_positions_within_groups(spark):
    # One group holds most rows, as a hot key would.
    rows = [(0 if i % 5 else 1, i) for i in range(5000)]
    df = spark.createDataFrame(rows, "g int, v long")
    got = ordinal(df, ["g"], ["v"]).collect()
    for g in (0, 1):
        vals = sorted((r["v"], r["ordinal"]) for r in got if r["g"] == g)
        assert [o for _, o in vals] == list(range(1, len(vals) + 1))
