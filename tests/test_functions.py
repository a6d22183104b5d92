import pytest
from pyspark.sql import functions as F

from tabulon.functions.columns import age_band, argmax, logsumexp, round_half_even, seeded_uniform, softmax


def test_round_half_even_matches_numpy(spark):
    df = spark.createDataFrame([(0.125,), (2.675,), (1.005,), (0.285,)], "x double")
    got = [r[0] for r in df.select(round_half_even("x", 2)).collect()]
    assert got == [0.12, 2.68, 1.0, 0.28]


def test_softmax_and_argmax_large_logits(spark):
    df = spark.createDataFrame([([1000.0, 1001.0, 1001.0, 0.0],)], "z array<double>")
    row = df.select(softmax("z").alias("p"), argmax("z").alias("a"), logsumexp("z").alias("l")).first()
    assert row["p"] == pytest.approx([0.155362, 0.422319, 0.422319, 0.0], abs=1e-6)
    assert row["a"] == 1
    assert row["l"] == pytest.approx(1001.0 + 0.861995, abs=1e-5)


def test_age_band_catch_all(spark):
    df = spark.createDataFrame([(17,), (18,), (30,), (31,), (60,), (61,), (None,), (105,)], "age int")
    got = [r[0] for r in df.select(age_band("age")).collect()]
    assert got == ["61+", "18-30", "18-30", "31-60", "31-60", "61+", "61+", "61+"]


def test_seeded_uniform_is_stable_and_open_interval(spark):
    df = spark.range(2000).select("id", seeded_uniform("id", 42, "t").alias("u"))
    a = {r["id"]: r["u"] for r in df.collect()}
    b = {r["id"]: r["u"] for r in df.repartition(7).collect()}
    assert a == b
    assert all(0.0 < v < 1.0 for v in a.values())
    assert 0.45 < sum(a.values()) / len(a) < 0.55
