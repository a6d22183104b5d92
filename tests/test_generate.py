import math

from pyspark.sql import functions as F

from tabulon.plans.generate import COLORS, generate_people


def _vocab(spark):
    # Made-up vocabulary for the test.
    rows = [(i, "first_name", f"Imię{i}") for i in range(5)]
    rows += [(10 + i, "last_name", f"Nazwisko{i}") for i in range(4)]
    rows += [(20 + i, "city", f"Miasto{i}") for i in range(3)]
    return spark.createDataFrame(rows, "vocab_id long, kind string, value string")


def test_generated_shares_within_bounds(spark):
    n = 20000
    df = generate_people(spark, _vocab(spark), n, 42).cache()
    assert df.count() == n and df.select(F.min("person_id"), F.max("person_id")).first() == (0, n - 1)

    def within(p, count):
        return abs(count / n - p) <= 4.5 * math.sqrt(p * (1 - p) / n)

    bands = df.select(
        F.count_if(F.col("age").between(18, 30)).alias("a"), F.count_if(F.col("age").between(31, 60)).alias("b"),
        F.count_if(F.col("age").between(61, 99)).alias("c"), F.avg("amount").alias("m"), F.min("amount").alias("lo"),
    ).first()
    assert within(0.17, bands["a"]) and within(0.43, bands["b"]) and within(0.40, bands["c"])
    assert abs(bands["m"] - 560) <= 4.5 * 101 / math.sqrt(n) and bands["lo"] >= 0
    codes = {c: h for c, h, _ in COLORS}
    for r in df.groupBy("color", "color_rgb").count().collect():
        assert codes[r["color"]] == r["color_rgb"]
        share = [w for c, _, w in COLORS if c == r["color"]][0] / 100
        assert within(share, r["count"])
    assert df.where(F.col("city").isNull() | F.col("first_name").isNull()).count() == 0


def test_generation_independent_of_partitioning(spark):
    a = generate_people(spark, _vocab(spark), 3000, 7).collect()
    spark.conf.set("spark.sql.shuffle.partitions", "3")
    try:
        b = generate_people(spark, _vocab(spark).repartition(2), 3000, 7).collect()
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert sorted(a) == sorted(b)
