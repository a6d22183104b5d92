import math

import numpy as np
import pytest

from tabulon.operators import stats

X = [1.0, 2.0, 3.0, 4.0, 10.0, 20.0]


def test_describe_shape_known_answers(spark):
    df = spark.createDataFrame([(v,) for v in X], "x double")
    r = stats.describe(df, ["x"], shape=True).first()
    assert r["mean"] == pytest.approx(6.666667, abs=1e-6)
    assert r["std"] == pytest.approx(7.257180, abs=1e-6)
    assert r["variance"] == pytest.approx(52.666667, abs=1e-6)
    assert r["skewness"] == pytest.approx(1.613417, abs=1e-6)
    assert r["kurtosis"] == pytest.approx(2.195369, abs=1e-6)
    assert (r["q25"], r["q50"], r["q75"]) == pytest.approx((2.25, 3.5, 8.5))


def test_constant_column_shape_is_zero_and_small_counts_null(spark):
    const = spark.createDataFrame([(5.0,)] * 5, "x double")
    r = stats.describe(const, ["x"], shape=True).first()
    assert r["skewness"] == 0.0 and r["kurtosis"] == 0.0
    two = spark.createDataFrame([(1.0,), (2.0,)], "x double")
    r = stats.describe(two, ["x"], shape=True).first()
    assert r["skewness"] is None and r["kurtosis"] is None


def test_histogram_edges_counts_and_constant(spark):
    df = spark.createDataFrame([(v,) for v in X], "x double")
    rows = sorted(stats.histogram(df, "x", 4, places=None).collect())
    assert [r["bin_from"] for r in rows] == pytest.approx([1, 5.75, 10.5, 15.25])
    assert rows[-1]["bin_to"] == 20
    assert [r["count"] for r in rows] == [4, 1, 0, 1]
    const = spark.createDataFrame([(1.0,), (1.0,)], "x double")
    rows = sorted(stats.histogram(const, "x", 4, places=None).collect())
    assert [r["bin_from"] for r in rows] + [rows[-1]["bin_to"]] == pytest.approx([0.5, 0.75, 1, 1.25, 1.5])
    assert [r["count"] for r in rows] == [0, 0, 2, 0]
    empty = spark.createDataFrame([(None,), (float("nan"),)], "x double")
    assert stats.histogram(empty, "x", 4).count() == 0


def test_duplicates_treat_null_and_nan_as_equal(spark):
    df = spark.createDataFrame(
        [(1, None, float("nan")), (1, None, float("nan")), (1, "a", 1.0), (1, "A", 1.0)], "k int, s string, v double"
    )
    assert stats.duplicate_count(df).first()[0] == 1


def test_value_counts_keep_missing_in_denominator(spark):
    df = spark.createDataFrame([("a",), ("a",), ("b",), (None,)], "c string")
    got = {r["c"]: (r["count"], r["percent"]) for r in stats.value_counts(df, "c").collect()}
    assert got == {"a": (2, 50.0), "b": (1, 25.0)}


def test_correlation_with_constant_is_null(spark):
    df = spark.createDataFrame([(1.0, 2.0), (2.0, 2.0), (3.0, 2.0)], "a double, b double")
    got = {(r[0], r[1]): r[2] for r in stats.correlation_matrix(df, ["a", "b"]).collect()}
    assert got[("a", "a")] == 1.0 and got[("a", "b")] is None and got[("b", "b")] is None


def test_crosstab_fills_zero_cells_and_margins(spark):
    df = spark.createDataFrame([("x", "r"), ("x", "g"), ("y", "r"), ("y", None)], "band string, color string")
    got = {(r[0], r[1]): r[2] for r in stats.crosstab_margins(df, "band", "color").collect()}
    assert got[("y", "g")] == 0
    assert got[("All", "All")] == 3
    assert got[("x", "All")] == 2 and got[("All", "r")] == 2


def test_missing_report_counts_nan(spark):
    df = spark.createDataFrame([(1.0, "a"), (float("nan"), None), (None, "b")], "v double, s string")
    got = {r["column"]: (r["missing"], r["percent"]) for r in stats.missing_report(df).collect()}
    assert got == {"v": (2, 66.67), "s": (1, 33.33)}


def test_percentiles_empty_gives_null_rows(spark):
    df = spark.createDataFrame([(None,)], "amount double")
    rows = stats.percentiles(df, "amount").collect()
    assert len(rows) == 9 and all(r["value"] is None for r in rows)
    assert not math.isnan(rows[0]["p"])


def test_exact_percentiles_of_any_column(spark, monkeypatch):
    rng = np.random.default_rng(4)
    monkeypatch.setattr(stats, "PARTS", 64)  # so that ranges are cut several times
    columns = {
        "continuous": rng.normal(size=5000),
        "wide": rng.choice([-1.0, 1.0], 3000) * 10.0 ** rng.uniform(-300, 300, 3000),
        "close": 1.0 + np.arange(2000) * 2.0**-52,
        "money": np.round(rng.lognormal(5, 1, 4000), 2),
        "one hot value": np.concatenate([np.full(3000, 7.25), rng.uniform(7.2, 7.3, 1000)]),
        "edges": np.array([-np.inf, -1.7e308, -5e-324, -0.0, 0.0, 5e-324, 1.7e308]),
        "single": np.array([3.5]),
    }
    ps = [0.0, 0.01, 0.25, 0.5, 0.7, 0.99, 1.0]
    for name, values in columns.items():
        df = spark.createDataFrame([(float(v),) for v in values] + [(None,), (float("nan"),)], "v double")
        exact = np.sort(values)
        for p, got in zip(ps, stats.exact_percentiles(df, "v", ps)):
            at = (len(values) - 1) * p
            low, high = exact[math.floor(at)], exact[math.ceil(at)]
            want = low if low == high else low * (math.ceil(at) - at) + high * (at - math.floor(at))
            assert got == pytest.approx(want, rel=1e-14, abs=0), (name, p)
