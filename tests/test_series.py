import re

import numpy as np
import pytest

from tabulon.operators import series as module
from tabulon.operators.series import cross_spectral_density, hann, smooth_exponential


def _frame(spark, series):
    rows = [(sid, i, float(x), float(y)) for sid, (xs, ys) in series.items() for i, (x, y) in enumerate(zip(xs, ys))]
    return spark.createDataFrame(rows, "series_id long, i long, x double, y double")


def test_flat_kernel_example(spark):
    df = spark.createDataFrame([(1, i, float(v)) for i, v in enumerate([1, 2, 3, 4, 5])], "s long, i long, x double")
    out = smooth_exponential(df, "s", "i", ["x"], dt=1.0, tau=None, length=4).orderBy("i").toPandas()
    assert out["x_smooth"].tolist() == [3.0, 6.0, 10.0, 14.0, 12.0]


def test_exponential_kernel_matches_numpy_across_blocks(spark):
    # Made-up series: one longer than a scan block, one short, one of length 1.
    rng = np.random.default_rng(3)
    series = {1: (rng.normal(size=7000), rng.normal(size=7000)), 2: (rng.normal(size=40), rng.normal(size=40)),
              3: (np.array([2.0]), np.array([-1.0]))}
    got = smooth_exponential(_frame(spark, series), "series_id", "i", ["x", "y"], dt=0.01, tau=0.05).toPandas()
    for sid, (xs, ys) in series.items():
        g = got[got.series_id == sid].sort_values("i")
        r = np.exp(-np.arange(len(xs)) * 0.01 / 0.05)
        for col, v in (("x_smooth", xs), ("y_smooth", ys)):
            ref = np.convolve(v, r, mode="same") * 0.01
            assert np.allclose(g[col].to_numpy(), ref, rtol=1e-9, atol=1e-12)


def test_short_kernel_length(spark):
    xs = np.arange(1.0, 21.0)
    series = {1: (xs, xs)}
    got = smooth_exponential(_frame(spark, series), "series_id", "i", ["x"], dt=0.5, tau=1.0, length=5).toPandas()
    ref = np.convolve(xs, np.exp(-np.arange(5) * 0.5), mode="same") * 0.5
    assert np.allclose(got.sort_values("i")["x_smooth"].to_numpy(), ref)


@pytest.mark.parametrize("tau, length", [(None, None), (None, 700), (3.0, None), (0.02, 1)])
def test_slow_kernels_scan_the_ends_of_blocks_too(spark, monkeypatch, tau, length):
    monkeypatch.setattr(module, "_block_size", lambda decay: 12)
    monkeypatch.setattr(module, "SPREAD", 100)
    xs = np.random.default_rng(8).normal(size=2000)
    got = smooth_exponential(_frame(spark, {5: (xs, xs), 6: (xs[:30], xs[:30])}), "series_id", "i", ["x"], tau=tau, length=length).toPandas()
    for key, v in ((5, xs), (6, xs[:30])):
        m = length or len(v)
        r = np.exp(-np.arange(m) * 0.01 / tau) if tau else np.ones(m)
        full, start = np.convolve(v, r) * 0.01, (m - 1) // 2
        ref = np.append(full, np.zeros(m))[start : start + len(v)]
        assert np.allclose(got[got.series_id == key].sort_values("i")["x_smooth"].to_numpy(), ref, atol=1e-9)


def test_no_samples_are_dealt_out_by_series_alone(spark):
    frame = _frame(spark, {1: (np.ones(9000), np.ones(9000))})
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        scan = module._exp_scan(frame, "series_id", "i", ["x"], 0.0, 8999)
        jobs = [scan, smooth_exponential(frame, "series_id", "i", ["x"]), cross_spectral_density(frame, "series_id", "i", "x", "y")]
        plans = [job._jdf.queryExecution().executedPlan().toString().splitlines() for job in jobs]
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    for plan in plans:
        assert any("hashpartitioning(series_id#" in line for line in plan)
        for line, below in zip(plan, plan[1:]):
            if re.search(r"hashpartitioning\(series_id#\d+L?, \d+\)", line):
                assert "Aggregate" in below, line  # one row for each series and task


def _welch(x, y, nfft=256, fs=100.0):
    w = hann(nfft)
    segs = len(x) // nfft
    acc = np.zeros(nfft // 2 + 1, dtype=complex)
    for s in range(segs):
        X = np.fft.rfft(w * x[s * nfft:(s + 1) * nfft])
        Y = np.fft.rfft(w * y[s * nfft:(s + 1) * nfft])
        acc += np.conj(X) * Y / (fs * np.sum(w * w))
    p = acc / segs
    p[1:-1] *= 2
    return p


def test_cross_spectrum_matches_numpy_and_drops_short_series(spark):
    t = np.arange(1000) * 0.01
    rng = np.random.default_rng(5)
    x = np.sin(2 * np.pi * 10 * t) + 0.1 * rng.normal(size=1000)
    y = np.sin(2 * np.pi * 10 * t) + 0.1 * rng.normal(size=1000)
    series = {1: (x, y), 2: (x[:200], y[:200])}
    got = cross_spectral_density(_frame(spark, series), "series_id", "i", "x", "y").toPandas()
    assert set(got.series_id) == {1}
    got = got.sort_values("freq")
    ref = _welch(x, y)
    assert np.allclose(got["re"].to_numpy(), ref.real)
    assert np.allclose(got["im"].to_numpy(), ref.imag)
    assert got.loc[got["re"].abs().idxmax(), "freq"] == pytest.approx(10.15625)
