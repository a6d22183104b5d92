"""Operators on long tables of sampled series (series key, gap-free sample index i).

No operator here deals samples out by series alone: a series is cut into blocks or segments of
bounded length, so even one that holds most of the table is spread over all tasks.

``smooth_exponential`` computes the 'same'-length convolution of each series with
the kernel r[j] = exp(-j*dt/tau), j = 0..m-1 (m defaults to the series length):

    out[i] = dt * sum_j r[j] * x[i + o - j],  o = (m - 1) div 2,  x = 0 outside 0..n-1.

With a = exp(-dt/tau) the kernel is a^j, so the inner sum is a first-order
recursive filter Y[t] = a*Y[t-1] + x[t], truncated to m terms:
s[t] = Y[t] - a^m * Y[t-m].  Y is a parallel prefix scan: inside each block of B
samples a windowed sum (bounded window, in the JVM), then the end of the previous block is
carried into each block.  Where a block is too short for older samples to have faded, those ends
are scanned the same way, as a series of blocks.

``cross_spectral_density`` is Welch's average of conj(X)Y over whole Hann-windowed
segments, with the FFT done in NumPy on Arrow batches of segments.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tabulon.session import ship_package


#: Decay, in powers of e, after which a sample is lost in the rounding of newer ones.
FADED = 40.0
#: Samples that get their series' length in one task.
SPREAD = 1 << 14


def _block_size(decay: float, cap: int = 4096) -> int:
    """Largest block for which a^-(B-1) stays well inside double range."""
    if decay <= 0:
        return cap
    return max(1, min(cap, int(600.0 / decay)))


def _exp_scan(df: DataFrame, key: str, order: str, values: Sequence[str], decay: float, last: int) -> DataFrame:
    """(key, order, __y_<v>...) with Y[t] = sum over u <= t of a^(t-u) * v[u], a = exp(-decay).

    ``last`` is the highest index of any series.  All value columns share one sort and one carry.
    """
    block = _block_size(decay)
    local_w = Window.partitionBy(key, "__b").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    pos = (F.col(order) - F.col("__b") * block).cast("double")
    local = df.select(key, order, *values).withColumn("__b", F.floor(F.col(order) / block).cast("bigint"))
    local = local.select(
        key, order, "__b",
        *[(F.sum(F.col(v) * F.exp(F.lit(decay) * pos)).over(local_w) * F.exp(-F.lit(decay) * pos)).alias(f"__l_{v}") for v in values],
    )
    scanned = [F.col(f"__l_{v}").alias(f"__y_{v}") for v in values]
    if last < block:
        return local.select(key, order, *scanned)
    ends = local.groupBy(key, "__b").agg(*[F.max_by(f"__l_{v}", order).alias(v) for v in values])
    if decay * block >= FADED:
        ends = ends.select(key, "__b", *[F.col(v).alias(f"__y_{v}") for v in values])
    else:
        ends = _exp_scan(ends.withColumnRenamed("__b", "__at"), key, "__at", values, decay * block, last // block)
        ends = ends.withColumnRenamed("__at", "__b")
    carry = ends.select(key, (F.col("__b") + 1).alias("__b"), *[F.col(f"__y_{v}").alias(f"__c_{v}") for v in values])
    grow = F.exp(-F.lit(decay) * (pos + 1))
    return local.join(carry, [key, "__b"], "left").select(
        key, order, *[(F.col(f"__l_{v}") + F.coalesce(F.col(f"__c_{v}"), F.lit(0.0)) * grow).alias(f"__y_{v}") for v in values]
    )


def smooth_exponential(
    df: DataFrame,
    key: str,
    order: str,
    values: Sequence[str],
    dt: float = 0.01,
    tau: float | None = 0.05,
    length: int | None = None,
    suffix: str = "_smooth",
) -> DataFrame:
    """'Same'-length convolution of every value column with exp(-j*dt/tau) times dt.

    ``tau=None`` gives the flat kernel of ones.  ``length`` is the kernel length m;
    by default each series uses its own length.  Returns (key, order, <value><suffix>...).
    All columns share one scan and the same three equi-joins on shifted indexes.
    """
    decay = 0.0 if tau is None else dt / tau
    names = list(values)
    end = df.agg(F.max(order)).first()[0] or 0
    y = _exp_scan(df, key, order, names, decay, end).checkpoint(eager=True)
    last = y.groupBy(key).agg(
        F.count(F.lit(1)).alias("__n"),
        F.max(order).alias("__tmax"),
        *[F.max_by(f"__y_{v}", order).alias(f"__last_{v}") for v in names],
    )
    last = last.withColumn("__part", F.explode(F.sequence(F.lit(0).cast("bigint"), F.floor(F.col("__tmax") / SPREAD))))
    m = F.col("__n") if length is None else F.lit(length).cast("bigint")
    out = (
        y.select(key, order, F.floor(F.col(order) / SPREAD).alias("__part"))
        .join(last, [key, "__part"], "inner")
        .withColumn("__m", m)
        .withColumn("__t", F.col(order) + F.floor((F.col("__m") - 1) / 2).cast("bigint"))
        .withColumn("__tb", F.col("__t") - F.col("__m"))
    )
    at_t = y.select(key, F.col(order).alias("__t"), *[F.col(f"__y_{v}").alias(f"__yt_{v}") for v in names])
    at_back = y.select(key, F.col(order).alias("__tb"), *[F.col(f"__y_{v}").alias(f"__yb_{v}") for v in names])
    r = out.join(at_t, [key, "__t"], "left").join(at_back, [key, "__tb"], "left")
    cols = []
    for v in names:
        ahead = F.when(
            F.col("__t") > F.col("__tmax"),
            F.col(f"__last_{v}") * F.exp(-F.lit(decay) * (F.col("__t") - F.col("__tmax")).cast("double")),
        ).otherwise(F.col(f"__yt_{v}"))
        back = F.coalesce(F.col(f"__yb_{v}"), F.lit(0.0)) * F.exp(-F.lit(decay) * F.col("__m").cast("double"))
        cols.append((F.lit(dt) * (ahead - back)).alias(f"{v}{suffix}"))
    return r.select(key, order, *cols)


def hann(n: int) -> np.ndarray:
    """Symmetric Hann window: 0.5 - 0.5 cos(2 pi k / (n - 1))."""
    k = np.arange(n)
    return 0.5 - 0.5 * np.cos(2 * np.pi * k / (n - 1))


def cross_spectral_density(
    df: DataFrame, key: str, order: str, x: str, y: str, nfft: int = 256, fs: float = 100.0
) -> DataFrame:
    """Welch cross-spectral density per series: (key, freq, re, im, db).

    Whole consecutive segments of ``nfft`` samples (a shorter tail is dropped), Hann
    window, no detrending; P[k] = mean over segments of conj(X[k]) Y[k] / (fs * sum w^2),
    doubled except at k = 0 and nfft/2.  Series shorter than ``nfft`` give no rows.
    """
    rows = df.withColumn("__seg", F.floor(F.col(order) / nfft).cast("bigint"))
    segments = rows.groupBy(key, "__seg").agg(
        F.array_sort(F.collect_list(F.struct(F.col(order).alias("i"), F.col(x).alias("x"), F.col(y).alias("y")))).alias("__s")
    ).where(F.size("__s") == nfft).select(key, "__seg", F.col("__s.x").alias("__x"), F.col("__s.y").alias("__y"))
    w = hann(nfft)
    scale = fs * float(np.sum(w * w))
    half = nfft // 2 + 1

    def spectra(batches):
        for pdf in batches:
            if pdf.empty:
                continue
            xs = np.stack(pdf["__x"].to_numpy()) * w
            ys = np.stack(pdf["__y"].to_numpy()) * w
            p = np.conj(np.fft.rfft(xs, axis=1)) * np.fft.rfft(ys, axis=1) / scale
            b = len(pdf)
            yield pd.DataFrame(
                {
                    key: np.repeat(pdf[key].to_numpy(), half),
                    "k": np.tile(np.arange(half), b),
                    "re": p.real.ravel(),
                    "im": p.imag.ravel(),
                }
            )

    ship_package(df.sparkSession)
    per_seg = segments.mapInPandas(spectra, f"`{key}` long, k int, re double, im double")
    factor = F.when((F.col("k") == 0) | (F.col("k") == nfft // 2), F.lit(1.0)).otherwise(F.lit(2.0))
    avg = per_seg.groupBy(key, "k").agg(F.avg("re").alias("re"), F.avg("im").alias("im"))
    re = F.col("re") * factor
    im = F.col("im") * factor
    return avg.select(
        key,
        (F.col("k") * F.lit(fs / nfft)).alias("freq"),
        re.alias("re"),
        im.alias("im"),
        (F.lit(10.0) * F.log10(F.sqrt(re * re + im * im))).alias("db"),
    )
