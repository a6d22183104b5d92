"""Two-channel series sampled at 100 Hz: exponential smoothing and cross-spectra.

The stored table may repeat a sample (same series and index, same values) and is
not in sample order; every job keeps one row per (series_id, i) and orders by i.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tabulon.operators.series import cross_spectral_density, smooth_exponential
from tabulon.session import fresh_path
from tabulon.sources.tables import read_table

DT = 0.01  # sampling step in seconds (100 Hz)
TAU = 0.05  # decay time of the smoothing kernel, seconds
NFFT = 256
FS = 100.0


def samples_of(signals: DataFrame) -> DataFrame:
    return signals.dropDuplicates(["series_id", "i"])


def smooth_of(signals: DataFrame, length: int | None = None) -> DataFrame:
    s = samples_of(signals)
    return smooth_exponential(s, "series_id", "i", ["x", "y"], dt=DT, tau=TAU, length=length)


def spectrum_of(samples: DataFrame, x: str = "x", y: str = "y") -> DataFrame:
    return cross_spectral_density(samples, "series_id", "i", x, y, nfft=NFFT, fs=FS)


def smooth_and_spectrum(spark: SparkSession, input_root: str, output_path: str) -> DataFrame:
    """Smooth both channels, write them, then write and return their cross-spectrum."""
    smooth_of(read_table(spark, input_root, "signals")).write.mode("overwrite").parquet(f"{output_path}/smoothed")
    smoothed = spark.read.parquet(f"{output_path}/smoothed")
    spectrum_of(smoothed, "x_smooth", "y_smooth").write.mode("overwrite").parquet(f"{output_path}/spectrum")
    return spark.read.parquet(f"{output_path}/spectrum")


def signal_smooth(spark: SparkSession, root: str) -> DataFrame:
    return smooth_of(read_table(spark, root, "signals"))


def signal_cross_spectrum(spark: SparkSession, root: str) -> DataFrame:
    return spectrum_of(samples_of(read_table(spark, root, "signals")))


def signal_smooth_spectrum(spark: SparkSession, root: str) -> DataFrame:
    return smooth_and_spectrum(spark, root, fresh_path(spark, "signals"))


# SQL definition of the cross-spectrum: the DFT as explicit cosine and sine sums.
SIGNAL_CROSS_SPECTRUM_SQL = """
WITH s AS (SELECT DISTINCT series_id, i, x, y FROM signals),
n AS (SELECT series_id, count(*) AS n FROM s GROUP BY series_id),
w AS (SELECT s.series_id, s.i // 256 AS seg, s.i % 256 AS j, (0.5 - 0.5 * cos(2 * pi() * (s.i % 256) / 255.0)) AS w, s.x, s.y
      FROM s JOIN n ON s.series_id = n.series_id WHERE s.i // 256 < n.n // 256),
sw AS (SELECT sum((0.5 - 0.5 * cos(2 * pi() * j / 255.0)) ^ 2) AS sw FROM range(0, 256) t(j)),
f AS (SELECT series_id, seg, k,
        sum(w * x * cos(2 * pi() * k * j / 256.0)) AS xr, -sum(w * x * sin(2 * pi() * k * j / 256.0)) AS xi,
        sum(w * y * cos(2 * pi() * k * j / 256.0)) AS yr, -sum(w * y * sin(2 * pi() * k * j / 256.0)) AS yi
      FROM w, range(0, 129) t(k) GROUP BY series_id, seg, k),
p AS (SELECT series_id, k, avg(xr * yr + xi * yi) / (100.0 * (SELECT sw FROM sw)) AS re0,
        avg(xr * yi - xi * yr) / (100.0 * (SELECT sw FROM sw)) AS im0 FROM f GROUP BY series_id, k),
q AS (SELECT series_id, k, re0 * CASE WHEN k IN (0, 128) THEN 1 ELSE 2 END AS re,
        im0 * CASE WHEN k IN (0, 128) THEN 1 ELSE 2 END AS im FROM p)
SELECT series_id, k * 100.0 / 256 AS freq, re, im, 10 * log10(sqrt(re * re + im * im)) AS db FROM q
"""
