"""Scalar column functions.

All of these are built from Spark SQL built-ins (including the higher-order array
functions), so they are evaluated by the JVM next to the scan and never ship rows
to Python.
"""

from __future__ import annotations

import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Age bands of the profile report: two closed ranges, everything else is the catch-all.
AGE_BANDS = [("18-30", 18, 30), ("31-60", 31, 60)]
AGE_CATCH_ALL = "61+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int = 2) -> Column:
    """Scale by 10^places, round half to even, scale back (NumPy's ``round``).

    Spark's ``round`` rounds half up, so 0.125 would become 0.13 instead of 0.12.
    """
    scale = float(10 ** places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def missing_to_null(c: Column | str) -> Column:
    """Treat NaN as missing: NaN becomes NULL, everything else is kept."""
    c = _col(c)
    return F.when(F.isnan(c), F.lit(None)).otherwise(c)


def age_band(c: Column | str, bands=AGE_BANDS, catch_all: str = AGE_CATCH_ALL) -> Column:
    """Label closed integer ranges; anything outside them, NULL included, gets ``catch_all``."""
    c = _col(c)
    expr = None
    for label, lo, hi in bands:
        cond = (c >= lo) & (c <= hi)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr.otherwise(F.lit(catch_all))


def seeded_uniform(id_col: Column | str, seed: int, tag: str) -> Column:
    """A repeatable uniform draw in (0, 1) per row, from the row's id.

    The first 13 hex digits of ``md5("seed:tag:id")`` give a 52-bit integer k; the
    draw is (k + 0.5) / 2^52.  It depends only on the id, never on partitioning or
    file order, so splits and generated tables are stable across runs and clusters.
    """
    key = F.concat_ws(":", F.lit(str(seed)), F.lit(tag), _col(id_col).cast("string"))
    k = F.conv(F.substring(F.md5(key), 1, 13), 16, 10).cast("bigint")
    return (k.cast("double") + F.lit(0.5)) / F.lit(float(2 ** 52))


def seasonal_term(c: Column | str, amplitude: float, phase: float, period: float) -> Column:
    """``amplitude * sin(2*pi*(x - phase)/period)``."""
    return F.lit(amplitude) * F.sin(F.lit(2 * math.pi) * (_col(c) - F.lit(phase)) / F.lit(period))


def array_sum(c: Column | str) -> Column:
    """Sum of an integer array; NULL elements count as 0."""
    return F.aggregate(_col(c), F.lit(0), lambda acc, x: acc + F.coalesce(x, F.lit(0)))


def softmax(c: Column | str) -> Column:
    """Probabilities from logits, shifted by the row maximum so large logits do not overflow."""
    z = _col(c)
    top = F.array_max(z)
    e = F.transform(z, lambda x: F.exp(x - top))
    total = F.aggregate(e, F.lit(0.0), lambda acc, x: acc + x)
    return F.transform(e, lambda x: x / total)


def logsumexp(c: Column | str) -> Column:
    """``log(sum(exp(z)))`` computed without overflow."""
    z = _col(c)
    top = F.array_max(z)
    return top + F.log(F.aggregate(z, F.lit(0.0), lambda acc, x: acc + F.exp(x - top)))


def argmax(c: Column | str) -> Column:
    """Zero-based index of the first largest element."""
    z = _col(c)
    return (F.array_position(z, F.array_max(z)) - F.lit(1)).cast("int")
