"""Feature preparation as ``pyspark.ml`` stages, so fitted pipelines save and load.

Fitting each estimator is one aggregation pass; only its statistics (a value per
column) reach the driver.  Transforming is a projection that stays in the JVM.
"""

from __future__ import annotations

import json
from collections.abc import Sequence

from pyspark import keyword_only
from pyspark.ml import Estimator, Model, Transformer
from pyspark.ml.param import Param, Params, TypeConverters
from pyspark.ml.util import DefaultParamsReadable, DefaultParamsWritable
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import missing_to_null


def sentinel_to_null(df: DataFrame, columns: Sequence[str], sentinel: float = 0) -> DataFrame:
    """Mark ``sentinel`` as missing (NULL) in the listed columns only; types are kept."""
    return df.withColumns({c: F.nullif(F.col(c), F.lit(sentinel)) for c in columns})


class _Columns(Params):
    inputCols = Param(Params._dummy(), "inputCols", "columns to work on", typeConverter=TypeConverters.toListString)

    def getInputCols(self) -> list[str]:
        return self.getOrDefault(self.inputCols)


class SentinelToNull(Transformer, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Pipeline stage: NULL where a listed column equals the sentinel value."""

    sentinel = Param(Params._dummy(), "sentinel", "value that means missing", typeConverter=TypeConverters.toFloat)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, sentinel: float = 0.0):
        super().__init__()
        self._setDefault(sentinel=0.0, inputCols=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        return sentinel_to_null(df, self.getInputCols(), self.getOrDefault(self.sentinel))


class Imputer(Estimator, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """Fill missing values with the training mean or exact median, computed on doubles.

    Unlike ``pyspark.ml.feature.Imputer`` the statistic is never truncated to the
    column's integer type, and the median is exact (average of the two middle values).
    Filled columns become doubles.
    """

    strategy = Param(Params._dummy(), "strategy", "mean or median", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, strategy: str = "mean"):
        super().__init__()
        self._setDefault(strategy="mean", inputCols=[])
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "ImputerModel":
        fills = fill_values(df, self.getInputCols())
        key = self.getOrDefault(self.strategy)
        return ImputerModel(inputCols=self.getInputCols(), fills=json.dumps({c: v[key] for c, v in fills.items()}))


class ImputerModel(Model, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    fills = Param(Params._dummy(), "fills", "JSON map of column to fill value", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, fills: str = "{}"):
        super().__init__()
        self._setDefault(fills="{}", inputCols=[])
        self._set(**self._input_kwargs)

    def fill_map(self) -> dict[str, float | None]:
        return json.loads(self.getOrDefault(self.fills))

    def _transform(self, df: DataFrame) -> DataFrame:
        fills = self.fill_map()
        return df.withColumns(
            {c: F.coalesce(missing_to_null(F.col(c).cast("double")), F.lit(fills.get(c)).cast("double")) for c in self.getInputCols()}
        )


def fill_values(df: DataFrame, columns: Sequence[str]) -> dict[str, dict[str, float | None]]:
    """Mean and exact median of each column's non-missing values, as doubles (one pass)."""
    aggs = []
    for i, c in enumerate(columns):
        v = missing_to_null(F.col(c).cast("double"))
        aggs += [F.avg(v).alias(f"m{i}"), F.median(v).alias(f"d{i}")]
    row = df.agg(*aggs).first()
    return {c: {"mean": row[f"m{i}"], "median": row[f"d{i}"]} for i, c in enumerate(columns)}


def fill_values_frame(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """(column, mean_fill, median_fill) per column, computed lazily in one aggregate."""
    aggs = []
    for i, c in enumerate(columns):
        v = missing_to_null(F.col(c).cast("double"))
        aggs += [F.avg(v).alias(f"m{i}"), F.median(v).alias(f"d{i}")]
    rows = [
        F.struct(F.lit(c).alias("column"), F.col(f"m{i}").alias("mean_fill"), F.col(f"d{i}").alias("median_fill"))
        for i, c in enumerate(columns)
    ]
    return df.agg(*aggs).select(F.inline(F.array(*rows)))


class Standardizer(Estimator, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    """z = (x - mean) / population std from the fitting rows; a constant column uses std 1."""

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None):
        super().__init__()
        self._setDefault(inputCols=[])
        self._set(**self._input_kwargs)

    def _fit(self, df: DataFrame) -> "StandardizerModel":
        cols = self.getInputCols()
        aggs = []
        for i, c in enumerate(cols):
            v = missing_to_null(F.col(c).cast("double"))
            aggs += [F.avg(v).alias(f"m{i}"), F.stddev_pop(v).alias(f"s{i}")]
        row = df.agg(*aggs).first()
        stats = {}
        for i, c in enumerate(cols):
            sd = row[f"s{i}"]
            stats[c] = [row[f"m{i}"], 1.0 if (sd is None or sd == 0) else sd]
        return StandardizerModel(inputCols=cols, stats=json.dumps(stats))


class StandardizerModel(Model, _Columns, DefaultParamsReadable, DefaultParamsWritable):
    stats = Param(Params._dummy(), "stats", "JSON map of column to [mean, std]", typeConverter=TypeConverters.toString)

    @keyword_only
    def __init__(self, inputCols: list[str] | None = None, stats: str = "{}"):
        super().__init__()
        self._setDefault(stats="{}", inputCols=[])
        self._set(**self._input_kwargs)

    def _transform(self, df: DataFrame) -> DataFrame:
        st = json.loads(self.getOrDefault(self.stats))
        return df.withColumns(
            {c: (missing_to_null(F.col(c).cast("double")) - F.lit(st[c][0])) / F.lit(st[c][1]) for c in self.getInputCols()}
        )


def balanced_weights(df: DataFrame, label: str) -> DataFrame:
    """(label, count, weight) with weight = n / (classes * count)."""
    counts = df.groupBy(label).agg(F.count(F.lit(1)).alias("count"))
    n = counts.select(F.sum("count")).scalar()
    c = counts.select(F.count(F.lit(1))).scalar()
    return counts.select(label, "count", (n.cast("double") / (c * F.col("count"))).alias("weight"))
