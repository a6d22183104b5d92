"""Evaluation aggregates over any table of labels and predictions.

All of them are a single grouped pass (confusion counts are at most classes^2 per
model), so they cost one partially aggregated shuffle whatever the row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tabulon.functions.columns import logsumexp


def _ratio(num: Column, den: Column) -> Column:
    """num / den, with 0/0 (or x/0) reported as 0."""
    return F.coalesce(F.try_divide(num.cast("double"), den.cast("double")), F.lit(0.0))


def confusion_counts(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """Counts per (by..., label, prediction) that occur."""
    return df.groupBy(*by, label, prediction).agg(F.count(F.lit(1)).alias("count"))


def confusion_matrix(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Full confusion matrix: every class seen as a label or a prediction, zeros included.

    The class list of each group is small (it is the label set), so the full grid
    is built by exploding that list twice per group, then filled from the counts.
    """
    counts = confusion_counts(df, label, prediction, by)
    classes = counts.groupBy(*by).agg(
        F.array_sort(F.array_union(F.collect_set(label), F.collect_set(prediction))).alias("__classes")
    )
    grid = classes.select(*by, F.explode("__classes").alias(label), F.col("__classes")).select(
        *by, label, F.explode("__classes").alias(prediction)
    )
    return grid.join(counts, [*by, label, prediction], "left").select(
        *by, label, prediction, F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def numbered_confusion_matrix(df: DataFrame, classes: int) -> DataFrame:
    """(label, prediction, count) for every pair of the classes 0 to ``classes`` - 1, zeros included."""
    numbers = F.sequence(F.lit(0), F.lit(classes - 1))
    grid = df.sparkSession.range(1).select(F.explode(numbers).alias("label"))
    grid = grid.select("label", F.explode(numbers).alias("prediction"))
    return grid.join(confusion_counts(df, "label", "prediction"), ["label", "prediction"], "left").select(
        "label", "prediction", F.coalesce(F.col("count"), F.lit(0)).cast("bigint").alias("count")
    )


def per_class_counts(df: DataFrame, label: str, prediction: str, by: Sequence[str] = ()) -> DataFrame:
    """(by..., class, support, predicted, tp) for every class seen as label or prediction."""
    counts = confusion_counts(df, label, prediction, by)
    sides = F.array(
        F.struct(
            F.col(label).alias("cls"),
            F.col("count").alias("support"),
            F.lit(0).cast("bigint").alias("predicted"),
            F.when(F.col(label) == F.col(prediction), F.col("count")).otherwise(F.lit(0)).cast("bigint").alias("tp"),
        ),
        F.struct(
            F.col(prediction).alias("cls"),
            F.lit(0).cast("bigint").alias("support"),
            F.col("count").alias("predicted"),
            F.lit(0).cast("bigint").alias("tp"),
        ),
    )
    return (
        counts.select(*by, F.inline(sides))
        .groupBy(*by, "cls")
        .agg(F.sum("support").alias("support"), F.sum("predicted").alias("predicted"), F.sum("tp").alias("tp"))
    )


def classification_report(
    df: DataFrame, label: str = "label", prediction: str = "prediction", by: Sequence[str] = ()
) -> DataFrame:
    """Per-class precision, recall, F1 and support, then accuracy, macro and weighted means.

    Columns: by..., class (text), precision, recall, f1, support.  A 0/0 ratio is 0.
    """
    pc = per_class_counts(df, label, prediction, by)
    precision = _ratio(F.col("tp"), F.col("predicted"))
    recall = _ratio(F.col("tp"), F.col("support"))
    f1 = _ratio(2 * precision * recall, precision + recall)
    per = pc.select(
        *by,
        F.col("cls").cast("string").alias("class"),
        precision.alias("precision"),
        recall.alias("recall"),
        f1.alias("f1"),
        F.col("support").cast("bigint").alias("support"),
        F.col("tp"),
        F.col("cls").alias("__order"),
    )
    totals = per.groupBy(*by).agg(
        F.sum("support").alias("n"),
        F.sum("tp").alias("tp"),
        F.avg("precision").alias("mp"),
        F.avg("recall").alias("mr"),
        F.avg("f1").alias("mf"),
        F.sum(F.col("precision") * F.col("support")).alias("wp"),
        F.sum(F.col("recall") * F.col("support")).alias("wr"),
        F.sum(F.col("f1") * F.col("support")).alias("wf"),
    )
    null = F.lit(None).cast("double")
    summary = totals.select(
        *by,
        F.inline(
            F.array(
                F.struct(
                    F.lit("accuracy").alias("class"), null.alias("precision"), null.alias("recall"),
                    _ratio(F.col("tp"), F.col("n")).alias("f1"), F.col("n").cast("bigint").alias("support"),
                ),
                F.struct(
                    F.lit("macro avg").alias("class"), F.col("mp").alias("precision"), F.col("mr").alias("recall"),
                    F.col("mf").alias("f1"), F.col("n").cast("bigint").alias("support"),
                ),
                F.struct(
                    F.lit("weighted avg").alias("class"), _ratio(F.col("wp"), F.col("n")).alias("precision"),
                    _ratio(F.col("wr"), F.col("n")).alias("recall"), _ratio(F.col("wf"), F.col("n")).alias("f1"),
                    F.col("n").cast("bigint").alias("support"),
                ),
            )
        ),
    )
    cols = [*by, "class", "precision", "recall", "f1", "support"]
    return per.select(*cols).unionByName(summary.select(*cols))


def binary_metrics(
    df: DataFrame, label: str = "label", prediction: str = "prediction", positive: int = 1, by: Sequence[str] = ()
) -> DataFrame:
    """Accuracy, and precision, recall and F1 of the ``positive`` class."""
    lab, pred = F.col(label), F.col(prediction)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("n"),
        F.count_if(lab == pred).alias("hits"),
        F.count_if((lab == positive) & (pred == positive)).alias("tp"),
        F.count_if((lab != positive) & (pred == positive)).alias("fp"),
        F.count_if((lab == positive) & (pred != positive)).alias("fn"),
        F.count_if((lab != positive) & (pred != positive)).alias("tn"),
    )
    precision = _ratio(F.col("tp"), F.col("tp") + F.col("fp"))
    recall = _ratio(F.col("tp"), F.col("tp") + F.col("fn"))
    return agg.select(
        *by,
        F.col("n"), F.col("tn"), F.col("fp"), F.col("fn"), F.col("tp"),
        _ratio(F.col("hits"), F.col("n")).alias("accuracy"),
        precision.alias("precision"),
        recall.alias("recall"),
        _ratio(2 * precision * recall, precision + recall).alias("f1"),
    )


def binary_report(counts: DataFrame) -> DataFrame:
    """The rows of ``classification_report`` for classes 0 and 1, from one row of tn, fp, fn and tp."""
    tn, fp, fn, tp = map(F.col, ("tn", "fp", "fn", "tp"))
    total = tn + fp + fn + tp

    def row(name: str, precision: Column, recall: Column, f1: Column, support: Column) -> Column:
        values = {"precision": precision, "recall": recall, "f1": f1, "support": support}
        return F.struct(F.lit(name).alias("class"), *[value.alias(column) for column, value in values.items()])

    zero = _ratio(tn, tn + fn), _ratio(tn, tn + fp), _ratio(2 * tn, 2 * tn + fp + fn), tn + fp
    one = _ratio(tp, tp + fp), _ratio(tp, tp + fn), _ratio(2 * tp, 2 * tp + fp + fn), tp + fn
    plain = [(a + b) / 2 for a, b in zip(zero[:3], one[:3])]
    weighted = [_ratio(a * zero[3] + b * one[3], total) for a, b in zip(zero[:3], one[:3])]
    null = F.lit(None).cast("double")
    rows = [
        row("0", *zero),
        row("1", *one),
        row("accuracy", null, null, _ratio(tn + tp, total), total),
        row("macro avg", *plain, total),
        row("weighted avg", *weighted, total),
    ]
    return counts.select(F.inline(F.array(*rows)))


def regression_metrics(df: DataFrame, actual: str = "actual", predicted: str = "predicted", by: Sequence[str] = ()) -> DataFrame:
    """rows, MAE, MSE, RMSE and R^2 = 1 - MSE / population variance of the actual values."""
    e = F.col(actual) - F.col(predicted)
    agg = df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(F.abs(e)).alias("mae"),
        F.avg(e * e).alias("mse"),
        F.var_pop(F.col(actual)).alias("__v"),
    )
    r2 = F.when(F.col("__v") == 0, F.lit(None).cast("double")).otherwise(1 - F.try_divide(F.col("mse"), F.col("__v")))
    return agg.select(*by, "rows", "mae", "mse", F.sqrt("mse").alias("rmse"), r2.alias("r2"))


def logit_loss_accuracy(df: DataFrame, logits: str = "logits", label: str = "label", by: Sequence[str] = ()) -> DataFrame:
    """rows, mean cross-entropy from logits (log-sum-exp minus the true logit) and accuracy."""
    z = F.col(logits)
    loss = logsumexp(z) - F.get(z, F.col(label))
    hit = F.array_position(z, F.array_max(z)) - 1 == F.col(label)
    return df.groupBy(*by).agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg(loss).alias("loss"),
        _ratio(F.count_if(hit), F.count(F.lit(1))).alias("accuracy"),
    )
