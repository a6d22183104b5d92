"""Error analysis of logged network outputs (class logits per scanned image).

The log may deliver a row more than once; every job first keeps one row per
score_id.  That de-duplication is a grouped shuffle with map-side combining, so a
row re-delivered many times collapses before it is shuffled.  Everything after
that is array arithmetic inside the JVM (softmax, arg-max, log-sum-exp) and
small grouped aggregates per model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabulon.functions.columns import argmax, round_half_even, softmax
from tabulon.operators import metrics
from tabulon.operators.order import ordinal
from tabulon.sources.tables import read_table

# Score ids looked up by default: a mix of present and absent ids.
DEFAULT_LOOKUP_IDS = [4, 7, 121, 122, 1000, 2427, 24048]


def distinct_scores(scores: DataFrame) -> DataFrame:
    """One row per score_id (re-delivered rows are exact copies)."""
    return scores.dropDuplicates(["score_id"])


def with_prediction(scores: DataFrame) -> DataFrame:
    return scores.withColumn("prediction", argmax("logits"))


def labelled(scores: DataFrame) -> DataFrame:
    return with_prediction(distinct_scores(scores)).where(F.col("label").isNotNull())


def softmax_of(scores: DataFrame) -> DataFrame:
    return distinct_scores(scores).select("score_id", "model", softmax("logits").alias("probabilities"))


def argmax_of(scores: DataFrame) -> DataFrame:
    return with_prediction(distinct_scores(scores)).select("score_id", "model", "image_id", "label", "prediction")


def true_class_probability_of(scores: DataFrame) -> DataFrame:
    p = softmax("logits")
    return labelled(scores).select(
        "score_id", "label", "prediction",
        F.get(p, F.col("label")).alias("p_true"),
        F.get(p, F.col("prediction")).alias("p_pred"),
    )


def lookup_of(scores: DataFrame, ids: Sequence[int]) -> DataFrame:
    chosen = scores.where(F.col("score_id").isin(list(ids)))
    return with_prediction(distinct_scores(chosen)).select(
        "score_id", "model", "image_id", "label", "logits",
        softmax("logits").alias("probabilities"), "prediction",
    )


def model_comparison_of(scores: DataFrame) -> DataFrame:
    """For every two models and true class: how often both, one or neither is right on the same images.

    The latest row counts where a model scored an image repeatedly.
    """
    latest = (
        labelled(scores).groupBy("model", "image_id")
        .agg(F.max_by(F.struct("label", (F.col("prediction") == F.col("label")).alias("right")), "score_id").alias("s"))
        .select("model", "image_id", "s.label", "s.right")
    )
    a = latest.select(F.col("model").alias("model_a"), "image_id", "label", F.col("right").alias("a"))
    b = latest.select(F.col("model").alias("model_b"), "image_id", "label", F.col("right").alias("b"))
    pairs = a.join(b, ["image_id", "label"]).where(F.col("model_a") < F.col("model_b"))
    right_a, right_b = F.col("a"), F.col("b")
    return pairs.groupBy("model_a", "model_b", "label").agg(
        F.count(F.lit(1)).alias("images"),
        F.count_if(right_a & right_b).alias("both_right"),
        F.count_if(right_a & ~right_b).alias("only_a_right"),
        F.count_if(~right_a & right_b).alias("only_b_right"),
        F.count_if(~right_a & ~right_b).alias("both_wrong"),
    )


def error_rate_of(scores: DataFrame) -> DataFrame:
    return error_rate_from(labelled(scores))


def error_rate_from(rows: DataFrame) -> DataFrame:
    """wrong, total and percent per model from rows carrying label and prediction."""
    agg = rows.groupBy("model").agg(
        F.count_if(F.col("prediction") != F.col("label")).alias("wrong"),
        F.count(F.lit(1)).alias("total"),
    )
    return agg.select(
        "model", "wrong", "total", round_half_even(F.col("wrong") * 100.0 / F.col("total")).alias("percent")
    )


def misclassified_of(scores: DataFrame) -> DataFrame:
    """Wrong rows with confidence, p_true and their gap, ranked per model by confidence."""
    p = softmax("logits")
    wrong = (
        labelled(scores)
        .where(F.col("prediction") != F.col("label"))
        .select(
            "score_id", "model", "image_id", "label", "prediction",
            F.get(p, F.col("prediction")).alias("confidence"),
            F.get(p, F.col("label")).alias("p_true"),
        )
        .withColumn("gap", F.col("confidence") - F.col("p_true"))
    )
    ranked = ordinal(wrong, ["model"], [F.desc("confidence"), F.asc("score_id")], name="rank")
    return ranked.select(
        "score_id", "model", "image_id", "label", "prediction", "confidence", "p_true", "gap",
        F.col("rank").cast("int").alias("rank"),
    )


def _scores(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "score_log")


def score_softmax(spark: SparkSession, root: str) -> DataFrame:
    return softmax_of(_scores(spark, root))


def score_argmax(spark: SparkSession, root: str) -> DataFrame:
    return argmax_of(_scores(spark, root))


def score_true_class_probability(spark: SparkSession, root: str) -> DataFrame:
    return true_class_probability_of(_scores(spark, root))


def score_lookup(spark: SparkSession, root: str, ids: Sequence[int] = DEFAULT_LOOKUP_IDS) -> DataFrame:
    return lookup_of(_scores(spark, root), ids)


def score_loss_accuracy(spark: SparkSession, root: str) -> DataFrame:
    return metrics.logit_loss_accuracy(labelled(_scores(spark, root)), by=["model"])


def score_model_comparison(spark: SparkSession, root: str) -> DataFrame:
    return model_comparison_of(read_table(spark, root, "score_log"))


def score_error_rate(spark: SparkSession, root: str) -> DataFrame:
    return error_rate_of(_scores(spark, root))


def score_misclassified(spark: SparkSession, root: str) -> DataFrame:
    return misclassified_of(_scores(spark, root))


def score_confusion_matrix(spark: SparkSession, root: str) -> DataFrame:
    return metrics.confusion_matrix(labelled(_scores(spark, root)), by=["model"])


def score_classification_report(spark: SparkSession, root: str) -> DataFrame:
    return metrics.classification_report(labelled(_scores(spark, root)), by=["model"])


def score_binary_metrics(spark: SparkSession, root: str, positive: int = 1) -> DataFrame:
    m = metrics.binary_metrics(labelled(_scores(spark, root)), positive=positive, by=["model"])
    return m.select("model", "accuracy", "precision", "recall", "f1")


# --- SQL definitions (DuckDB) --------------------------------------------------------

_DEDUP = "(SELECT * FROM score_log QUALIFY row_number() OVER (PARTITION BY score_id) = 1)"
_PRED = "(list_position(logits, list_max(logits)) - 1)::INTEGER"
_PROBS = "list_transform(logits, lambda x: exp(x - list_max(logits)) / list_sum(list_transform(logits, lambda y: exp(y - list_max(logits)))))"
_LABELLED = f"(SELECT *, {_PRED} AS prediction FROM {_DEDUP} WHERE label IS NOT NULL)"

SCORE_SOFTMAX_SQL = f"SELECT score_id, model, {_PROBS} AS probabilities FROM {_DEDUP}"
SCORE_ARGMAX_SQL = f"SELECT score_id, model, image_id, label, {_PRED} AS prediction FROM {_DEDUP}"
SCORE_TRUE_CLASS_PROBABILITY_SQL = f"""
SELECT score_id, label, prediction, probs[label + 1] AS p_true, probs[prediction + 1] AS p_pred
FROM (SELECT *, {_PROBS} AS probs FROM {_LABELLED})
"""
SCORE_LOOKUP_SQL = f"""
SELECT score_id, model, image_id, label, logits, {_PROBS} AS probabilities, {_PRED} AS prediction
FROM {_DEDUP} WHERE score_id IN ({", ".join(str(i) for i in DEFAULT_LOOKUP_IDS)})
"""
SCORE_LOSS_ACCURACY_SQL = f"""
SELECT model, count(*) AS rows,
       avg(list_max(logits) + ln(list_sum(list_transform(logits, lambda x: exp(x - list_max(logits))))) - logits[label + 1]) AS loss,
       avg(CASE WHEN prediction = label THEN 1.0 ELSE 0.0 END) AS accuracy
FROM {_LABELLED} GROUP BY model
"""
SCORE_ERROR_RATE_SQL = f"""
SELECT model, count(*) FILTER (WHERE prediction <> label) AS wrong, count(*) AS total,
       round_even(count(*) FILTER (WHERE prediction <> label) * 100.0 / count(*) * 100, 0) / 100 AS percent
FROM {_LABELLED} GROUP BY model
"""
SCORE_MISCLASSIFIED_SQL = f"""
SELECT score_id, model, image_id, label, prediction, confidence, p_true, confidence - p_true AS gap,
       (row_number() OVER (PARTITION BY model ORDER BY confidence DESC, score_id))::INTEGER AS rank
FROM (SELECT *, probs[prediction + 1] AS confidence, probs[label + 1] AS p_true
      FROM (SELECT *, {_PROBS} AS probs FROM {_LABELLED}) WHERE prediction <> label)
"""
SCORE_CONFUSION_MATRIX_SQL = f"""
WITH l AS {_LABELLED},
c AS (SELECT DISTINCT model, label AS cls FROM l UNION SELECT DISTINCT model, prediction FROM l),
g AS (SELECT a.model, a.cls AS label, b.cls AS prediction FROM c a JOIN c b ON a.model = b.model)
SELECT g.model, g.label, g.prediction,
       (SELECT count(*) FROM l WHERE l.model = g.model AND l.label = g.label AND l.prediction = g.prediction) AS count
FROM g
"""
SCORE_CLASSIFICATION_REPORT_SQL = f"""
WITH l AS {_LABELLED},
c AS (SELECT DISTINCT model, label AS cls FROM l UNION SELECT DISTINCT model, prediction FROM l),
k AS (SELECT c.model, c.cls,
        (SELECT count(*) FROM l WHERE l.model = c.model AND l.label = c.cls) AS support,
        (SELECT count(*) FROM l WHERE l.model = c.model AND l.prediction = c.cls) AS predicted,
        (SELECT count(*) FROM l WHERE l.model = c.model AND l.label = c.cls AND l.prediction = c.cls) AS tp
      FROM c),
p AS (SELECT model, cls::VARCHAR AS class,
        CASE WHEN predicted = 0 THEN 0.0 ELSE tp / predicted END AS precision,
        CASE WHEN support = 0 THEN 0.0 ELSE tp / support END AS recall, support, tp FROM k),
q AS (SELECT *, CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM p),
t AS (SELECT model, sum(support) AS n, sum(tp) AS tp, avg(precision) AS mp, avg(recall) AS mr, avg(f1) AS mf,
        sum(precision * support) / sum(support) AS wp, sum(recall * support) / sum(support) AS wr,
        sum(f1 * support) / sum(support) AS wf FROM q GROUP BY model)
SELECT model, class, precision, recall, f1, support FROM q
UNION ALL SELECT model, 'accuracy', NULL, NULL, tp / n, n FROM t
UNION ALL SELECT model, 'macro avg', mp, mr, mf, n FROM t
UNION ALL SELECT model, 'weighted avg', wp, wr, wf, n FROM t
"""
SCORE_BINARY_METRICS_SQL = f"""
WITH c AS (SELECT model, count(*) AS n, count(*) FILTER (WHERE label = prediction) AS hits,
    count(*) FILTER (WHERE label = 1 AND prediction = 1) AS tp,
    count(*) FILTER (WHERE label <> 1 AND prediction = 1) AS fp,
    count(*) FILTER (WHERE label = 1 AND prediction <> 1) AS fn
  FROM {_LABELLED} GROUP BY model),
p AS (SELECT model, hits / n AS accuracy,
    CASE WHEN tp + fp = 0 THEN 0.0 ELSE tp / (tp + fp) END AS precision,
    CASE WHEN tp + fn = 0 THEN 0.0 ELSE tp / (tp + fn) END AS recall FROM c)
SELECT model, accuracy, precision, recall,
       CASE WHEN precision + recall = 0 THEN 0.0 ELSE 2 * precision * recall / (precision + recall) END AS f1 FROM p
"""

SCORE_MODEL_COMPARISON_SQL = f"""
WITH s AS (SELECT DISTINCT ON (model, image_id) model, image_id, label, {_PRED} = label AS hit
           FROM {_LABELLED} ORDER BY model, image_id, score_id DESC)
SELECT a.model AS model_a, b.model AS model_b, label, count(*) AS images,
       count(*) FILTER (a.hit AND b.hit) AS both_right, count(*) FILTER (a.hit AND NOT b.hit) AS only_a_right,
       count(*) FILTER (NOT a.hit AND b.hit) AS only_b_right, count(*) FILTER (NOT a.hit AND NOT b.hit) AS both_wrong
FROM s a JOIN s b USING (image_id, label) WHERE a.model < b.model GROUP BY ALL
"""
