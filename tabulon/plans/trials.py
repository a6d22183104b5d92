"""Scores of logged bit-string trials from a search: per-trial score, per-round
statistics and the best trials of each run's final round."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tabulon.functions.columns import array_sum
from tabulon.sources.tables import read_table


def scores_of(trials: DataFrame) -> DataFrame:
    return trials.select("trial_id", "run_id", "round", array_sum("bits").cast("int").alias("score"))


def round_stats_of(trials: DataFrame) -> DataFrame:
    s = F.col("score")
    return scores_of(trials).groupBy("run_id", "round").agg(
        F.count(F.lit(1)).alias("rows"),
        F.min(s).alias("min"),
        F.max(s).alias("max"),
        F.avg(s).alias("mean"),
        F.coalesce(F.stddev_pop(s), F.lit(0.0)).alias("std"),
    )


def best_of(trials: DataFrame, k: int = 1) -> DataFrame:
    """Top-k trials (score desc, trial_id asc) of each run's largest round.

    The rank filter over the window is planned as a per-task group limit before the
    shuffle, so each task forwards at most k rows per run.
    """
    scored = scores_of(trials)
    last = scored.groupBy("run_id").agg(F.max("round").alias("round"))
    final = scored.join(last, ["run_id", "round"], "left_semi")
    w = Window.partitionBy("run_id").orderBy(F.desc("score"), F.asc("trial_id"))
    return (
        final.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= k)
        .select("run_id", F.col("rank").cast("int").alias("rank"), "trial_id", "round", "score")
    )


def trial_scores(spark: SparkSession, root: str) -> DataFrame:
    return scores_of(read_table(spark, root, "trials"))


def round_score_stats(spark: SparkSession, root: str) -> DataFrame:
    return round_stats_of(read_table(spark, root, "trials"))


def best_trials(spark: SparkSession, root: str, k: int = 1) -> DataFrame:
    return best_of(read_table(spark, root, "trials"), k)


_SCORES = "(SELECT trial_id, run_id, round, list_sum(list_transform(bits, lambda b: coalesce(b, 0)))::INTEGER AS score FROM trials)"
TRIAL_SCORES_SQL = f"SELECT * FROM {_SCORES}"
ROUND_SCORE_STATS_SQL = f"""
SELECT run_id, round, count(*) AS rows, min(score) AS min, max(score) AS max, avg(score) AS mean,
       coalesce(stddev_pop(score), 0.0) AS std
FROM {_SCORES} GROUP BY run_id, round
"""
BEST_TRIALS_SQL = f"""
SELECT run_id, rank, trial_id, round, score FROM (
  SELECT s.*, (row_number() OVER (PARTITION BY s.run_id ORDER BY score DESC, trial_id))::INTEGER AS rank
  FROM {_SCORES} s JOIN (SELECT run_id, max(round) AS r FROM trials GROUP BY run_id) m
    ON s.run_id = m.run_id AND s.round = m.r)
WHERE rank <= 1
"""
