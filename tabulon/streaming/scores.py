"""Running wrong-prediction counts per model over a stream of logged scores.

File stream -> drop repeated score_id rows across micro-batches (keys kept in
the state store) -> arg-max prediction -> per-model counts (aggregation state in
the checkpoint) -> ``foreachBatch`` that rewrites the small result table with the
complete counts after every micro-batch.  Restarting with the same checkpoint
resumes without losing or double-counting rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from tabulon.streaming import use_rocksdb_state

from tabulon.functions.columns import argmax, round_half_even
from tabulon.sources.tables import SCHEMAS


def start_error_rate_stream(
    spark: SparkSession,
    source_dir: str,
    result_dir: str,
    checkpoint_dir: str,
    files_per_batch: int = 1,
    available_now: bool = True,
) -> StreamingQuery:
    use_rocksdb_state(spark)
    stream = (
        spark.readStream.schema(SCHEMAS["score_log"])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(source_dir)
        .dropDuplicates(["score_id"])
        .where(F.col("label").isNotNull())
        .withColumn("prediction", argmax("logits"))
    )
    counts = stream.groupBy("model").agg(
        F.count_if(F.col("prediction") != F.col("label")).alias("wrong"),
        F.count(F.lit(1)).alias("total"),
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        out = batch.select(
            "model", "wrong", "total",
            round_half_even(F.col("wrong") * 100.0 / F.col("total")).alias("percent"),
        )
        out.coalesce(1).write.mode("overwrite").parquet(result_dir)

    writer = (
        counts.writeStream.outputMode("complete")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="10 seconds")
    return writer.start()


def read_error_rates(spark: SparkSession, result_dir: str) -> DataFrame:
    return spark.read.schema("model string, wrong long, total long, percent double").parquet(result_dir)
