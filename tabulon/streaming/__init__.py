"""Structured Streaming jobs: incremental scoring and running error counts."""

from pyspark.sql import SparkSession

ROCKSDB_PROVIDER = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB unless the session chose a provider other than the default.

    De-duplication state grows with the number of distinct keys; RocksDB keeps it
    off the JVM heap and checkpoints it incrementally.  A checkpoint keeps the
    provider it was started with, so this is decided before a query first starts.
    """
    current = spark.conf.get(PROVIDER_KEY, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(PROVIDER_KEY, ROCKSDB_PROVIDER)
