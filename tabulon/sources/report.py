"""Persist a named set of tables as one report: a folder per table and a manifest.

Each run writes its tables into a folder of its own and then publishes them with one small file
added to the manifest.  A reader takes the newest published run, so it sees the earlier report
whole until the new one is whole, also if a run stops halfway.  Folders of earlier runs stay
until their owner removes them.
"""

from __future__ import annotations

import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MANIFEST = "_manifest"
ENTRIES = "run string, position int, table_name string, rows long"


def write_report(spark: SparkSession, tables: list[tuple[str, DataFrame]], path: str) -> DataFrame:
    """Write each table to ``path/<run>/<name>`` as Parquet, publish the run and return its manifest.

    Row counts come from the written files' metadata.
    """
    base = path.rstrip("/")
    run = f"run-{datetime.now(timezone.utc):%Y%m%dT%H%M%S.%f}-{uuid.uuid4().hex[:8]}"
    entries = []
    for position, (name, df) in enumerate(tables, start=1):
        df.write.parquet(f"{base}/{run}/{name}")
        entries.append((run, position, name, spark.read.parquet(f"{base}/{run}/{name}").count()))
    spark.createDataFrame(entries, ENTRIES).coalesce(1).write.mode("append").parquet(f"{base}/{MANIFEST}")
    return read_manifest(spark, base).drop("run")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """(run, position, table_name, rows) of the newest published report at ``path``."""
    published = spark.read.schema(ENTRIES).parquet(f"{path.rstrip('/')}/{MANIFEST}")
    return published.where(F.col("run") == published.select(F.max("run")).scalar())


def read_report_table(spark: SparkSession, path: str, name: str) -> DataFrame:
    """One table of the newest published report; ``KeyError`` if it has no such table."""
    entry = read_manifest(spark, path).where(F.col("table_name") == name).first()
    if entry is None:
        raise KeyError(name)
    return spark.read.parquet(f"{path.rstrip('/')}/{entry['run']}/{name}")
