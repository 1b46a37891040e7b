"""Streaming jobs run to completion over the landed tables.

Each job streams a table with an available-now trigger (every landed file,
then stop) and returns the maintained table.  The same functions with a
processing-time trigger keep the table current as files land.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from vintagelens.operators.revisions import REVISION_COLUMNS
from vintagelens.session import scratch_path
from vintagelens.sources.api_responses import SNAPSHOT_COLUMNS
from vintagelens.streaming.latest_values import LATEST_COLUMNS, start_latest_values
from vintagelens.streaming.merge import read_current
from vintagelens.streaming.refresh import start_revision_refresh
from vintagelens.streaming.snapshots import start_snapshot_ingest


def stream_latest_values(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_path(spark, "latest-values")
    query = start_latest_values(
        spark, f"{tables_dir}/vintage_log.parquet", f"{base}/table", f"{base}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return read_current(spark, f"{base}/table", LATEST_COLUMNS)


def stream_snapshot_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_path(spark, "snapshot-stream")
    queries = start_snapshot_ingest(
        spark,
        f"{tables_dir}/api_responses.parquet",
        f"{base}/table",
        f"{base}/failures",
        f"{base}/checkpoint",
        available_now=True,
    )
    for query in queries:
        query.awaitTermination()
    return read_current(spark, f"{base}/table", SNAPSHOT_COLUMNS)


def incremental_revision_refresh(spark: SparkSession, tables_dir: str) -> DataFrame:
    base = scratch_path(spark, "revision-refresh")
    query = start_revision_refresh(
        spark, f"{tables_dir}/vintage_log.parquet", f"{base}/table", f"{base}/checkpoint", available_now=True
    )
    query.awaitTermination()
    return read_current(spark, f"{base}/table", REVISION_COLUMNS)
