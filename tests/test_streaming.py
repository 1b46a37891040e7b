"""Streams end in the same state as the batch jobs, across batches and restarts."""

from __future__ import annotations

import tempfile

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.compare import assert_same_rows
from tests.conftest import tables
from vintagelens.operators.revisions import REVISION_COLUMNS, build_revision_table
from vintagelens.sources.api_responses import SNAPSHOT_COLUMNS, clean_snapshots, read_api_responses
from vintagelens.sources.vintage_log import read_vintage_log
from vintagelens.streaming.latest_values import LATEST_COLUMNS, latest_values, start_latest_values
from vintagelens.streaming.merge import read_current
from vintagelens.streaming.refresh import start_revision_refresh
from vintagelens.streaming.snapshots import start_snapshot_ingest


def _land_in_parts(df, order_col, parts, folder):
    """Write a table as ``parts`` files in ``order_col`` order, one folder
    per part, so a stream can read them one by one."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(order_col, "series_id")))
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/part{p}"
        ranked.where(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def _copy_parts(spark, paths, landing):
    for path in paths:
        spark.read.parquet(path).coalesce(1).write.mode("append").parquet(landing)


@pytest.fixture(scope="module")
def odd_log(spark):
    return read_vintage_log(spark, f"{tables('odd')}/vintage_log.parquet")


def test_refresh_across_batches_and_a_restart_equals_batch(spark, odd_log):
    work = tempfile.mkdtemp(prefix="refresh-")
    parts = _land_in_parts(odd_log, "loaded_at", 3, f"{work}/parts")
    landing, table, ckpt = f"{work}/landing", f"{work}/table", f"{work}/ckpt"
    _copy_parts(spark, parts[:2], landing)
    q = start_revision_refresh(spark, landing, table, ckpt, available_now=True, max_files_per_trigger=1)
    q.awaitTermination()
    first = read_current(spark, table, REVISION_COLUMNS)
    expected_first = build_revision_table(spark.read.parquet(*parts[:2]))
    assert_same_rows(first, expected_first.toPandas(), ["series_id", "obs_date"])
    # Restart from the checkpoint after more files land, and replay everything.
    _copy_parts(spark, parts[2:], landing)
    q = start_revision_refresh(spark, landing, table, ckpt, available_now=True, max_files_per_trigger=1)
    q.awaitTermination()
    assert_same_rows(read_current(spark, table, REVISION_COLUMNS), build_revision_table(odd_log).toPandas(),
                     ["series_id", "obs_date"])


def test_latest_values_stream_equals_batch(spark, odd_log):
    work = tempfile.mkdtemp(prefix="latest-")
    parts = _land_in_parts(odd_log, "loaded_at", 2, f"{work}/parts")
    landing = f"{work}/landing"
    _copy_parts(spark, parts, landing)
    q = start_latest_values(spark, landing, f"{work}/table", f"{work}/ckpt", available_now=True, max_files_per_trigger=1)
    q.awaitTermination()
    assert_same_rows(read_current(spark, f"{work}/table", LATEST_COLUMNS),
                     latest_values(odd_log).select(*LATEST_COLUMNS).toPandas(), ["series_id", "obs_date"])


def test_snapshot_stream_equals_batch(spark):
    responses = read_api_responses(spark, f"{tables('odd')}/api_responses.parquet")
    work = tempfile.mkdtemp(prefix="snaps-")
    parts = _land_in_parts(responses, "fetched_at", 3, f"{work}/parts")
    landing = f"{work}/landing"
    _copy_parts(spark, parts, landing)
    queries = start_snapshot_ingest(spark, landing, f"{work}/table", f"{work}/failures", f"{work}/ckpt",
                                    available_now=True, max_files_per_trigger=1)
    for q in queries:
        q.awaitTermination()
    assert_same_rows(read_current(spark, f"{work}/table", SNAPSHOT_COLUMNS),
                     clean_snapshots(responses).toPandas(), ["series_id", "vintage_date", "obs_date"])
    failures = spark.read.parquet(f"{work}/failures")
    assert failures.count() == responses.where("http_status <> 200 OR observations IS NULL").count()
