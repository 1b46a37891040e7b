"""Restarts of the revision table, and hand-computed cases of peers, periods and constants."""

from __future__ import annotations

import datetime as dt
import tempfile

import pytest
from pyspark.sql import functions as F

from vintagelens.functions.columns import safe_correlation
from vintagelens.plans import revision_store
from vintagelens.sources.classification import industry_universe
from vintagelens.sources.vintage_log import VINTAGE_LOG_SCHEMA, ingest_vintage_log, value_periods

LOADED = dt.datetime(2020, 6, 1)


def log_of(spark, months):
    rows = [(f"CEU{k:08d}01", dt.date(2020, m, 1), dt.date(2020, m + 1, 5), 10.0 * m, LOADED) for m in months for k in range(20)]
    return spark.createDataFrame(rows, VINTAGE_LOG_SCHEMA)


def test_a_stopped_run_resumes_and_a_grown_log_starts_anew(spark, monkeypatch):
    landed, runs = tempfile.mkdtemp(prefix="landed-"), tempfile.mkdtemp(prefix="runs-")
    log_of(spark, [1, 2]).write.mode("append").parquet(landed)
    read = lambda: spark.read.schema(VINTAGE_LOG_SCHEMA).parquet(landed)
    mark, marked = revision_store._mark, []

    def stop_after_one(session, marker):
        if marked:
            raise RuntimeError("stopped")
        marked.append(marker)
        mark(session, marker)

    monkeypatch.setattr(revision_store, "_mark", stop_after_one)
    with pytest.raises(RuntimeError, match="stopped"):
        revision_store.write_revision_table(read(), runs)
    again = []
    monkeypatch.setattr(revision_store, "_mark", lambda session, marker: (again.append(marker), mark(session, marker)))
    assert revision_store.write_revision_table(read(), runs).count() == 40
    assert marked[0] not in again and len(again) == 4  # three waves and the end
    log_of(spark, [3]).write.mode("append").parquet(landed)
    assert revision_store.write_revision_table(read(), runs).count() == 60
    assert revision_store.write_revision_table(read().where("false"), runs).count() == 0


def test_a_constant_side_has_no_correlation(spark):
    rows = [(0.123456, float(k % 5)) for k in range(20)]
    held = spark.createDataFrame(rows, "x double, y double").repartition(7)
    found = held.agg(safe_correlation("x", "y").alias("a"), safe_correlation("x", "x").alias("b"), safe_correlation("y", "y").alias("c")).first()
    assert (found.a, found.b) == (None, None) and found.c == pytest.approx(1.0)


def test_periods_merge_repeats_and_end_with_a_withdrawal(spark):
    day, month = lambda d: dt.date(2020, 3, d), dt.date(2020, 1, 1)
    rows = [("CEU0000000001", month, day(d), v, LOADED) for d, v in ((1, 5.0), (3, 5.0), (6, None), (9, 5.0), (12, 6.0))]
    found = value_periods(ingest_vintage_log(spark.createDataFrame(rows, VINTAGE_LOG_SCHEMA))).orderBy("realtime_start").collect()
    assert [tuple(r)[2:] for r in found] == [(day(1), day(5), 5.0), (day(9), day(11), 5.0), (day(12), None, 6.0)]


def test_a_level_with_a_line_ending_is_no_level(spark):
    lines = [(1, "header"), (2, "10000000\tx\tA\tMining\t2\r"), (3, "20000000\tx\tA\tBuilding\t2\tT\t5")]
    found = industry_universe(spark.createDataFrame(lines, "line_no int, line string")).select("industry_code", F.col("display_level")).collect()
    assert dict(map(tuple, found)) == {"10000000": 0, "20000000": 2}
