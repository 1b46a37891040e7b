"""Physical plan checks and storage round trips."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from tests.conftest import tables
from vintagelens import jobs
from vintagelens.operators.revisions import build_revision_table
from vintagelens.sources.tables import read_revisions, write_csv
from vintagelens.sources.vintage_log import read_vintage_log


def _plan(df) -> str:
    mode = df.sparkSession.sparkContext._jvm.org.apache.spark.sql.execution.ExplainMode.fromString("formatted")
    return df._jdf.queryExecution().explainString(mode)


def test_revision_table_is_one_shuffle_without_python(spark):
    log = read_vintage_log(spark, f"{tables('sf0.001')}/vintage_log.parquet")
    plan = _plan(build_revision_table(log))
    assert plan.count("Exchange (") == 1
    assert "PythonUDF" not in plan and "ArrowEvalPython" not in plan and "BatchEvalPython" not in plan


def test_scan_reads_only_needed_columns_and_pushes_filters(spark):
    df = jobs.annual_revisions(spark, tables("sf0.001"))
    plan = _plan(df)
    pushed = next(line for line in plan.splitlines() if "PushedFilters" in line)
    assert "EqualTo(series_id,PAYNSA)" in pushed and "LessThanOrEqual(obs_date,2025-07-31)" in pushed
    assert "ReadSchema: struct<series_id:string,obs_date:date,realtime_start:date,value:double,loaded_at:timestamp>" in plan


def test_dimension_joins_are_broadcast(spark):
    from vintagelens.plans.datasets import broad_revision_dataset

    folder = tables("sf0.001")
    broad = broad_revision_dataset(jobs.log_table(spark, folder), jobs.universe_table(spark, folder))
    broad.collect()  # the sizes that decide are known once the dimensions have been read
    assert "BroadcastHashJoin" in broad._jdf.queryExecution().executedPlan().toString()


def test_broad_csv_round_trip(spark):
    broad = jobs.broad_revision_dataset(spark, tables("sf0.001"))
    path = tempfile.mkdtemp(prefix="broad-csv-") + "/broad"
    write_csv(broad, path)
    back = read_revisions(spark, path)
    assert back.schema == broad.schema
    assert back.exceptAll(broad).count() == 0 and broad.exceptAll(back).count() == 0


def test_results_do_not_depend_on_partitioning(spark):
    log = read_vintage_log(spark, f"{tables('odd')}/vintage_log.parquet")
    one = build_revision_table(log.repartition(1))
    many = build_revision_table(log.repartition(13, F.rand(seed=5)))
    assert one.exceptAll(many).count() == 0 and many.exceptAll(one).count() == 0


def test_revision_identities(spark):
    rev = jobs.build_revision_table(spark, tables("odd"))
    bad = rev.where(
        (F.col("revision_1month") + F.col("revision_2month") - F.col("rev2_cum")).isNotNull()
        & (F.abs(F.col("revision_1month") + F.col("revision_2month") - F.col("rev2_cum")) > 1e-6)
    )
    assert bad.count() == 0
    assert rev.groupBy("series_id", "obs_date").count().where("count > 1").count() == 0
    assert rev.where("revision_2month <> rev2_incr OR revision_2month <> revision_t1_to_t2").count() == 0


def test_revision_store_writes_the_whole_table(spark):
    from vintagelens.plans.revision_store import write_revision_table

    log = read_vintage_log(spark, f"{tables('sf0.001')}/vintage_log.parquet")
    path = tempfile.mkdtemp(prefix="revstore-") + "/rev"
    first = write_revision_table(log, path, n_buckets=8, n_waves=4)
    expected = build_revision_table(log)
    assert first.exceptAll(expected).count() == 0 and expected.exceptAll(first).count() == 0
    # A new run does not take up the finished one.
    assert write_revision_table(log.where("false"), path, n_buckets=8, n_waves=4).count() == 0
