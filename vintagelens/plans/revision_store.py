"""Writing the revision table so that a restart redoes only unfinished work.

Each run writes to a folder of its own, named by everything that decides its
result: the input files with their sizes and times, the rows asked of them and
all parameters.  A run that was stopped finds its folder again; a finished run
is never taken for a new one.

Series are hashed into buckets, and buckets into waves.  Each wave is one
Spark job that builds the revision rows of its series and overwrites only its
own bucket partitions (dynamic partition overwrite), then leaves a marker.
After a stop, waves with a marker are skipped and the others are rebuilt;
rebuilding a wave twice gives the same files, because its content is a pure
function of the log.  More waves mean finer restarts but more scans of the
log (the wave filter is a hash, which the scan cannot skip on).
"""

from __future__ import annotations

import hashlib
import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelens.operators.revisions import REVISION_COLUMNS, build_revision_table
from vintagelens.session import file_version, path_exists, scratch_path
from vintagelens.sources.api_responses import series_bucket


def run_name(log: DataFrame, **params) -> str:
    """A name that changes with the log's files, its query and the parameters."""
    spark = log.sparkSession
    files = sorted((f, *file_version(spark, f)) for f in log.inputFiles())
    query = re.sub(r"#\d+L?", "", log._jdf.queryExecution().analyzed().toString())
    return hashlib.sha256(repr((files, query, sorted(params.items()))).encode()).hexdigest()[:16]


def write_revision_table(log: DataFrame, path: str, n_buckets: int = 64, n_waves: int = 4, **params) -> DataFrame:
    """Write the revision table of ``log`` below ``path``, partitioned by series
    bucket; returns the table as read back.

    An unfinished run with the same input and parameters is continued.  Two
    runs of the same input must not write at the same time."""
    spark = log.sparkSession
    name = run_name(log, n_buckets=n_buckets, n_waves=n_waves, **params)
    attempt = 0
    while path_exists(spark, f"{path}/{name}-{attempt}/_waves/finished/_SUCCESS"):
        attempt += 1
    folder = f"{path}/{name}-{attempt}"
    bucket = series_bucket(n_buckets)
    rows = build_revision_table(log, **params).withColumn("series_bucket", bucket)
    for wave in range(n_waves):
        marker = f"{folder}/_waves/wave={wave}"
        if path_exists(spark, f"{marker}/_SUCCESS"):
            continue
        wave_log = log.where(F.pmod(bucket, F.lit(n_waves)) == wave)
        rev = build_revision_table(wave_log, **params).withColumn("series_bucket", bucket)
        (
            rev.hint("rebalance", "series_bucket")
            .sortWithinPartitions("series_bucket", "series_id", "obs_date")
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("series_bucket")
            .parquet(folder)
        )
        _mark(spark, marker)
    _mark(spark, f"{folder}/_waves/finished")
    return spark.read.schema(rows.schema).parquet(folder).select(*REVISION_COLUMNS)


def bucketed_revisions(rev: DataFrame, n_buckets: int = 64) -> DataFrame:
    """The same revisions in a table bucketed by series and sorted by month.

    Whatever groups or orders its rows by series reads each bucket in one task
    and needs no shuffle, so one table serves any number of per-series analyses.
    Rows are dealt like the buckets before the write: each has one file."""
    spark = rev.sparkSession
    path = scratch_path(spark, "bucketed-revisions")
    name = f"revisions_{path.rsplit('-', 1)[-1]}"
    writer = rev.repartition(n_buckets, "series_id").write.bucketBy(n_buckets, "series_id").sortBy("series_id", "obs_date")
    writer.option("path", path).saveAsTable(name)
    return spark.table(name)


def _mark(spark: SparkSession, marker: str) -> None:
    spark.createDataFrame([(True,)], "done boolean").write.mode("overwrite").parquet(marker)
