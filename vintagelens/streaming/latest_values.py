"""Current value and version count of every series-month, kept up to date
as version rows arrive.

The streaming aggregation keeps, per series-month, only the latest version
(resolved by publication date, then load time) and the set of publication
dates; late or repeated rows merge into that state, so an older version that
arrives late never replaces a newer one and a repeat counts once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vintagelens.sources.vintage_log import VINTAGE_LOG_SCHEMA, split_valid, version_order
from vintagelens.session import ensure_checkpoint_dir
from vintagelens.streaming.merge import merge_into
from vintagelens.streaming.sources import stream_files

LATEST_COLUMNS = ["series_id", "obs_date", "realtime_start", "value", "n_versions", "first_release"]


def latest_values(log: DataFrame) -> DataFrame:
    """Per series-month: latest version and its value, number of distinct
    versions and first publication date.  Works on batch and streaming
    DataFrames alike."""
    return log.groupBy("series_id", "obs_date").agg(
        F.max("realtime_start").alias("realtime_start"),
        F.max_by("value", version_order()).alias("value"),
        F.size(F.collect_set("realtime_start")).cast("long").alias("n_versions"),
        F.min("realtime_start").alias("first_release"),
    )


def _upsert(table_path: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        # Computed once: the stateful plan behind the batch must not rerun.
        ensure_checkpoint_dir(batch.sparkSession)
        batch = batch.checkpoint()
        rows = batch.select(*LATEST_COLUMNS).withColumn("obs_year", F.year("obs_date"))
        merge_into(table_path, rows, ["series_id", "obs_date"], "obs_year")

    return apply


def start_latest_values(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the stream from the landed version files into ``table_path``."""
    log, _ = split_valid(stream_files(spark, source_path, VINTAGE_LOG_SCHEMA, max_files_per_trigger))
    writer = (
        latest_values(log)
        .writeStream.outputMode("update")
        .foreachBatch(_upsert(table_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
