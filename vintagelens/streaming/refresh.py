"""Incremental refresh of the revision table as version rows stream in.

The probe values of a series-month (first estimate and the values one and
two months later) are mergeable aggregates, so the streaming aggregation
keeps exactly those three picks per series-month as state.  Each micro-batch
recomputes the revision rows of the months it touched and merges them into
the table; a month whose first estimate becomes null is deleted.  No row is
dropped for lateness, since no watermark is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vintagelens.operators.revisions import (
    DEFAULT_END,
    DEFAULT_KNOWN_THROUGH,
    DEFAULT_START,
    REVISION_COLUMNS,
    log_values_at_horizons,
    revision_measures,
)
from vintagelens.sources.vintage_log import VINTAGE_LOG_SCHEMA, split_valid
from vintagelens.session import ensure_checkpoint_dir
from vintagelens.streaming.merge import merge_into
from vintagelens.streaming.sources import stream_files


def _apply(table_path: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        # Computed once: the stateful plan behind the batch must not rerun.
        ensure_checkpoint_dir(batch.sparkSession)
        batch = batch.checkpoint()
        year = F.year("obs_date").alias("obs_year")
        rows = revision_measures(batch).select(*REVISION_COLUMNS, year)
        merge_into(table_path, rows, ["series_id", "obs_date"], "obs_year",
                   touched_groups=batch.select("series_id", "obs_date", year))

    return apply


def start_revision_refresh(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    checkpoint_path: str,
    start=DEFAULT_START,
    end=DEFAULT_END,
    known_through=DEFAULT_KNOWN_THROUGH,
    available_now: bool = False,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> StreamingQuery:
    """Start the refresh stream from landed version files into ``table_path``."""
    log, _ = split_valid(stream_files(spark, source_path, VINTAGE_LOG_SCHEMA, max_files_per_trigger))
    probes = log_values_at_horizons(log, (0, 1, 2), start, end, known_through)
    writer = (
        probes.writeStream.outputMode("update")
        .foreachBatch(_apply(table_path))
        .option("checkpointLocation", checkpoint_path)
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)
    return writer.start()
