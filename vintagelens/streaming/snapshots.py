"""Continuous ingest of service responses into the clean snapshot table.

The streaming aggregation keeps, per (series, as-of date), the winning
successful response (latest fetched, then largest id).  Each micro-batch
replaces the snapshot rows of the requests it touched with the flattened
winner, which also removes months the winner lacks.  Failed responses are
written per batch, so replaying a batch rewrites the same rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from vintagelens.functions import finite_number
from vintagelens.sources.api_responses import RESPONSE_SCHEMA, SNAPSHOT_COLUMNS, failed_responses, is_success
from vintagelens.session import ensure_checkpoint_dir
from vintagelens.streaming.merge import merge_into
from vintagelens.streaming.sources import stream_files


def winning_responses(responses: DataFrame) -> DataFrame:
    """Per (series_id, vintage_date): the observations of the counted response."""
    order = F.struct("fetched_at", "response_id")
    return (
        responses.where(is_success())
        .groupBy("series_id", "vintage_date")
        .agg(F.max_by("observations", order).alias("observations"))
    )


def flatten_winners(winners: DataFrame) -> DataFrame:
    """Snapshot rows of winning responses (last valid element per month)."""
    elements = winners.select("series_id", "vintage_date", F.posexplode("observations").alias("pos", "obs")).select(
        "series_id",
        "vintage_date",
        "pos",
        F.to_date(F.try_to_timestamp(F.col("obs.date"), F.lit("yyyy-MM-dd"))).alias("obs_date"),
        finite_number(F.col("obs.value")).alias("value"),
    )
    valid = elements.where(F.col("obs_date").isNotNull() & F.col("value").isNotNull())
    return valid.groupBy("series_id", "vintage_date", "obs_date").agg(F.max_by("value", "pos").alias("value"))


def _apply(table_path: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        # Computed once: the stateful plan behind the batch must not rerun.
        ensure_checkpoint_dir(batch.sparkSession)
        batch = batch.checkpoint()
        year = F.year("vintage_date").alias("vintage_year")
        rows = flatten_winners(batch).select(*SNAPSHOT_COLUMNS, year)
        merge_into(table_path, rows, ["series_id", "vintage_date"], "vintage_year",
                   touched_groups=batch.select("series_id", "vintage_date", year))

    return apply


def _failures(failures_path: str):
    def apply(batch: DataFrame, batch_id: int) -> None:
        (
            failed_responses(batch)
            .withColumn("batch_id", F.lit(batch_id))
            .write.mode("overwrite")
            .option("partitionOverwriteMode", "dynamic")
            .partitionBy("batch_id")
            .parquet(failures_path)
        )

    return apply


def start_snapshot_ingest(
    spark: SparkSession,
    source_path: str,
    table_path: str,
    failures_path: str,
    checkpoint_path: str,
    available_now: bool = False,
    processing_time: str = "1 minute",
    max_files_per_trigger: int | None = None,
) -> tuple[StreamingQuery, StreamingQuery]:
    """Start the snapshot stream and the failure stream; returns both."""
    responses = stream_files(spark, source_path, RESPONSE_SCHEMA, max_files_per_trigger)

    def configure(writer, name):
        writer = writer.option("checkpointLocation", f"{checkpoint_path}/{name}")
        return writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=processing_time)

    snaps = configure(
        winning_responses(responses).writeStream.outputMode("update").foreachBatch(_apply(table_path)), "snapshots"
    ).start()
    fails = configure(responses.writeStream.foreachBatch(_failures(failures_path)), "failures").start()
    return snaps, fails
