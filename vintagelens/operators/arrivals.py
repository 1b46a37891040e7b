"""How late version rows reach the store after they became public.

Streaming jobs over the version log need a watermark: how long after a
version's public date its row may still arrive.  The delay distribution
answers that per series group.  Every landed row counts, redeliveries
included, because a redelivery is itself a late arrival.

The delay is counted in whole days (load date minus public date), so the
distribution has one row per group and distinct delay — a few thousand at
most, whatever the size of the log.  The counts are a plain aggregation with
map-side partial sums (a hot delay value collapses to one row per input
partition before the shuffle); the cumulative shares are a window over the
small aggregated result.  Exact percentiles come from the cumulative shares
without sorting the log.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagelens.operators.hierarchy import TOTAL_SERIES_ID


def series_group(series_id: F.Column | str) -> F.Column:
    """``headline`` for the total, ``national`` / ``state`` by id prefix,
    ``other`` for anything else."""
    sid = F.col(series_id) if isinstance(series_id, str) else series_id
    return (
        F.when(sid == TOTAL_SERIES_ID, F.lit("headline"))
        .when(sid.startswith("CEU"), F.lit("national"))
        .when(sid.startswith("SMU"), F.lit("state"))
        .otherwise(F.lit("other"))
    )


def load_delay_distribution(log: DataFrame) -> DataFrame:
    """Rows per (series_group, delay_days) with shares within the group.

    Rows without a series id, public date or load time are left out (no delay
    can be measured).  Columns: series_group, delay_days, rows, share,
    cumulative_rows, cumulative_share.
    """
    counts = (
        log.where(
            F.col("series_id").isNotNull() & F.col("realtime_start").isNotNull() & F.col("loaded_at").isNotNull()
        )
        .select(
            series_group("series_id").alias("series_group"),
            F.datediff(F.to_date("loaded_at"), F.col("realtime_start")).alias("delay_days"),
        )
        .groupBy("series_group", "delay_days")
        .agg(F.count(F.lit(1)).alias("rows"))
    )
    in_group = Window.partitionBy("series_group")
    running = in_group.orderBy("delay_days").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    total = F.sum("rows").over(in_group)
    cumulative = F.sum("rows").over(running)
    return counts.select(
        "series_group",
        "delay_days",
        "rows",
        (F.col("rows") / total).alias("share"),
        cumulative.alias("cumulative_rows"),
        (cumulative / total).alias("cumulative_share"),
    )
