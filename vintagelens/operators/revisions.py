"""Revision tables: each month's first estimate beside its later values.

A month's value is read at fixed probe dates: the 7th of the following month
(the first estimate) and one and two months after that.  Because the probe
dates are functions of the month itself, all of them are read in one
aggregation grouped by (series_id, obs_date): a single shuffle of the log,
with partial aggregation before it and no join against a date table.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelens.functions import pct_of, probe_date
from vintagelens.operators.common import as_date, date_lit
from vintagelens.sources.vintage_log import version_order

DEFAULT_START = "2012-01-01"
DEFAULT_END = "2025-07-31"
DEFAULT_KNOWN_THROUGH = "2025-09-30"
DEFAULT_PROBE_DAY = 7

REVISION_COLUMNS = [
    "series_id",
    "obs_date",
    "estimate_t",
    "estimate_t1",
    "estimate_t2",
    "vintage_t",
    "vintage_t1",
    "vintage_t2",
    "revision_1month",
    "revision_1month_pct",
    "revision_2month",
    "revision_2month_pct",
    "revision_t1_to_t2",
    "rev2_cum",
    "rev2_cum_pct",
    "rev2_incr",
    "rev2_incr_pct",
]


def _check_range(start, end) -> None:
    if as_date(start) > as_date(end):
        raise ValueError(f"start {start} is after end {end}")


def log_values_at_horizons(
    log: DataFrame,
    horizons: Sequence[int] = (0, 1, 2),
    start=DEFAULT_START,
    end=DEFAULT_END,
    known_through=DEFAULT_KNOWN_THROUGH,
    day: int = DEFAULT_PROBE_DAY,
) -> DataFrame:
    """Value of every series-month in [start, end] at each horizon's probe.

    Output columns: series_id, obs_date and ``value_<k>`` per horizon k.  The
    value at a probe is that of the latest version published on or before it
    (null when there is none or it was withdrawn); probes after
    ``known_through`` read null, so an unpublished revision never reads as
    "unchanged".  Repeated deliveries of a version are resolved by
    :func:`version_order`, inside the same aggregation.
    """
    _check_range(start, end)
    rs = F.col("realtime_start")
    last_probe = probe_date("obs_date", max(horizons), day)
    rows = log.where(F.col("obs_date").between(date_lit(start), date_lit(end))).where(rs <= last_probe)
    if known_through is not None:
        rows = rows.where(rs <= date_lit(known_through))
    aggs = []
    for k in horizons:
        probe = probe_date("obs_date", k, day)
        visible = rs <= probe
        if known_through is not None:
            visible = visible & (probe <= date_lit(known_through))
        aggs.append(F.max_by("value", F.when(visible, version_order())).alias(f"value_{k}"))
    return rows.groupBy("series_id", "obs_date").agg(*aggs)


def snapshot_values_at_horizons(
    snapshots: DataFrame,
    horizons: Sequence[int] = (0, 1, 2),
    start=DEFAULT_START,
    end=DEFAULT_END,
    day: int = DEFAULT_PROBE_DAY,
) -> DataFrame:
    """Like :func:`log_values_at_horizons` but from snapshots, which match
    only on the exact probe date: nothing is carried forward."""
    _check_range(start, end)
    vd = F.col("vintage_date")
    probes = [probe_date("obs_date", k, day) for k in horizons]
    on_probe = None
    for p in probes:
        on_probe = (vd == p) if on_probe is None else (on_probe | (vd == p))
    rows = snapshots.where(F.col("obs_date").between(date_lit(start), date_lit(end))).where(on_probe)
    aggs = [F.max(F.when(vd == p, F.col("value"))).alias(f"value_{k}") for k, p in zip(horizons, probes)]
    return rows.groupBy("series_id", "obs_date").agg(*aggs)


def revision_measures(aligned: DataFrame, day: int = DEFAULT_PROBE_DAY) -> DataFrame:
    """From (series_id, obs_date, value_0, value_1, value_2) to the 17-column
    revision table; months without a first estimate are dropped."""
    t, t1, t2 = F.col("value_0"), F.col("value_1"), F.col("value_2")
    r1 = t1 - t
    r2 = t2 - t1
    cum = t2 - t
    return aligned.where(t.isNotNull()).select(
        "series_id",
        "obs_date",
        t.alias("estimate_t"),
        t1.alias("estimate_t1"),
        t2.alias("estimate_t2"),
        F.when(t.isNotNull(), probe_date("obs_date", 0, day)).alias("vintage_t"),
        F.when(t1.isNotNull(), probe_date("obs_date", 1, day)).alias("vintage_t1"),
        F.when(t2.isNotNull(), probe_date("obs_date", 2, day)).alias("vintage_t2"),
        r1.alias("revision_1month"),
        pct_of(r1, t).alias("revision_1month_pct"),
        r2.alias("revision_2month"),
        pct_of(r2, t1).alias("revision_2month_pct"),
        r2.alias("revision_t1_to_t2"),
        cum.alias("rev2_cum"),
        pct_of(cum, t).alias("rev2_cum_pct"),
        r2.alias("rev2_incr"),
        pct_of(r2, t1).alias("rev2_incr_pct"),
    )


def build_revision_table(
    log: DataFrame,
    start=DEFAULT_START,
    end=DEFAULT_END,
    known_through=DEFAULT_KNOWN_THROUGH,
    day: int = DEFAULT_PROBE_DAY,
) -> DataFrame:
    """Revision table of every series in a version log."""
    aligned = log_values_at_horizons(log, (0, 1, 2), start, end, known_through, day)
    return revision_measures(aligned, day)


def snapshot_revision_table(
    snapshots: DataFrame, start=DEFAULT_START, end=DEFAULT_END, day: int = DEFAULT_PROBE_DAY
) -> DataFrame:
    """Revision table built from clean snapshots instead of the version log."""
    aligned = snapshot_values_at_horizons(snapshots, (0, 1, 2), start, end, day)
    return revision_measures(aligned, day)


def revisions_at_horizons(
    log: DataFrame,
    horizons: Sequence[int] = (0, 1, 2, 12),
    start=DEFAULT_START,
    end=DEFAULT_END,
    known_through=DEFAULT_KNOWN_THROUGH,
    day: int = DEFAULT_PROBE_DAY,
) -> DataFrame:
    """Long form: each month's value at every horizon and its change from the
    first estimate.  Months without a first estimate are left out."""
    hs = sorted(set(horizons) | {0})
    wide = log_values_at_horizons(log, hs, start, end, known_through, day).where(F.col("value_0").isNotNull())
    cells = F.array(
        *[F.struct(F.lit(k).alias("horizon"), F.col(f"value_{k}").alias("value")) for k in hs if k in horizons]
    )
    long = wide.select("series_id", "obs_date", "value_0", F.explode(cells).alias("c")).select(
        "series_id", "obs_date", "value_0", "c.horizon", "c.value"
    )
    diff = F.col("value") - F.col("value_0")
    return long.select(
        "series_id",
        "obs_date",
        F.col("horizon").cast("int"),
        "value",
        F.when(
            F.col("value").isNotNull(),
            F.date_add(F.add_months(F.col("obs_date"), F.col("horizon") + 1), day - 1),
        ).alias("vintage_date"),
        diff.alias("revision"),
        pct_of(diff, "value_0").alias("revision_pct"),
    )


def missing_initial_estimates(
    log: DataFrame,
    start=DEFAULT_START,
    end=DEFAULT_END,
    known_through=DEFAULT_KNOWN_THROUGH,
    day: int = DEFAULT_PROBE_DAY,
) -> DataFrame:
    """Series-months in range with versions but no first estimate, and why:
    ``late_first_release`` (first published after the first probe, with the
    delay in days) or ``withdrawn`` (the figure visible at the probe is a
    withdrawal)."""
    _check_range(start, end)
    rs = F.col("realtime_start")
    p0 = probe_date("obs_date", 0, day)
    visible = rs <= p0
    if known_through is not None:
        visible = visible & (p0 <= date_lit(known_through))
    per_month = (
        log.where(F.col("obs_date").between(date_lit(start), date_lit(end)))
        .groupBy("series_id", "obs_date")
        .agg(
            F.min(rs).alias("first_release"),
            F.max(F.when(visible, rs)).alias("_seen"),
            F.max_by("value", F.when(visible, version_order())).alias("_v0"),
        )
    )
    late = F.col("first_release") > p0
    return per_month.where(F.col("_v0").isNull()).select(
        "series_id",
        "obs_date",
        "first_release",
        F.when(late, F.lit("late_first_release"))
        .when(F.col("_seen").isNotNull(), F.lit("withdrawn"))
        .otherwise(F.lit("not_yet_probed"))
        .alias("reason"),
        F.when(late, F.datediff("first_release", p0)).cast("int").alias("days_late"),
    )
