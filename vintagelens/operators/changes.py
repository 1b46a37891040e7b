"""Figures as users first saw them: reported changes, bulletins, and what moved them since."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagelens.functions import probe_date
from vintagelens.operators.common import date_lit
from vintagelens.operators.revisions import (
    DEFAULT_END,
    DEFAULT_KNOWN_THROUGH,
    DEFAULT_PROBE_DAY,
    DEFAULT_START,
    log_values_at_horizons,
)
from vintagelens.sources.vintage_log import resolve_versions, version_order

#: Decimals of published figures and their sums; more is rounding noise.
DIGITS = 6


def _rounded(value: Column) -> Column:
    return F.round(value, DIGITS)


def reported_change_revisions(
    log: DataFrame, start=DEFAULT_START, end=DEFAULT_END, known_through=DEFAULT_KNOWN_THROUGH, day: int = DEFAULT_PROBE_DAY
) -> DataFrame:
    """Each month's change from the month before, as first reported and as
    known one and two months later, and whether its direction turned.

    Both months are read on the same date, so the month before is read one
    horizon later. It is taken from the neighbouring row if that is the month
    before; a month that was never published leaves the change null."""
    first = F.add_months(date_lit(start), -1)
    values = log_values_at_horizons(log.where(F.col("obs_date") >= first), (0, 1, 2, 3), "1900-01-01", end, known_through, day)
    history = Window.partitionBy("series_id").orderBy("obs_date")
    adjacent = F.lag("obs_date").over(history) == F.add_months("obs_date", -1)
    changes = [
        _rounded(F.col(f"value_{k}") - F.when(adjacent, F.lag(f"value_{k + 1}").over(history))).alias(name)
        for k, name in enumerate(("change_t", "change_t1", "change_t2"))
    ]
    rows = values.select("series_id", "obs_date", "value_0", *changes).where(F.col("value_0").isNotNull() & (F.col("obs_date") >= date_lit(start)))
    t, t1, t2 = F.col("change_t"), F.col("change_t1"), F.col("change_t2")
    return rows.select(
        "series_id",
        "obs_date",
        t,
        t1,
        t2,
        _rounded(t1 - t).alias("change_revision_1month"),
        _rounded(t2 - t1).alias("change_revision_2month"),
        _rounded(t2 - t).alias("change_revision_total"),
        F.when(t.isNotNull() & t2.isNotNull(), F.signum(t) * F.signum(t2) < 0).alias("turned"),
    )


def release_bulletin(log: DataFrame, first_month="2012-01-01", last_month="2025-08-01", day: int = DEFAULT_PROBE_DAY) -> DataFrame:
    """What each monthly release said of a series: the newest month's figure
    and change, and how the two months before it were revised since the release
    before.

    Each month's values at its three probes are handed to the three releases
    that speak of it, which are then put together in one aggregation."""
    earliest = F.add_months(date_lit(first_month), -2)
    values = log_values_at_horizons(log.where(F.col("obs_date") >= earliest), (0, 1, 2), "1900-01-01", last_month, None, day)
    parts = [
        F.struct(F.lit(k).alias("age"), F.col(f"value_{k}").alias("now"), (F.col(f"value_{k - 1}") if k else F.lit(None).cast("double")).alias("before"))
        for k in range(3)
    ]
    said = values.select("series_id", "obs_date", F.inline(F.array(*parts))).select("series_id", F.expr("add_months(obs_date, age)").alias("obs_date"), "age", "now", "before")
    said = said.where(F.col("obs_date").between(date_lit(first_month), date_lit(last_month)))
    at = lambda column, age: F.max(F.when(F.col("age") == age, F.col(column)))
    rows = said.groupBy("series_id", "obs_date").agg(
        at("now", 0).alias("new_estimate"),
        _rounded(at("now", 0) - at("now", 1)).alias("new_change"),
        _rounded(at("now", 1) - at("before", 1)).alias("revision_last"),
        _rounded(at("now", 2) - at("before", 2)).alias("revision_before_last"),
        F.count("now").alias("known"),
    )
    combined = _rounded(F.col("revision_last") + F.col("revision_before_last"))
    return rows.where("known > 0").select(
        "series_id", probe_date("obs_date", 0, day).alias("as_of_date"), "obs_date", "new_estimate", "new_change",
        "revision_last", "revision_before_last", combined.alias("revision_combined"),
    )


def revision_sources(
    log: DataFrame, start=DEFAULT_START, end=DEFAULT_END, known_through=DEFAULT_KNOWN_THROUGH, day: int = DEFAULT_PROBE_DAY
) -> DataFrame:
    """How far each first estimate has moved up to now, and through what.

    Versions after the first probe count as monthly revisions up to the third
    month after the one they describe, later ones as benchmarks if published in
    a February and as other restatements else. Each moves the figure from that
    of the last version that had one, so the three parts add up to the whole."""
    log = log.where(F.col("obs_date").between(date_lit(start), date_lit(end)) & (F.col("realtime_start") <= date_lit(known_through)))
    rs, p0 = F.col("realtime_start"), probe_date("obs_date", 0, day)
    before = Window.partitionBy("series_id", "obs_date").orderBy("realtime_start").rowsBetween(Window.unboundedPreceding, -1)
    moved = resolve_versions(log).withColumn("change", F.col("value") - F.last("value", ignorenulls=True).over(before))
    monthly, february = rs < F.add_months("obs_date", 4), F.month(rs) == 2
    part = lambda counts: _rounded(F.coalesce(F.sum(F.when((rs > p0) & counts, F.col("change"))), F.lit(0.0)))
    rows = moved.groupBy("series_id", "obs_date").agg(
        F.max_by("value", F.when(rs <= p0, rs)).alias("estimate_t"),
        F.max_by("value", F.when(F.col("value").isNotNull(), rs)).alias("latest_value"),
        part(monthly).alias("monthly_change"),
        part(~monthly & february).alias("benchmark_change"),
        part(~monthly & ~february).alias("other_change"),
    )
    return rows.where(F.col("estimate_t").isNotNull()).select(
        "series_id", "obs_date", "estimate_t", "latest_value", _rounded(F.col("latest_value") - F.col("estimate_t")).alias("total_change"),
        "monthly_change", "benchmark_change", "other_change",
    )


def past_run_audit(
    log: DataFrame, run_at: str, known_through, start=DEFAULT_START, end=DEFAULT_END, day: int = DEFAULT_PROBE_DAY
) -> DataFrame:
    """Estimates that a run at ``run_at`` (UTC) gave differently than one today.

    The old run saw only rows loaded before it. Both tables come from one
    aggregation, in which each probe picks among all rows and among those."""
    rs = F.col("realtime_start")
    loaded = F.unix_micros("loaded_at") < F.unix_micros(F.to_timestamp_ltz(F.lit(f"{run_at}+00:00")))
    picks = []
    for k in range(3):
        probe = probe_date("obs_date", k, day)
        visible = (rs <= probe) & (probe <= date_lit(known_through))
        picks.append(F.max_by("value", F.when(visible & loaded, version_order())).alias(f"seen_{k}"))
        picks.append(F.max_by("value", F.when(visible, version_order())).alias(f"now_{k}"))
    rows = log.where(F.col("obs_date").between(date_lit(start), date_lit(end)) & (rs <= date_lit(known_through)))
    rows = rows.groupBy("series_id", "obs_date").agg(*picks)
    # A month without a first estimate has no row in a revision table.
    names = ("t", "t1", "t2")
    old = [F.when(F.col("seen_0").isNotNull(), F.col(f"seen_{k}")).alias(f"old_{name}") for k, name in enumerate(names)]
    new = [F.when(F.col("now_0").isNotNull(), F.col(f"now_{k}")).alias(f"new_{name}") for k, name in enumerate(names)]
    same = [F.col(f"old_{name}").eqNullSafe(F.col(f"new_{name}")) for name in names]
    return rows.select("series_id", "obs_date", *old, *new).where(~(same[0] & same[1] & same[2]))
