"""Fetch planning and reconciliation of landed snapshots.

The probe dates a month needs are a function of the month, so a fetch plan is
a generator over the log, and gaps are found with anti-joins on the request
key (series, as-of date).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagelens.functions import probe_date
from vintagelens.operators.asof import values_known_on
from vintagelens.operators.common import as_date, date_lit
from vintagelens.operators.revisions import DEFAULT_END, DEFAULT_PROBE_DAY, DEFAULT_START
from vintagelens.sources.api_responses import clean_snapshots, counted_responses, is_success, observation_elements


def vintage_requests(
    log: DataFrame, start=DEFAULT_START, end=DEFAULT_END, day: int = DEFAULT_PROBE_DAY, horizons=(0, 1, 2)
) -> DataFrame:
    """Distinct probe dates per series with the sorted months each serves,
    and the observation window to request (first month - 3 months to last
    month + 4 months).  Months are gathered as sets, which collapse repeats
    before the shuffle; a date serves at most ``len(horizons)`` months."""
    s, e = as_date(start), as_date(end)
    if s > e:
        raise ValueError(f"start {start} is after end {end}")
    months = log.where(F.col("obs_date").between(date_lit(s), date_lit(e))).select("series_id", "obs_date")
    probes = F.array(*[probe_date("obs_date", k, day) for k in horizons])
    plan = months.select("series_id", "obs_date", F.explode(probes).alias("vintage_date"))
    grouped = plan.groupBy("series_id", "vintage_date").agg(F.array_sort(F.collect_set("obs_date")).alias("months"))
    first_month = F.trunc(date_lit(s), "month")
    last_month = F.trunc(date_lit(e), "month")
    return grouped.select(
        "series_id",
        "vintage_date",
        "months",
        F.size("months").cast("int").alias("n_months"),
        F.add_months(first_month, -3).alias("obs_start"),
        F.add_months(last_month, 4).alias("obs_end"),
    )


def pending_snapshots(
    responses: DataFrame, first_probe="2012-02-07", last_probe="2025-09-07"
) -> DataFrame:
    """Planned (series, as-of date) pairs without a successful response:
    ``failed`` when every landed attempt failed, ``pending`` when none landed.
    The plan is every series seen in the responses at every monthly probe."""
    per_request = responses.groupBy("series_id", "vintage_date").agg(
        F.count(F.lit(1)).alias("attempts"),
        F.count_if(F.col("http_status") == 200).alias("successes"),
        F.max_by("http_status", F.struct("fetched_at", "response_id")).alias("last_status"),
    )
    plan = responses.select("series_id").distinct().select(
        "series_id",
        F.explode(F.sequence(date_lit(first_probe), date_lit(last_probe), F.expr("INTERVAL 1 MONTH"))).alias(
            "vintage_date"
        ),
    )
    joined = plan.join(per_request, ["series_id", "vintage_date"], "left")
    return joined.where(F.coalesce("successes", F.lit(0)) == 0).select(
        "series_id",
        "vintage_date",
        F.when(F.col("attempts") > 0, F.lit("failed")).otherwise(F.lit("pending")).alias("state"),
        F.coalesce("attempts", F.lit(0)).cast("long").alias("attempts"),
        F.col("last_status").cast("int"),
    )


def history_gaps(
    responses: DataFrame, first_month="2011-10-01", first_probe="2012-02-07", last_probe="2025-09-07"
) -> DataFrame:
    """Unbroken runs of months that no successful response covers, per series
    and as-of date, up to the month before the as-of date.

    Each response covers the months whose 1st lies in the range it asked for, so
    two halves cover the whole. Ranges are walked in order of their start, with
    one empty range behind the last wanted month to close the final gap."""
    number = lambda day: F.year(day) * 12 + F.month(day) - 1
    month = lambda n: F.make_date(F.floor(n / 12).cast("int"), (n % 12 + 1).cast("int"), F.lit(1))
    first, end = number(date_lit(first_month)), number(F.col("vintage_date"))
    day = as_date(first_probe).day
    covered = responses.where(is_success() & F.col("vintage_date").between(date_lit(first_probe), date_lit(last_probe)) & (F.dayofmonth("vintage_date") == day))
    covered = covered.select(
        "series_id",
        "vintage_date",
        F.greatest(number(F.date_sub("obs_start", 1)) + 1, first).alias("low"),
        F.least(number(F.col("obs_end")), end - 1).alias("high"),
    ).where("low <= high").distinct()
    probes = F.sequence(date_lit(first_probe), date_lit(last_probe), F.expr("INTERVAL 1 MONTH"))
    plan = responses.select("series_id").distinct().select("series_id", F.explode(probes).alias("vintage_date"))
    ranges = covered.union(plan.select("series_id", "vintage_date", end, end))
    before = Window.partitionBy("series_id", "vintage_date").orderBy("low", "high").rowsBetween(Window.unboundedPreceding, -1)
    reached = F.coalesce(F.max("high").over(before), first - 1)
    return ranges.withColumn("gap", reached + 1).where("gap < low").select(
        "series_id", "vintage_date", month(F.col("gap")).alias("gap_start"), month(F.col("low") - 1).alias("gap_end"), (F.col("low") - F.col("gap")).alias("n_months")
    )


def snapshot_log_agreement(responses: DataFrame, log: DataFrame) -> DataFrame:
    """Every as-of value on which landed snapshots and the version log
    disagree: a value missing on one side, or two different numbers."""
    pairs = (
        observation_elements(counted_responses(responses))
        .where(F.col("obs_date").isNotNull())
        .select("series_id", "vintage_date", "obs_date")
        .distinct()
    )
    snaps = clean_snapshots(responses).withColumnRenamed("value", "snapshot_value")
    known = values_known_on(pairs, log)
    both = pairs.join(snaps, ["series_id", "vintage_date", "obs_date"], "left").join(
        known, ["series_id", "vintage_date", "obs_date"], "left"
    )
    sv, lv = F.col("snapshot_value"), F.col("log_value")
    kind = (
        F.when(sv.isNull() & lv.isNotNull(), F.lit("missing_in_snapshot"))
        .when(sv.isNotNull() & lv.isNull(), F.lit("missing_in_log"))
        .when(sv != lv, F.lit("value_differs"))
    )
    return both.select("series_id", "vintage_date", "obs_date", "snapshot_value", "log_value", kind.alias("kind")).where(
        F.col("kind").isNotNull()
    )
