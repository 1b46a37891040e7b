"""Revision statistics: magnitude, direction, spread, seasonality, eras.

Every statistic is one grouped aggregation (partial aggregation before the
shuffle), keyed by whatever the caller groups on: a sector name, a series,
a supersector code or a state.  Means and standard deviations skip nulls;
standard deviations are the sample form and null for fewer than two values.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vintagelens.functions import month_name, quarter_label, series_supersector, state_code
from vintagelens.functions.columns import DEFAULT_ERAS, era_label, era_order
from vintagelens.operators.common import date_lit

R1, R2, P1, P2 = "revision_1month", "revision_2month", "revision_1month_pct", "revision_2month_pct"


def share(cond: Column) -> Column:
    """Percent of all rows of the group (nulls and zeros in the denominator)."""
    return F.try_divide(F.count_if(cond) * F.lit(100.0), F.count(F.lit(1)))


def mean_abs(c: str) -> Column:
    return F.avg(F.abs(F.col(c)))


# ---------------------------------------------------------------- summaries


def sector_summary(rows: DataFrame, name_col: str = "industry_name", total_name: str | None = None,
                   digits: int | None = 2) -> DataFrame:
    """Per-sector size and one- and two-month revision statistics.

    Rounded half away from zero to ``digits`` places (``None`` keeps full
    precision).  Ordered with ``total_name`` first, then by name.
    """
    measures = (("1M", R1), ("2M", R2), ("1M_Pct", P1), ("2M_Pct", P2))
    aggs = [F.count(F.lit(1)).alias("N_Observations"), F.avg("estimate_t").alias("Avg_Employment_T")]
    for h, c in measures:
        aggs += [
            F.avg(c).alias(f"Avg_Revision_{h}"),
            F.stddev_samp(c).alias(f"StdDev_Revision_{h}"),
            mean_abs(c).alias(f"Avg_AbsRevision_{h}"),
        ]
    out = rows.where(F.col(name_col).isNotNull()).groupBy(F.col(name_col).alias("Sector")).agg(*aggs)
    if digits is not None:
        out = out.select(
            "Sector", "N_Observations", *[F.round(c, digits).alias(c) for c in out.columns[2:]]
        )
    return sector_summary_order(out, total_name)


def sector_summary_order(summary: DataFrame, total_name: str | None) -> DataFrame:
    """Total row first, then sectors by name."""
    first = F.when(F.col("Sector") == F.lit(total_name), 0).otherwise(1) if total_name else F.lit(1)
    return summary.orderBy(first, "Sector")


def series_revision_stats(rev: DataFrame) -> DataFrame:
    """The summary statistics for every series, unrounded."""
    aggs = [F.count(F.lit(1)).alias("n_obs"), F.avg("estimate_t").alias("avg_estimate_t")]
    for h, c in (("1m", R1), ("2m", R2), ("1m_pct", P1), ("2m_pct", P2)):
        aggs += [F.avg(c).alias(f"avg_{h}"), F.stddev_samp(c).alias(f"std_{h}"), mean_abs(c).alias(f"avg_abs_{h}")]
    aggs.append(share(F.col(R1) > 0).alias("pct_upward"))
    return rev.groupBy("series_id").agg(*aggs)


def headline_summary(rows: DataFrame) -> DataFrame:
    """One row: mean absolute first revision, its spread, share revised up
    and largest absolute revision."""
    return rows.agg(
        mean_abs(R1).alias("mean_abs_revision"),
        F.stddev_samp(R1).alias("std_revision"),
        share(F.col(R1) > 0).alias("pct_upward"),
        F.max(F.abs(R1)).alias("max_abs_revision"),
        F.count(F.lit(1)).alias("n_rows"),
    )


def pooled_summary(rows: DataFrame) -> DataFrame:
    """One row over pooled industries: first-revision percentages."""
    return rows.agg(
        mean_abs(P1).alias("mean_abs_revision"),
        F.stddev_samp(P1).alias("std_revision"),
        share(F.col(P1) > 0).alias("pct_upward"),
        F.count(F.lit(1)).alias("n_rows"),
        F.countDistinct("industry_name").alias("n_industries"),
    )


def horizon_magnitude(rows: DataFrame) -> DataFrame:
    """Mean absolute one- and two-month revisions, each over its own rows."""
    return rows.agg(
        mean_abs(R1).alias("avg_abs_1m"),
        mean_abs(R2).alias("avg_abs_2m"),
        F.count(R1).alias("n_1m"),
        F.count(R2).alias("n_2m"),
    )


def annual_revisions(rows: DataFrame, by: Sequence[str] = (), count_rows: bool = False) -> DataFrame:
    """Mean and mean absolute first revision per calendar year.

    ``n_months`` counts non-null revisions, or all rows with ``count_rows``.
    """
    n = F.count(F.lit(1)) if count_rows else F.count(R1)
    return rows.groupBy(*by, F.year("obs_date").alias("year")).agg(
        F.avg(R1).alias("mean_revision"), mean_abs(R1).alias("avg_abs_revision"), n.alias("n_months")
    )


# ------------------------------------------------------- per-group measures


def net_revision(rows: DataFrame, by: str = "industry_name", with_count: bool = True) -> DataFrame:
    """Mean signed first-revision percentage per group, and its sign."""
    aggs = [F.avg(P1).alias("mean_revision")] + ([F.count(F.lit(1)).alias("n_rows")] if with_count else [])
    out = rows.where(F.col(by).isNotNull()).groupBy(by).agg(*aggs)
    cols = [by, "mean_revision", flag_negative("mean_revision").alias("is_negative")]
    return out.select(*cols, *(["n_rows"] if with_count else []))


def flag_negative(c: str) -> Column:
    """True only for a negative value; zero and null are not negative."""
    return F.coalesce(F.col(c) < 0, F.lit(False))


def revision_magnitude(rows: DataFrame, by: str = "industry_name", with_count: bool = True) -> DataFrame:
    """Mean absolute first-revision percentage per group."""
    aggs = [mean_abs(P1).alias("avg_abs_revision")] + ([F.count(P1).alias("n_values")] if with_count else [])
    return rows.where(F.col(by).isNotNull()).groupBy(by).agg(*aggs)


def directional_bias(rows: DataFrame, by: str = "industry_name", with_count: bool = False) -> DataFrame:
    """Shares of rows revised up and down, and net bias against an even split."""
    aggs = [share(F.col(P1) > 0).alias("pct_upward"), share(F.col(P1) < 0).alias("pct_downward")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_rows"))
    out = rows.where(F.col(by).isNotNull()).groupBy(by).agg(*aggs)
    extra = ["n_rows"] if with_count else []
    return out.select(by, "pct_upward", "pct_downward", (F.col("pct_upward") - 50).alias("net_bias"), *extra)


def sector_horizon_magnitude(rows: DataFrame, by: str = "industry_name") -> DataFrame:
    """Per group mean absolute one- and two-month percentages, plus the
    unweighted mean of those per-group values (each group counts once)."""
    per = rows.where(F.col(by).isNotNull()).groupBy(by).agg(
        mean_abs(P1).alias("avg_abs_1m_pct"), mean_abs(P2).alias("avg_abs_2m_pct")
    )
    everyone = Window.partitionBy()
    return per.select(
        by,
        "avg_abs_1m_pct",
        "avg_abs_2m_pct",
        F.avg("avg_abs_1m_pct").over(everyone).alias("overall_1m_pct"),
        F.avg("avg_abs_2m_pct").over(everyone).alias("overall_2m_pct"),
    )


def size_vs_volatility(rows: DataFrame, by: str = "industry_name") -> DataFrame:
    """Average initial estimate against the spread of first-revision percentages."""
    return rows.where(F.col(by).isNotNull()).groupBy(by).agg(
        F.avg("estimate_t").alias("avg_employment"), F.stddev_samp(P1).alias("std_revision")
    )


def quarterly_revisions(rows: DataFrame, by: str = "industry_name") -> DataFrame:
    """Mean first-revision percentage per group and calendar quarter."""
    q = F.trunc("obs_date", "quarter")
    return (
        rows.where(F.col(by).isNotNull())
        .groupBy(by, q.alias("quarter_start"))
        .agg(F.avg(P1).alias("mean_revision"))
        .select(by, "quarter_start", quarter_label("quarter_start").alias("quarter_label"), "mean_revision")
    )


def monthly_seasonality(rows: DataFrame) -> DataFrame:
    """Pooled mean absolute first-revision percentage per calendar month,
    the unweighted mean over months, and the months strictly above it."""
    per = rows.groupBy(F.month("obs_date").alias("month")).agg(mean_abs(P1).alias("avg_abs_revision"))
    overall = F.avg("avg_abs_revision").over(Window.partitionBy())
    return per.select(
        F.col("month").cast("int"),
        month_name("month").alias("month_name"),
        "avg_abs_revision",
        overall.alias("overall"),
        F.coalesce(F.col("avg_abs_revision") > overall, F.lit(False)).alias("above_average"),
    )


def monthly_contributions(rows: DataFrame, top_n: int = 10, by: str = "industry_name",
                          value: str = R1) -> DataFrame:
    """Per calendar month, summed mean revisions of the ``top_n`` groups by
    typical size (mean absolute monthly mean); the rest become ``Other``.
    Every month 1-12 appears for every label, with 0 where nothing adds up."""
    cells = rows.where(F.col(by).isNotNull()).groupBy(F.month("obs_date").alias("month"), by).agg(
        F.avg(value).alias("cell_mean")
    )
    scores = cells.groupBy(by).agg(F.avg(F.abs("cell_mean")).alias("score"))
    top = scores.orderBy(F.col("score").desc_nulls_last(), F.col(by).asc()).limit(top_n).select(
        by, F.lit(True).alias("_top")
    )
    labelled = cells.join(F.broadcast(top), by, "left").select(
        "month", F.when(F.col("_top"), F.col(by)).otherwise(F.lit("Other")).alias("label"), "cell_mean"
    )
    sums = labelled.groupBy("month", "label").agg(F.sum("cell_mean").alias("contribution"))
    spine = labelled.select("label").distinct().select(
        F.explode(F.sequence(F.lit(1), F.lit(12))).alias("month"), "label"
    )
    return spine.join(sums, ["month", "label"], "left").select(
        F.col("month").cast("int"),
        month_name("month").alias("month_name"),
        "label",
        F.coalesce("contribution", F.lit(0.0)).alias("contribution"),
    )


def era_comparison(rows: DataFrame, eras=DEFAULT_ERAS, by: Sequence[str] = (), with_count: bool = True) -> DataFrame:
    """Magnitude and spread of first-revision percentages per era."""
    aggs = [mean_abs(P1).alias("avg_abs_revision"), F.stddev_samp(P1).alias("std_revision")]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("n_rows"))
    return rows.groupBy(
        *by, era_label("obs_date", eras).alias("era"), era_order("obs_date", eras).alias("era_order")
    ).agg(*aggs)


def era_ratios(stats: DataFrame, baseline: str = DEFAULT_ERAS[0][0], by: Sequence[str] = (),
               keep: Sequence[str] = ()) -> DataFrame:
    """Each era's magnitude and volatility as multiples of a baseline era."""
    w = Window.partitionBy(*by)
    is_base = F.col("era") == F.lit(baseline)

    def ratio(c: str) -> Column:
        base = F.max(F.when(is_base, F.col(c))).over(w)
        return F.try_divide(F.col(c), F.when(base != 0, base))

    return stats.select(
        *by, "era", "era_order", *keep, ratio("avg_abs_revision").alias("magnitude_ratio"),
        ratio("std_revision").alias("volatility_ratio"),
    )


def series_era_comparison(rev: DataFrame, eras=DEFAULT_ERAS) -> DataFrame:
    """Per series and era: magnitude, spread and ratios to its own baseline."""
    stats = era_comparison(rev, eras, by=["series_id"], with_count=False)
    ratios = era_ratios(stats, eras[0][0], by=["series_id"], keep=["avg_abs_revision", "std_revision"])
    return ratios.select(
        "series_id", "era", "avg_abs_revision", "std_revision", "magnitude_ratio", "volatility_ratio"
    )


def shock_multiplier(rows: DataFrame, start="2020-03-01", end="2021-06-30") -> DataFrame:
    """Mean absolute first-revision percentage inside a window against
    outside it; no row unless both sides have rows."""
    inside = F.col("obs_date").between(date_lit(start), date_lit(end))
    out = rows.agg(
        F.avg(F.when(inside, F.abs(P1))).alias("inside_avg_abs"),
        F.avg(F.when(~inside, F.abs(P1))).alias("outside_avg_abs"),
        F.count_if(inside).alias("inside_rows"),
        F.count_if(~inside).alias("outside_rows"),
    )
    return out.where((F.col("inside_rows") > 0) & (F.col("outside_rows") > 0)).select(
        "inside_avg_abs",
        "outside_avg_abs",
        F.when(F.col("outside_avg_abs") > 0, F.try_divide("inside_avg_abs", "outside_avg_abs")).alias("multiplier"),
        "inside_rows",
        "outside_rows",
    )


def subgroup_magnitude(rows: DataFrame, subgroup: str = "supersector_name") -> DataFrame:
    """Mean magnitude per industry, tagged by subgroup, with the unweighted
    mean over each subgroup's industries."""
    per = rows.where(F.col("industry_name").isNotNull()).groupBy(
        F.col(subgroup).alias("subgroup"), "industry_name"
    ).agg(mean_abs(P1).alias("avg_abs_revision"))
    return per.select(
        "subgroup",
        "industry_name",
        "avg_abs_revision",
        F.avg("avg_abs_revision").over(Window.partitionBy("subgroup")).alias("subgroup_mean"),
    )


def supersector_revision_stats(rev: DataFrame) -> DataFrame:
    """First-revision statistics pooled per supersector code of the series id."""
    tagged = rev.withColumn("supersector_code", series_supersector("series_id")).where(
        F.col("supersector_code").isNotNull()
    )
    return tagged.groupBy("supersector_code").agg(
        F.countDistinct("series_id").alias("n_series"),
        F.count(F.lit(1)).alias("n_rows"),
        mean_abs(P1).alias("avg_abs_1m_pct"),
        F.stddev_samp(P1).alias("std_1m_pct"),
        F.avg(R1).alias("avg_1m"),
        share(F.col(P1) > 0).alias("pct_upward"),
    )


def state_revision_stats(rev: DataFrame) -> DataFrame:
    """First-revision statistics of state and area series per state code."""
    tagged = rev.where(F.col("series_id").startswith("SMU")).withColumn("state_code", state_code("series_id"))
    return tagged.groupBy("state_code").agg(
        F.countDistinct("series_id").alias("n_series"),
        F.count(F.lit(1)).alias("n_rows"),
        mean_abs(P1).alias("avg_abs_1m_pct"),
        F.stddev_samp(P1).alias("std_1m_pct"),
        mean_abs(P2).alias("avg_abs_2m_pct"),
        F.count_if(F.col("estimate_t") == 0).alias("zero_base_rows"),
    )


def sector_total_reconciliation(broad: DataFrame, total_id: str = "PAYNSA", level: int = 2, digits: int = 6) -> DataFrame:
    """Per month: the headline total against the sum of its sectors, in first
    estimates and first revisions, and the sector that was revised most (ties:
    the smallest series id; null if none was revised)."""
    total, sector = F.col("series_id") == total_id, F.col("display_level") == level
    size = F.abs(R1)
    rows = broad.groupBy("obs_date").agg(
        F.count_if(sector).alias("n_sectors"),
        F.max(F.when(total, F.col("estimate_t"))).alias("total_estimate"),
        F.sum(F.when(sector, F.col("estimate_t"))).alias("sector_estimate"),
        F.max(F.when(total, F.col(R1))).alias("total_revision"),
        F.sum(F.when(sector, F.col(R1))).alias("sector_revision"),
        F.min_by("industry_name", F.when(sector & (size > 0), F.struct(-size, "series_id"))).alias("most_revised_sector"),
    )
    figure = lambda c: F.round(c, digits)
    return rows.select(
        "obs_date",
        "n_sectors",
        figure("total_estimate").alias("total_estimate"),
        figure("sector_estimate").alias("sector_estimate"),
        figure(F.col("total_estimate") - F.col("sector_estimate")).alias("estimate_gap"),
        figure("total_revision").alias("total_revision"),
        figure("sector_revision").alias("sector_revision"),
        figure(F.col("total_revision") - F.col("sector_revision")).alias("revision_gap"),
        "most_revised_sector",
    )


# ----------------------------------------------------------------- ranking


def top_k(stats: DataFrame, metric: str, k: int, name: str = "industry_name") -> DataFrame:
    """The ``k`` groups with the largest metric (nulls last, ties by name),
    ranked 1..k.  A distributed take-ordered: each task keeps k rows."""
    order = [F.col(metric).desc_nulls_last(), F.col(name).asc()]
    top = stats.orderBy(*order).limit(k)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), name, metric)


def top_k_per_group(stats: DataFrame, group: str, metric: str, k: int, name: str = "series_id") -> DataFrame:
    """The ``k`` rows with the largest metric within each group (ties by
    name), ranked 1..k.  The rank filter lets Spark cut each group to k rows
    before the shuffle."""
    w = Window.partitionBy(group).orderBy(F.col(metric).desc(), F.col(name).asc())
    ranked = stats.where(F.col(metric).isNotNull()).withColumn("rank", F.row_number().over(w))
    return ranked.where(F.col("rank") <= k).select(group, F.col("rank").cast("int"), name, metric)


def top_volatile_series_by_supersector(rev: DataFrame, k: int = 10) -> DataFrame:
    """Within each supersector, the ``k`` series whose first-revision
    percentage varies most."""
    per_series = rev.groupBy("series_id").agg(F.stddev_samp(P1).alias("std_revision")).withColumn(
        "supersector_code", series_supersector("series_id")
    ).where(F.col("supersector_code").isNotNull())
    return top_k_per_group(per_series, "supersector_code", "std_revision", k, "series_id")
