"""Jobs: each reads the landed tables in one folder and returns its result.

Every job takes ``(spark, tables_dir)`` where ``tables_dir`` holds
``vintage_log.parquet``, ``api_responses.parquet`` and
``industry_lines.parquet``.  Jobs only wire inputs to operators; the logic
lives in :mod:`vintagelens.operators`, :mod:`vintagelens.plans` and
:mod:`vintagelens.streaming`.  Jobs that must persist tables write below the
shared folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelens.functions import series_supersector
from vintagelens.operators import arrivals, asof, changes, correlation, distributions, fit, quality, releases, revisions, stats, windows
from vintagelens.operators.hierarchy import TOTAL_INDUSTRY_NAME, TOTAL_SERIES_ID, expand_supersector
from vintagelens.operators.hierarchy import level_counts as _level_counts
from vintagelens.operators.planning import history_gaps as _history_gaps
from vintagelens.operators.planning import pending_snapshots as _pending_snapshots
from vintagelens.operators.planning import snapshot_log_agreement as _snapshot_log_agreement
from vintagelens.operators.planning import vintage_requests as _vintage_requests
from vintagelens.plans import datasets, revision_store, stored_report
from vintagelens.session import open_partition_files, scratch_path, shared_dir
from vintagelens.sources import api_responses as responses_src
from vintagelens.sources import classification, vintage_log
from vintagelens.sources.tables import write_csv

# Parameters of the standard drill-down and of the windows used by reports.
DETAIL_CODE = "30"
DETAIL_LEVEL = 4
SHOCK_WINDOW = ("2020-03-01", "2021-06-30")


# ------------------------------------------------------------------ inputs


def landed_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version rows as they landed, invalid ones included."""
    return vintage_log.read_vintage_log(spark, f"{tables_dir}/vintage_log.parquet")


def log_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Version rows that every analysis works on."""
    return vintage_log.read_valid_versions(spark, f"{tables_dir}/vintage_log.parquet")


def responses_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    return responses_src.read_api_responses(spark, f"{tables_dir}/api_responses.parquet")


def universe_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    lines = classification.read_industry_lines(spark, f"{tables_dir}/industry_lines.parquet")
    return classification.industry_universe(lines)


def _revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.build_revision_table(log_table(spark, tables_dir))


def _headline(spark: SparkSession, tables_dir: str) -> DataFrame:
    # The series filter is pushed into the Parquet scan.
    log = log_table(spark, tables_dir).where(F.col("series_id") == F.lit(TOTAL_SERIES_ID))
    return revisions.build_revision_table(log)


def _broad(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datasets.broad_revision_dataset(log_table(spark, tables_dir), universe_table(spark, tables_dir))


def _sectors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datasets.sector_rows(_broad(spark, tables_dir))


def _detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return datasets.detailed_revision_dataset(
        log_table(spark, tables_dir), universe_table(spark, tables_dir), DETAIL_CODE, DETAIL_LEVEL
    )


def _named_detail(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _detail(spark, tables_dir).where(F.col("industry_name").isNotNull())


# ---------------------------------------------------------- landing inputs


def ingest_vintage_log(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Land version rows into the clean versions table (and a quarantine)."""
    base = scratch_path(spark, "versions")
    return vintage_log.land_vintage_log(landed_log(spark, tables_dir), f"{base}/versions", f"{base}/quarantine")


def ingest_api_responses(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Flatten service responses into clean snapshots (plus failures and
    per-response reject counts)."""
    base = scratch_path(spark, "snapshots")
    return responses_src.land_api_responses(
        responses_table(spark, tables_dir), f"{base}/snapshots", f"{base}/failures", f"{base}/rejects"
    )


def load_industry_universe(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse the classification into the industry dimension and store it."""
    path = scratch_path(spark, "universe")
    classification.write_universe(universe_table(spark, tables_dir), path)
    return spark.read.parquet(path).select(*classification.UNIVERSE_COLUMNS)


def level_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    universe = universe_table(spark, tables_dir)
    return _level_counts(universe, expand_supersector(spark, DETAIL_CODE))


# ------------------------------------------------------------- as-of reads


def snapshot_as_of(spark: SparkSession, tables_dir: str) -> DataFrame:
    return asof.snapshot_as_of(log_table(spark, tables_dir), "2019-08-20")


def vintage_panel(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The vintage matrix, written partitioned by as-of date."""
    panel = asof.vintage_panel_by_year(log_table(spark, tables_dir), "2012-02-07", "2025-09-07")
    path = scratch_path(spark, "vintage-panel")
    with open_partition_files(spark, 200):  # there are 164 dates
        panel.write.mode("overwrite").partitionBy("as_of_date").parquet(path)
    return spark.read.schema(panel.schema).parquet(path).select(*panel.columns)


def vintage_requests(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _vintage_requests(log_table(spark, tables_dir))


def pending_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _pending_snapshots(responses_table(spark, tables_dir))


def snapshot_log_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    return _snapshot_log_agreement(responses_table(spark, tables_dir), log_table(spark, tables_dir))


# ---------------------------------------------------------- revision tables


def build_revision_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The revision table of every series, written partitioned by series
    bucket so that a restart rebuilds only unfinished series."""
    return revision_store.write_revision_table(log_table(spark, tables_dir), f"{shared_dir(spark)}/vintagelens/revision-runs")


def snapshot_revision_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    snaps = responses_src.clean_snapshots(responses_table(spark, tables_dir))
    return revisions.snapshot_revision_table(snaps)


def revisions_at_horizons(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.revisions_at_horizons(log_table(spark, tables_dir), (0, 1, 2, 12))


def missing_initial_estimates(spark: SparkSession, tables_dir: str) -> DataFrame:
    return revisions.missing_initial_estimates(log_table(spark, tables_dir))


def broad_revision_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Broad dataset stored as Parquet and exported as CSV."""
    return datasets.write_dataset(_broad(spark, tables_dir), scratch_path(spark, "broad"), "broad_revisions")


def detailed_revision_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Drill-down dataset stored as Parquet and exported as CSV named by
    level, code and supersector name, with its per-level industry counts."""
    folder = scratch_path(spark, "detail")
    name = datasets.detail_file_name(DETAIL_CODE, DETAIL_LEVEL, dict(classification.SUPERSECTOR_NAMES).get(DETAIL_CODE))
    level_counts(spark, tables_dir).write.mode("overwrite").parquet(f"{folder}/level_counts")
    return datasets.write_dataset(_detail(spark, tables_dir), folder, name)


def coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    universe = universe_table(spark, tables_dir)
    broad = datasets.broad_revision_dataset(log_table(spark, tables_dir), universe)
    return datasets.coverage(broad, datasets.requested_broad_series(universe))


def sector_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per-sector summary (rounded), also written as one CSV file with the
    total first and then sectors by name."""
    summary = stats.sector_summary(_broad(spark, tables_dir), total_name=TOTAL_INDUSTRY_NAME, digits=2)
    path = scratch_path(spark, "sector-summary")
    summary.write.mode("overwrite").parquet(path)
    stored = spark.read.parquet(path)
    ordered = stats.sector_summary_order(stored, TOTAL_INDUSTRY_NAME)
    write_csv(ordered.coalesce(1), f"{path}-csv")
    return ordered


# -------------------------------------------------------- every-series stats


def series_revision_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.series_revision_stats(_revisions(spark, tables_dir))


def series_directional_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.directional_bias(_revisions(spark, tables_dir), by="series_id", with_count=True)


def series_rolling_magnitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.rolling_magnitude(_revisions(spark, tables_dir), by=("series_id",))


def series_annual_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = stats.annual_revisions(_revisions(spark, tables_dir), by=("series_id",), count_rows=True)
    return out.select("series_id", F.col("year").cast("int"), "mean_revision", "avg_abs_revision", "n_months")


def series_era_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.series_era_comparison(_revisions(spark, tables_dir))


def approx_revision_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    rev = _revisions(spark, tables_dir).select(
        F.year("obs_date").cast("int").alias("year"), F.abs("revision_1month_pct").alias("abs_pct")
    )
    return distributions.approx_quantiles(rev, "abs_pct", ["year"], (0.5, 0.9, 0.98))


def series_correlation_within_supersector(spark: SparkSession, tables_dir: str) -> DataFrame:
    # Block sizes come from a scan of the series_id column alone.
    counts = correlation.series_per_supersector(log_table(spark, tables_dir).select("series_id"))
    return correlation.series_correlation_within_supersector(_revisions(spark, tables_dir), series_counts=counts)


def supersector_revision_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.supersector_revision_stats(_revisions(spark, tables_dir))


def state_revision_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    log = log_table(spark, tables_dir).where(F.col("series_id").startswith("SMU"))
    return stats.state_revision_stats(revisions.build_revision_table(log))


def top_volatile_series_by_supersector(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.top_volatile_series_by_supersector(_revisions(spark, tables_dir), 10)


# ---------------------------------------------------------- headline total


def annual_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = stats.annual_revisions(_headline(spark, tables_dir))
    return out.select(F.col("year").cast("int"), "mean_revision", "avg_abs_revision", "n_months")


def horizon_magnitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.horizon_magnitude(_headline(spark, tables_dir))


def revision_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = distributions.histogram(_headline(spark, tables_dir), "revision_1month", ["series_id"], 30)
    return hist.drop("series_id")


def trimmed_histogram(spark: SparkSession, tables_dir: str) -> DataFrame:
    hist = distributions.trimmed_histogram(_headline(spark, tables_dir), "revision_1month", ["series_id"], 0.98, 30)
    return hist.drop("series_id")


def rolling_magnitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = windows.rolling_magnitude(_headline(spark, tables_dir), with_pct=False)
    return out.select("obs_date", "revision_1month", "rolling_abs")


def rolling_magnitude_pct(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = windows.rolling_magnitude(_headline(spark, tables_dir))
    return out.select("obs_date", "revision_pct", "rolling_abs_pct")


def headline_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.headline_summary(_headline(spark, tables_dir))


# ------------------------------------------------------------ broad sectors


def cumulative_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.cumulative_revisions(_broad(spark, tables_dir))


def revision_timeline(spark: SparkSession, tables_dir: str) -> DataFrame:
    return windows.revision_timeline(_broad(spark, tables_dir))


def net_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.net_revision(_sectors(spark, tables_dir))


def revision_magnitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.revision_magnitude(_sectors(spark, tables_dir))


def sector_horizon_magnitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.sector_horizon_magnitude(_sectors(spark, tables_dir))


def size_vs_volatility(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.size_vs_volatility(_sectors(spark, tables_dir))


def power_law_fit(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit.power_law_fit(size_vs_volatility(spark, tables_dir))


def power_law_curve(spark: SparkSession, tables_dir: str) -> DataFrame:
    return fit.power_law_curve(size_vs_volatility(spark, tables_dir))


def revision_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.revision_matrix(_sectors(spark, tables_dir))


def sector_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.sector_correlation(revision_matrix(spark, tables_dir))


def quarterly_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.quarterly_revisions(_sectors(spark, tables_dir))


def clip_to_percentiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = distributions.clip_to_percentiles(quarterly_revisions(spark, tables_dir))
    return out.select("industry_name", "quarter_start", "mean_revision", "clipped", "p05", "p95")


def monthly_seasonality(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.monthly_seasonality(_sectors(spark, tables_dir))


def monthly_contributions(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.monthly_contributions(_sectors(spark, tables_dir), top_n=10)


def era_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = stats.era_comparison(_sectors(spark, tables_dir))
    return out.select("era", F.col("era_order").cast("int"), "avg_abs_revision", "std_revision", "n_rows")


def era_ratios(spark: SparkSession, tables_dir: str) -> DataFrame:
    out = stats.era_ratios(era_comparison(spark, tables_dir))
    return out.select("era", F.col("era_order").cast("int"), "magnitude_ratio", "volatility_ratio")


def directional_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.directional_bias(_sectors(spark, tables_dir))


def top_volatile(spark: SparkSession, tables_dir: str) -> DataFrame:
    per = stats.size_vs_volatility(_sectors(spark, tables_dir)).select("industry_name", "std_revision")
    return stats.top_k(per, "std_revision", 3)


def top_magnitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    per = stats.revision_magnitude(_sectors(spark, tables_dir), with_count=False)
    return stats.top_k(per, "avg_abs_revision", 3)


# ---------------------------------------------------------- detail drill-down


def detail_net_revision(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.net_revision(_named_detail(spark, tables_dir), with_count=False)


def detail_revision_magnitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.revision_magnitude(_named_detail(spark, tables_dir), with_count=False)


def detail_directional_bias(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.directional_bias(_named_detail(spark, tables_dir))


def detail_top_magnitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    per = stats.revision_magnitude(_named_detail(spark, tables_dir), with_count=False)
    return stats.top_k(per, "avg_abs_revision", 3)


def pooled_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.pooled_summary(_detail(spark, tables_dir))


def shock_multiplier(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.shock_multiplier(_detail(spark, tables_dir), *SHOCK_WINDOW)


def subgroup_magnitude(spark: SparkSession, tables_dir: str) -> DataFrame:
    return stats.subgroup_magnitude(_named_detail(spark, tables_dir))


# ---------------------------------------------------------------- arrivals


def load_delays(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Days from a version's public date to its landing, per series group."""
    return arrivals.load_delay_distribution(landed_log(spark, tables_dir))


def combined_revision_dataset(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The broad and the detailed dataset as one table, matched by column name."""
    return _broad(spark, tables_dir).unionByName(_detail(spark, tables_dir), allowMissingColumns=True)


def series_peer_correlation(spark: SparkSession, tables_dir: str) -> DataFrame:
    return correlation.series_peer_correlation(_revisions(spark, tables_dir))


def value_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Validity periods of every published value, written as a table."""
    periods = vintage_log.value_periods(vintage_log.ingest_vintage_log(log_table(spark, tables_dir)))
    path = scratch_path(spark, "value-periods")
    periods.write.parquet(path)
    return spark.read.schema(periods.schema).parquet(path)


def release_calendar(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Release days per series, and which months lose their first estimate."""
    return releases.release_calendar(vintage_log.ingest_vintage_log(log_table(spark, tables_dir)))


def benchmark_restatements(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each February benchmark changed in older months."""
    return releases.benchmark_restatements(vintage_log.ingest_vintage_log(log_table(spark, tables_dir)))


# ------------------------------------------- changes, audits and backtests


def changes_between_dates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What a user who last looked before the 2019 restatement has to update."""
    return asof.changes_between(log_table(spark, tables_dir), "2019-08-07", "2019-09-07")


def reported_change_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Monthly gains and losses as first reported and as revised."""
    return changes.reported_change_revisions(log_table(spark, tables_dir))


def release_bulletin(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What each monthly release said of every series."""
    return changes.release_bulletin(log_table(spark, tables_dir))


def revision_sources(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What has moved each first estimate up to now."""
    return changes.revision_sources(log_table(spark, tables_dir))


def past_run_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimates of a run in mid-2021 that late deliveries have changed since."""
    return changes.past_run_audit(log_table(spark, tables_dir), "2021-07-01 00:00:00", "2021-06-30")


def series_quality_audit(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Gaps, withdrawals, invalid rows and contradictions per series."""
    return quality.series_quality_audit(landed_log(spark, tables_dir))


def sector_total_reconciliation(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether the sectors add up to the headline total, month by month."""
    return stats.sector_total_reconciliation(_broad(spark, tables_dir))


def bias_correction_backtest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Whether a series' own recent revisions would have improved its first estimates."""
    return windows.bias_correction_backtest(revision_store.bucketed_revisions(_revisions(spark, tables_dir)))


def volatility_for_size(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Series that are revised more erratically than others of their size."""
    series = stats.series_revision_stats(_revisions(spark, tables_dir)).where("avg_estimate_t > 0 and std_1m_pct is not null")
    series = series.withColumn("supersector_code", series_supersector("series_id")).where(F.col("supersector_code").isNotNull())
    path = scratch_path(spark, "series-sizes")
    series.select("series_id", "supersector_code", F.col("avg_estimate_t").alias("avg_employment"), F.col("std_1m_pct").alias("std_revision")).write.parquet(path)
    return fit.volatility_for_size(spark.read.parquet(path))


def extreme_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First revisions above the 98th percentile of their supersector, to look at one by one."""
    rows = _revisions(spark, tables_dir).withColumn("supersector_code", series_supersector("series_id"))
    path = scratch_path(spark, "revisions-by-supersector")
    rows.select("series_id", "obs_date", "supersector_code", "revision_1month", "revision_1month_pct").write.parquet(path)
    found = distributions.extreme_values(spark.read.parquet(path), "revision_1month_pct", "supersector_code")
    return found.select("series_id", "obs_date", "supersector_code", "revision_1month", "revision_1month_pct", "threshold")


def wide_revision_matrix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """First revisions by month, with a column for each supersector of the classification."""
    named = _sectors(spark, tables_dir).withColumn("industry_name", F.col("supersector_name"))
    names = [name for _, name in classification.SUPERSECTOR_NAMES]
    return correlation.wide_revision_matrix(correlation.revision_matrix(named), names)


def history_gaps(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Months that must still be requested before responses hold the full history."""
    return _history_gaps(responses_table(spark, tables_dir))


def log_from_snapshots(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A version log rebuilt from responses, written as a table."""
    history = responses_src.version_history(responses_table(spark, tables_dir))
    path = scratch_path(spark, "version-history")
    history.write.parquet(path)
    return spark.read.schema(history.schema).parquet(path)


def report_from_stored_revisions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Export both revision datasets as CSV, then report from these files alone."""
    folder = scratch_path(spark, "stored-report")
    write_csv(_broad(spark, tables_dir), f"{folder}/csv/broad")
    write_csv(_detail(spark, tables_dir), f"{folder}/csv/detail")
    return stored_report.report_from_stored_revisions(spark, f"{folder}/csv/broad", f"{folder}/csv/detail", folder)
