"""Every job with a reference SQL statement returns the same rows as it.

The reference statements are worded differently from the Spark plans (for
example as-of joins instead of conditional arg-max aggregation), so a shared
misreading is less likely to hide.
"""

from __future__ import annotations

import pytest

from tests.compare import assert_same_rows, duck_tables
from tests.conftest import tables
from vintagelens import jobs
from vintagelens.operators import arrivals_sql, asof_sql, changes_sql, revisions_sql, stats_sql
from vintagelens.plans import audits_sql, datasets_sql
from vintagelens.sources import landing_sql

SERIES_MONTH = ["series_id", "obs_date"]

CASES = [
    ("ingest_vintage_log", landing_sql.INGEST_VINTAGE_LOG, ["series_id", "obs_date", "realtime_start"]),
    ("ingest_api_responses", landing_sql.CLEAN_SNAPSHOTS, ["series_id", "vintage_date", "obs_date"]),
    ("load_industry_universe", landing_sql.INDUSTRY_UNIVERSE, ["industry_code"]),
    ("level_counts", datasets_sql.LEVEL_COUNTS, ["display_level"]),
    ("build_revision_table", revisions_sql.REVISION_TABLE, SERIES_MONTH),
    ("snapshot_revision_table", revisions_sql.SNAPSHOT_REVISION_TABLE, SERIES_MONTH),
    ("revisions_at_horizons", revisions_sql.REVISIONS_AT_HORIZONS, SERIES_MONTH + ["horizon"]),
    ("missing_initial_estimates", revisions_sql.MISSING_INITIAL_ESTIMATES, SERIES_MONTH),
    ("snapshot_as_of", asof_sql.SNAPSHOT_AS_OF, SERIES_MONTH),
    ("vintage_panel", asof_sql.VINTAGE_PANEL, ["series_id", "as_of_date", "obs_date"]),
    ("vintage_requests", asof_sql.VINTAGE_REQUESTS, ["series_id", "vintage_date"]),
    ("pending_snapshots", asof_sql.PENDING_SNAPSHOTS, ["series_id", "vintage_date"]),
    ("snapshot_log_agreement", asof_sql.SNAPSHOT_LOG_AGREEMENT, ["series_id", "vintage_date", "obs_date"]),
    ("broad_revision_dataset", datasets_sql.BROAD_REVISION_DATASET, SERIES_MONTH),
    ("detailed_revision_dataset", datasets_sql.DETAILED_REVISION_DATASET, SERIES_MONTH),
    ("coverage", datasets_sql.COVERAGE, None),
    ("sector_summary", datasets_sql.SECTOR_SUMMARY, ["Sector"]),
    ("cumulative_revisions", datasets_sql.CUMULATIVE_REVISIONS, SERIES_MONTH),
    ("revision_timeline", datasets_sql.REVISION_TIMELINE, SERIES_MONTH + ["horizon"]),
    ("series_revision_stats", stats_sql.SERIES_REVISION_STATS, ["series_id"]),
    ("series_directional_bias", stats_sql.SERIES_DIRECTIONAL_BIAS, ["series_id"]),
    ("series_rolling_magnitude", stats_sql.SERIES_ROLLING_MAGNITUDE, SERIES_MONTH),
    ("series_annual_revisions", stats_sql.SERIES_ANNUAL_REVISIONS, ["series_id", "year"]),
    ("series_era_comparison", stats_sql.SERIES_ERA_COMPARISON, ["series_id", "era"]),
    ("supersector_revision_stats", stats_sql.SUPERSECTOR_REVISION_STATS, ["supersector_code"]),
    ("state_revision_stats", stats_sql.STATE_REVISION_STATS, ["state_code"]),
    ("top_volatile_series_by_supersector", stats_sql.TOP_VOLATILE_SERIES_BY_SUPERSECTOR, ["supersector_code", "rank"]),
    ("series_correlation_within_supersector", stats_sql.SERIES_CORRELATION_WITHIN_SUPERSECTOR, ["series_a", "series_b"]),
    ("annual_revisions", stats_sql.ANNUAL_REVISIONS, ["year"]),
    ("horizon_magnitude", stats_sql.HORIZON_MAGNITUDE, None),
    ("headline_summary", stats_sql.HEADLINE_SUMMARY, None),
    ("rolling_magnitude", stats_sql.ROLLING_MAGNITUDE, ["obs_date"]),
    ("rolling_magnitude_pct", stats_sql.ROLLING_MAGNITUDE_PCT, ["obs_date"]),
    ("revision_histogram", stats_sql.REVISION_HISTOGRAM, ["bin"]),
    ("trimmed_histogram", stats_sql.TRIMMED_HISTOGRAM, ["bin"]),
    ("net_revision", stats_sql.NET_REVISION, ["industry_name"]),
    ("revision_magnitude", stats_sql.REVISION_MAGNITUDE, ["industry_name"]),
    ("sector_horizon_magnitude", stats_sql.SECTOR_HORIZON_MAGNITUDE, ["industry_name"]),
    ("size_vs_volatility", stats_sql.SIZE_VS_VOLATILITY, ["industry_name"]),
    ("revision_matrix", stats_sql.REVISION_MATRIX, ["obs_date", "industry_name"]),
    ("sector_correlation", stats_sql.SECTOR_CORRELATION, ["sector_a", "sector_b"]),
    ("quarterly_revisions", stats_sql.QUARTERLY_REVISIONS, ["industry_name", "quarter_start"]),
    ("clip_to_percentiles", stats_sql.CLIP_TO_PERCENTILES, ["industry_name", "quarter_start"]),
    ("monthly_seasonality", stats_sql.MONTHLY_SEASONALITY, ["month"]),
    ("monthly_contributions", stats_sql.MONTHLY_CONTRIBUTIONS, ["month", "label"]),
    ("era_comparison", stats_sql.ERA_COMPARISON, ["era"]),
    ("era_ratios", stats_sql.ERA_RATIOS, ["era"]),
    ("directional_bias", stats_sql.DIRECTIONAL_BIAS, ["industry_name"]),
    ("top_volatile", stats_sql.TOP_VOLATILE, ["rank"]),
    ("top_magnitude", stats_sql.TOP_MAGNITUDE, ["rank"]),
    ("detail_net_revision", stats_sql.DETAIL_NET_REVISION, ["industry_name"]),
    ("detail_revision_magnitude", stats_sql.DETAIL_REVISION_MAGNITUDE, ["industry_name"]),
    ("detail_directional_bias", stats_sql.DETAIL_DIRECTIONAL_BIAS, ["industry_name"]),
    ("detail_top_magnitude", stats_sql.DETAIL_TOP_MAGNITUDE, ["rank"]),
    ("pooled_summary", stats_sql.POOLED_SUMMARY, None),
    ("shock_multiplier", stats_sql.SHOCK_MULTIPLIER, None),
    ("subgroup_magnitude", stats_sql.SUBGROUP_MAGNITUDE, ["subgroup", "industry_name"]),
    ("load_delays", arrivals_sql.LOAD_DELAYS, ["series_group", "delay_days"]),
    ("changes_between_dates", changes_sql.CHANGES_BETWEEN_DATES, SERIES_MONTH),
    ("reported_change_revisions", changes_sql.REPORTED_CHANGE_REVISIONS, SERIES_MONTH),
    ("release_bulletin", changes_sql.RELEASE_BULLETIN, ["series_id", "as_of_date"]),
    ("revision_sources", changes_sql.REVISION_SOURCES, SERIES_MONTH),
    ("past_run_audit", changes_sql.PAST_RUN_AUDIT, SERIES_MONTH),
    ("series_quality_audit", changes_sql.SERIES_QUALITY_AUDIT, ["series_id"]),
    ("sector_total_reconciliation", audits_sql.SECTOR_TOTAL_RECONCILIATION, ["obs_date"]),
    ("bias_correction_backtest", audits_sql.BIAS_CORRECTION_BACKTEST, ["series_id"]),
    ("extreme_revisions", audits_sql.EXTREME_REVISIONS, SERIES_MONTH),
    ("history_gaps", audits_sql.HISTORY_GAPS, ["series_id", "vintage_date", "gap_start"]),
    ("log_from_snapshots", audits_sql.LOG_FROM_SNAPSHOTS, SERIES_MONTH + ["realtime_start"]),
    ("report_from_stored_revisions", audits_sql.REPORT_FROM_STORED_REVISIONS, ["section", "measure", "rank"]),
]

# Rounded outputs may differ by one unit in the last place when a value sits
# on a rounding boundary in one engine's summation order but not the other's.
TOLERANCE = {"sector_summary": 0.0100001}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name,sql,keys", CASES, ids=[c[0] for c in CASES])
def test_job_matches_reference_sql(spark, folder, name, sql, keys):
    path = tables(folder)
    expected = duck_tables(path).sql(sql).df()
    actual = getattr(jobs, name)(spark, path)
    assert_same_rows(actual, expected, keys, rel=1e-9, abs_=TOLERANCE.get(name, 1e-9))
