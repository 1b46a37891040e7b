"""The revision report: every headline, sector and drill-down analysis.

The broad and detailed datasets are computed once and written as tables
(which also cuts their lineage); every analysis then reads those tables, and
each result is written as its own table.  The sector summary and the
datasets are also written as CSV for interchange.
"""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelens.operators import correlation, distributions, fit, stats, windows
from vintagelens.operators.hierarchy import TOTAL_INDUSTRY_NAME
from vintagelens.plans.datasets import broad_revision_dataset, detailed_revision_dataset, headline_rows, sector_rows
from vintagelens.session import scratch_path
from vintagelens.sources import classification
from vintagelens.sources.tables import safe_file_name, write_csv
from vintagelens.sources.vintage_log import read_valid_versions

Analysis = Callable[[DataFrame], DataFrame]


def _headline_hist(rows: DataFrame) -> DataFrame:
    return distributions.histogram(rows, "revision_1month", ["series_id"], 30).drop("series_id")


def _trimmed_hist(rows: DataFrame) -> DataFrame:
    return distributions.trimmed_histogram(rows, "revision_1month", ["series_id"], 0.98, 30).drop("series_id")


def _fit_points(sectors: DataFrame) -> DataFrame:
    return stats.size_vs_volatility(sectors)


HEADLINE_ANALYSES: dict[str, Analysis] = {
    "annual_revisions": stats.annual_revisions,
    "horizon_magnitude": stats.horizon_magnitude,
    "revision_histogram": _headline_hist,
    "trimmed_histogram": _trimmed_hist,
    "rolling_magnitude": lambda rows: windows.rolling_magnitude(rows).drop("series_id"),
    "headline_summary": stats.headline_summary,
}

SECTOR_ANALYSES: dict[str, Analysis] = {
    "net_revision": stats.net_revision,
    "revision_magnitude": stats.revision_magnitude,
    "sector_horizon_magnitude": stats.sector_horizon_magnitude,
    "size_vs_volatility": stats.size_vs_volatility,
    "power_law_fit": lambda s: fit.power_law_fit(_fit_points(s)),
    "power_law_curve": lambda s: fit.power_law_curve(_fit_points(s)),
    "revision_matrix": correlation.revision_matrix,
    "sector_correlation": lambda s: correlation.sector_correlation(correlation.revision_matrix(s)),
    "quarterly_revisions": stats.quarterly_revisions,
    "clip_to_percentiles": lambda s: distributions.clip_to_percentiles(stats.quarterly_revisions(s)),
    "monthly_seasonality": stats.monthly_seasonality,
    "monthly_contributions": lambda s: stats.monthly_contributions(s, top_n=10),
    "era_comparison": stats.era_comparison,
    "era_ratios": lambda s: stats.era_ratios(stats.era_comparison(s)),
    "directional_bias": stats.directional_bias,
    "top_volatile": lambda s: stats.top_k(stats.size_vs_volatility(s).drop("avg_employment"), "std_revision", 3),
    "top_magnitude": lambda s: stats.top_k(stats.revision_magnitude(s, with_count=False), "avg_abs_revision", 3),
}

BROAD_ANALYSES: dict[str, Analysis] = {
    "cumulative_revisions": windows.cumulative_revisions,
    "revision_timeline": windows.revision_timeline,
}

DETAIL_ANALYSES: dict[str, Analysis] = {
    "detail_net_revision": lambda d: stats.net_revision(d, with_count=False),
    "detail_revision_magnitude": lambda d: stats.revision_magnitude(d, with_count=False),
    "detail_directional_bias": stats.directional_bias,
    "detail_top_magnitude": lambda d: stats.top_k(stats.revision_magnitude(d, with_count=False), "avg_abs_revision", 3),
    "subgroup_magnitude": stats.subgroup_magnitude,
}

#: Analyses of all detail rows, those of industries without a name included.
POOLED_ANALYSES: dict[str, Analysis] = {
    "pooled_summary": stats.pooled_summary,
    "shock_multiplier": lambda d: stats.shock_multiplier(d, "2020-03-01", "2021-06-30"),
}

#: Result tables that are written at the same time. Most are small jobs that
#: leave executors idle when they run one by one.
WRITERS = 6


def _persist(df: DataFrame, path: str) -> DataFrame:
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.parquet(path)


def revision_report(
    broad: DataFrame,
    out_dir: str,
    detail: DataFrame | None = None,
    detail_code: str = "30",
    detail_level: int = 4,
    detail_name: str | None = None,
) -> DataFrame:
    """Write every analysis under ``out_dir``; returns an index of the
    written tables (name, group, path)."""
    broad = _persist(broad, f"{out_dir}/inputs/broad")
    write_csv(broad, f"{out_dir}/csv/broad_revisions")
    write_csv(
        stats.sector_summary(broad, total_name=TOTAL_INDUSTRY_NAME).coalesce(1),
        f"{out_dir}/csv/sector_summary_statistics",
    )
    if detail is not None:
        detail = _persist(detail, f"{out_dir}/inputs/detail")
        name = safe_file_name(detail_name, detail_code)
        write_csv(detail, f"{out_dir}/csv/detailed_level{detail_level}_{detail_code}_{name}")
    return write_analyses(broad, out_dir, detail)


def write_analyses(broad: DataFrame, out_dir: str, detail: DataFrame | None = None) -> DataFrame:
    """Write one result table per analysis of stored datasets below ``out_dir``;
    returns an index of the tables (name, group, path).  Without ``detail`` the
    drill-down analyses are left out."""
    groups = [
        ("headline", HEADLINE_ANALYSES, headline_rows(broad)),
        ("sector", SECTOR_ANALYSES, sector_rows(broad)),
        ("broad", BROAD_ANALYSES, broad),
    ]
    if detail is not None:
        groups.append(("detail", DETAIL_ANALYSES, detail.where(F.col("industry_name").isNotNull())))
        groups.append(("detail_all", POOLED_ANALYSES, detail))
    tasks = [(name, group, f"{out_dir}/{group}/{name}", analysis, rows) for group, analyses, rows in groups for name, analysis in analyses.items()]

    def write(task: tuple[str, str, str, Analysis, DataFrame]) -> tuple[str, str, str]:
        name, group, path, analysis, rows = task
        analysis(rows).write.mode("overwrite").parquet(path)
        return name, group, path

    with ThreadPoolExecutor(WRITERS) as pool:
        written = list(pool.map(write, tasks))
    return broad.sparkSession.createDataFrame(written, "table_name string, report_group string, path string")


def revision_report_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The full report over the landed tables, written below the shared folder."""
    log = read_valid_versions(spark, f"{tables_dir}/vintage_log.parquet")
    lines = classification.read_industry_lines(spark, f"{tables_dir}/industry_lines.parquet")
    universe = classification.industry_universe(lines)
    broad = broad_revision_dataset(log, universe)
    detail = detailed_revision_dataset(log, universe, "30", 4)
    names = dict(classification.SUPERSECTOR_NAMES)
    return revision_report(broad, scratch_path(spark, "report"), detail, "30", 4, names.get("30"))
