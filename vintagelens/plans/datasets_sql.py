"""Reference SQL for the enriched revision datasets."""

from vintagelens.operators.revisions_sql import REVISION_TABLE
from vintagelens.sources.landing_sql import INDUSTRY_UNIVERSE
from vintagelens.sqltext import with_ctes

_BROAD_SELECT = """
SELECT r.*,
       CASE WHEN r.series_id = 'PAYNSA' THEN NULL ELSE u.nsa_series_id END AS nsa_series_id,
       CASE WHEN r.series_id = 'PAYNSA' THEN 'Total Nonfarm (PAYNSA)' ELSE u.industry_name END AS industry_name,
       CASE WHEN r.series_id = 'PAYNSA' THEN 'Total nonfarm' ELSE u.supersector_name END AS supersector_name,
       CASE WHEN r.series_id = 'PAYNSA' THEN 0 ELSE u.display_level END AS display_level
FROM rev r LEFT JOIN (SELECT * FROM universe WHERE display_level = 2) u ON r.series_id = u.nsa_series_id
WHERE r.series_id = 'PAYNSA' OR r.series_id IN (SELECT nsa_series_id FROM universe WHERE display_level = 2)
"""

# Level-2 sectors plus the headline total, with metadata.
BROAD_REVISION_DATASET = with_ctes(_BROAD_SELECT, universe=INDUSTRY_UNIVERSE, rev=REVISION_TABLE)

# Industries of supersector 30 (expanded to 31 and 32) at level 4.
DETAILED_REVISION_DATASET = with_ctes(
    """
SELECT r.*, u.nsa_series_id, u.industry_name, u.supersector_name
FROM rev r JOIN detail u ON r.series_id = u.nsa_series_id
""",
    universe=INDUSTRY_UNIVERSE,
    rev=REVISION_TABLE,
    detail="SELECT * FROM universe WHERE display_level = 4 AND supersector_code IN ('31', '32')",
)

# Industries per display level under supersector 30.
LEVEL_COUNTS = with_ctes(
    """
SELECT display_level, count(DISTINCT industry_code) AS n_industries
FROM universe WHERE supersector_code IN ('31', '32') GROUP BY display_level
""",
    universe=INDUSTRY_UNIVERSE,
)

# Requested broad series against those that produced rows.
COVERAGE = with_ctes(
    """
SELECT (SELECT count(*) FROM broad) AS record_count,
       (SELECT count(DISTINCT series_id) FROM broad) AS series_with_rows,
       (SELECT count(*) FROM requested) AS series_requested,
       (SELECT count(*) FROM requested) - (SELECT count(DISTINCT series_id) FROM broad) AS series_missing
""",
    universe=INDUSTRY_UNIVERSE,
    rev=REVISION_TABLE,
    broad=_BROAD_SELECT,
    requested="""
SELECT nsa_series_id AS series_id FROM universe WHERE display_level = 2
UNION SELECT 'PAYNSA'
""",
)


def over_broad(final: str, **more: str) -> str:
    """A statement over the broad dataset, visible as ``broad``."""
    return with_ctes(final, universe=INDUSTRY_UNIVERSE, rev=REVISION_TABLE, broad=_BROAD_SELECT, **more)


def over_sectors(final: str, **more: str) -> str:
    """A statement over level-2 named sector rows, visible as ``sectors``."""
    return over_broad(
        final, sectors="SELECT * FROM broad WHERE display_level = 2 AND industry_name IS NOT NULL", **more
    )


def over_detail(final: str, **more: str) -> str:
    """A statement over the detailed drill-down rows, visible as ``detail``."""
    return with_ctes(
        final,
        universe=INDUSTRY_UNIVERSE,
        rev=REVISION_TABLE,
        detail_dim="SELECT * FROM universe WHERE display_level = 4 AND supersector_code IN ('31', '32')",
        detail="""
SELECT r.*, u.nsa_series_id, u.industry_name, u.supersector_name
FROM rev r JOIN detail_dim u ON r.series_id = u.nsa_series_id
""",
        **more,
    )


def over_revisions(final: str, **more: str) -> str:
    """A statement over the revision table of every series, as ``rev``."""
    return with_ctes(final, rev=REVISION_TABLE, **more)


def over_headline(final: str, **more: str) -> str:
    """A statement over the headline total's rows, visible as ``head``."""
    return with_ctes(final, rev=REVISION_TABLE, head="SELECT * FROM rev WHERE series_id = 'PAYNSA'", **more)


# Per-sector summary, rounded to two places.
SECTOR_SUMMARY = over_broad(
    """
SELECT industry_name AS "Sector", count(*) AS "N_Observations",
       round(avg(estimate_t), 2) AS "Avg_Employment_T",
       round(avg(revision_1month), 2) AS "Avg_Revision_1M",
       round(stddev_samp(revision_1month), 2) AS "StdDev_Revision_1M",
       round(avg(abs(revision_1month)), 2) AS "Avg_AbsRevision_1M",
       round(avg(revision_2month), 2) AS "Avg_Revision_2M",
       round(stddev_samp(revision_2month), 2) AS "StdDev_Revision_2M",
       round(avg(abs(revision_2month)), 2) AS "Avg_AbsRevision_2M",
       round(avg(revision_1month_pct), 2) AS "Avg_Revision_1M_Pct",
       round(stddev_samp(revision_1month_pct), 2) AS "StdDev_Revision_1M_Pct",
       round(avg(abs(revision_1month_pct)), 2) AS "Avg_AbsRevision_1M_Pct",
       round(avg(revision_2month_pct), 2) AS "Avg_Revision_2M_Pct",
       round(stddev_samp(revision_2month_pct), 2) AS "StdDev_Revision_2M_Pct",
       round(avg(abs(revision_2month_pct)), 2) AS "Avg_AbsRevision_2M_Pct"
FROM broad WHERE industry_name IS NOT NULL GROUP BY industry_name
"""
)

# Running sums of one- and two-month revisions per broad series.
CUMULATIVE_REVISIONS = over_broad(
    """
SELECT series_id, obs_date, industry_name,
       sum(revision_1month) OVER w AS cum_revision_1m,
       sum(revision_2month) OVER w AS cum_revision_2m
FROM broad
WINDOW w AS (PARTITION BY series_id ORDER BY obs_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW)
"""
)

# First and second revisions in long form.
REVISION_TIMELINE = over_broad(
    """
SELECT series_id, obs_date, '1M' AS horizon, revision_1month AS revision, revision_1month_pct AS revision_pct
FROM broad
UNION ALL
SELECT series_id, obs_date, '2M', revision_2month, revision_2month_pct FROM broad
"""
)
