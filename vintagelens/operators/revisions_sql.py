"""Reference SQL for the revision tables, stated with as-of joins."""

from vintagelens.sqltext import with_ctes

# Rows that can be versions.
VALID_ROWS = """
SELECT * FROM vintage_log
WHERE series_id IS NOT NULL AND obs_date IS NOT NULL AND realtime_start IS NOT NULL
  AND day(obs_date) = 1 AND realtime_start > obs_date
  AND (value IS NULL OR (isfinite(value) AND value >= 0))
"""

# Every version once: the latest-loaded copy, then the larger figure, a withdrawal last.
VERSIONS = f"""
SELECT series_id, obs_date, realtime_start, value FROM ({VALID_ROWS})
QUALIFY row_number() OVER (PARTITION BY series_id, obs_date, realtime_start
                           ORDER BY loaded_at DESC, value DESC NULLS LAST) = 1
"""

_MONTHS = """
SELECT DISTINCT series_id, obs_date FROM vintage_log
WHERE obs_date BETWEEN DATE '2012-01-01' AND DATE '2025-07-31'
"""


def _probes(horizons: str) -> str:
    return f"""
SELECT series_id, obs_date, h, CAST(obs_date + to_months(1 + h) AS DATE) + 6 AS probe
FROM months, (VALUES {horizons}) AS hs(h)
"""


_KNOWN = """
SELECT p.series_id, p.obs_date, p.h, p.probe,
       CASE WHEN p.probe <= DATE '2025-09-30' THEN v.value END AS value
FROM probes p ASOF LEFT JOIN versions v
  ON p.series_id = v.series_id AND p.obs_date = v.obs_date AND p.probe >= v.realtime_start
"""

_WIDE = """
SELECT series_id, obs_date,
       max(value) FILTER (WHERE h = 0) AS t, max(value) FILTER (WHERE h = 1) AS t1,
       max(value) FILTER (WHERE h = 2) AS t2,
       max(probe) FILTER (WHERE h = 0) AS p0, max(probe) FILTER (WHERE h = 1) AS p1,
       max(probe) FILTER (WHERE h = 2) AS p2
FROM known GROUP BY series_id, obs_date
"""

_MEASURES = """
SELECT series_id, obs_date, t AS estimate_t, t1 AS estimate_t1, t2 AS estimate_t2,
       p0 AS vintage_t,
       CASE WHEN t1 IS NOT NULL THEN p1 END AS vintage_t1,
       CASE WHEN t2 IS NOT NULL THEN p2 END AS vintage_t2,
       t1 - t AS revision_1month, (t1 - t) / nullif(t, 0) * 100 AS revision_1month_pct,
       t2 - t1 AS revision_2month, (t2 - t1) / nullif(t1, 0) * 100 AS revision_2month_pct,
       t2 - t1 AS revision_t1_to_t2,
       t2 - t AS rev2_cum, (t2 - t) / nullif(t, 0) * 100 AS rev2_cum_pct,
       t2 - t1 AS rev2_incr, (t2 - t1) / nullif(t1, 0) * 100 AS rev2_incr_pct
FROM wide WHERE t IS NOT NULL
"""

# The 17-column revision table of every series in the log.
REVISION_TABLE = with_ctes(
    _MEASURES, versions=VERSIONS, months=_MONTHS, probes=_probes("(0), (1), (2)"), known=_KNOWN, wide=_WIDE
)

# Each month's value at horizons 0, 1, 2 and 12 and its change from horizon 0.
REVISIONS_AT_HORIZONS = with_ctes(
    """
SELECT k.series_id, k.obs_date, CAST(k.h AS INTEGER) AS horizon, k.value,
       CASE WHEN k.value IS NOT NULL THEN k.probe END AS vintage_date,
       k.value - b.value AS revision, (k.value - b.value) / nullif(b.value, 0) * 100 AS revision_pct
FROM known k JOIN known b ON b.series_id = k.series_id AND b.obs_date = k.obs_date AND b.h = 0
WHERE b.value IS NOT NULL
""",
    versions=VERSIONS,
    months=_MONTHS,
    probes=_probes("(0), (1), (2), (12)"),
    known=_KNOWN,
)

# Months with versions but no first estimate, and why.
MISSING_INITIAL_ESTIMATES = with_ctes(
    """
SELECT m.series_id, m.obs_date, m.first_release,
       CASE WHEN m.first_release > k.probe THEN 'late_first_release' ELSE 'withdrawn' END AS reason,
       CASE WHEN m.first_release > k.probe THEN CAST(m.first_release - k.probe AS INTEGER) END AS days_late
FROM firsts m JOIN known k USING (series_id, obs_date)
WHERE k.value IS NULL
""",
    versions=VERSIONS,
    months=_MONTHS,
    probes=_probes("(0)"),
    known=_KNOWN,
    firsts="""
SELECT series_id, obs_date, min(realtime_start) AS first_release FROM vintage_log
WHERE obs_date BETWEEN DATE '2012-01-01' AND DATE '2025-07-31'
GROUP BY series_id, obs_date
""",
)


def snapshot_revision_table(clean_snapshots: str) -> str:
    """Revision table from snapshots that match the probe date exactly."""
    return with_ctes(
        _MEASURES,
        snaps=clean_snapshots,
        months="""
SELECT DISTINCT series_id, obs_date FROM snaps
WHERE obs_date BETWEEN DATE '2012-01-01' AND DATE '2025-07-31'
""",
        probes=_probes("(0), (1), (2)"),
        known="""
SELECT p.series_id, p.obs_date, p.h, p.probe, s.value
FROM probes p LEFT JOIN snaps s
  ON s.series_id = p.series_id AND s.obs_date = p.obs_date AND s.vintage_date = p.probe
""",
        wide=_WIDE,
    )


def _snapshot_table() -> str:
    from vintagelens.sources.landing_sql import CLEAN_SNAPSHOTS

    return snapshot_revision_table(CLEAN_SNAPSHOTS)


# The revision table read from landed snapshots.
SNAPSHOT_REVISION_TABLE = _snapshot_table()
