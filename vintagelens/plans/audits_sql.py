"""Reference SQL for reconciliation, backtests, extremes, gaps, rebuilt logs and the stored report."""

from vintagelens.operators import stats_sql
from vintagelens.operators.revisions_sql import REVISION_TABLE
from vintagelens.plans.datasets_sql import BROAD_REVISION_DATASET
from vintagelens.sqltext import with_ctes

_SUPERSECTOR = """
CASE WHEN series_id LIKE 'CEU%' THEN substr(series_id, 4, 2) WHEN series_id LIKE 'SMU%' THEN substr(series_id, 11, 2)
     WHEN series_id = 'PAYNSA' THEN '00' END
"""

SECTOR_TOTAL_RECONCILIATION = with_ctes(
    """
SELECT obs_date, n_sectors, round(t, 6) AS total_estimate, round(s, 6) AS sector_estimate, round(t - s, 6) AS estimate_gap,
       round(tr, 6) AS total_revision, round(sr, 6) AS sector_revision, round(tr - sr, 6) AS revision_gap, most_revised_sector
FROM (
  SELECT obs_date, count(*) FILTER (display_level = 2) AS n_sectors,
         any_value(estimate_t) FILTER (series_id = 'PAYNSA') AS t, any_value(revision_1month) FILTER (series_id = 'PAYNSA') AS tr,
         sum(estimate_t) FILTER (display_level = 2) AS s, sum(revision_1month) FILTER (display_level = 2) AS sr
  FROM broad GROUP BY obs_date
) LEFT JOIN (
  SELECT obs_date, industry_name AS most_revised_sector FROM broad WHERE display_level = 2 AND revision_1month <> 0
  QUALIFY row_number() OVER (PARTITION BY obs_date ORDER BY abs(revision_1month) DESC, series_id) = 1
) USING (obs_date)
""",
    broad=BROAD_REVISION_DATASET,
)

BIAS_CORRECTION_BACKTEST = with_ctes(
    """
SELECT series_id, count(*) AS n_months, round(avg(abs(estimate_t1 - estimate_t)), 6) AS mean_abs_error,
       round(avg(abs(estimate_t1 - estimate_t * (1 + expected / 100))), 6) AS mean_abs_error_corrected
FROM (
  SELECT r.series_id, r.estimate_t, r.estimate_t1, avg(p.revision_1month_pct) AS expected
  FROM numbered r JOIN numbered p ON p.series_id = r.series_id AND p.n BETWEEN r.n - 12 AND r.n - 1
  GROUP BY r.series_id, r.n, r.estimate_t, r.estimate_t1 HAVING count(p.revision_1month_pct) >= 6
) WHERE estimate_t1 IS NOT NULL GROUP BY series_id
""",
    numbered=f"SELECT *, row_number() OVER (PARTITION BY series_id ORDER BY obs_date) AS n FROM ({REVISION_TABLE})",
)

EXTREME_REVISIONS = with_ctes(
    """
SELECT series_id, obs_date, supersector_code, revision_1month, revision_1month_pct, threshold
FROM rev JOIN (SELECT supersector_code, quantile_cont(abs(revision_1month_pct), 0.98) AS threshold FROM rev GROUP BY ALL) USING (supersector_code)
WHERE abs(revision_1month_pct) > threshold + 1e-9
""",
    rev=f"SELECT *, {_SUPERSECTOR} AS supersector_code FROM ({REVISION_TABLE}) WHERE revision_1month_pct IS NOT NULL",
)

# Every wanted month by itself; runs without a covered month between them are gaps.
HISTORY_GAPS = with_ctes(
    """
SELECT series_id, vintage_date, min(m) AS gap_start, max(m) AS gap_end, CAST(count(*) AS INTEGER) AS n_months
FROM (SELECT *, datediff('month', DATE '2000-01-01', m) - row_number() OVER (PARTITION BY series_id, vintage_date ORDER BY m) AS run FROM missing)
GROUP BY series_id, vintage_date, run
""",
    wanted="""
SELECT series_id, CAST(d AS DATE) AS vintage_date, CAST(unnest(generate_series(TIMESTAMP '2011-10-01', date_trunc('month', d) - INTERVAL 1 MONTH, INTERVAL 1 MONTH)) AS DATE) AS m
FROM (SELECT DISTINCT series_id FROM api_responses), generate_series(TIMESTAMP '2012-02-07', TIMESTAMP '2025-09-07', INTERVAL 1 MONTH) AS g(d)
""",
    missing="""
SELECT * FROM wanted w WHERE NOT EXISTS (
  FROM api_responses r WHERE r.series_id = w.series_id AND r.vintage_date = w.vintage_date AND r.http_status = 200
    AND r.observations IS NOT NULL AND w.m BETWEEN r.obs_start AND r.obs_end
)
""",
)

LOG_FROM_SNAPSHOTS = with_ctes(
    """
SELECT series_id, obs_date, vintage_date AS realtime_start, value, changed_after
FROM (
  SELECT *, lag(value) OVER line AS before, lag(vintage_date) OVER line AS changed_after
  FROM said WINDOW line AS (PARTITION BY series_id, obs_date ORDER BY vintage_date)
) WHERE value IS DISTINCT FROM before
""",
    counted="""
SELECT * FROM api_responses WHERE http_status = 200 AND observations IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, vintage_date ORDER BY fetched_at DESC, response_id DESC) = 1
""",
    elements="""
SELECT series_id, vintage_date, TRY_CAST(try_strptime(o.date, '%Y-%m-%d') AS DATE) AS obs_date, pos, trim(o.value, E' \\t\\n\\r') AS text
FROM (SELECT series_id, vintage_date, unnest(observations) AS o, generate_subscripts(observations, 1) AS pos FROM counted)
""",
    figures="""
SELECT *, CASE WHEN regexp_full_match(text, '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?') THEN TRY_CAST(text AS DOUBLE) END AS figure
FROM elements WHERE obs_date IS NOT NULL
""",
    said="""
SELECT series_id, vintage_date, obs_date, arg_max(figure, pos) AS value FROM figures
GROUP BY ALL HAVING count(figure) > 0 OR bool_or(text = '.')
""",
)


def _findings(section: str, sql: str, *measures: str, ranked: bool = False) -> str:
    rank, name = ("rank", "industry_name") if ranked else ("1", "NULL")
    parts = (f"SELECT '{section}' AS section, '{m}' AS measure, CAST({rank} AS INTEGER) AS rank, CAST({name} AS VARCHAR) AS industry_name, CAST({m} AS DOUBLE) AS value FROM ({sql})" for m in measures)
    return " UNION ALL ".join(parts)


REPORT_FROM_STORED_REVISIONS = " UNION ALL ".join(
    (
        _findings("total", stats_sql.HEADLINE_SUMMARY, "mean_abs_revision", "std_revision", "pct_upward", "max_abs_revision"),
        _findings("sectors", stats_sql.TOP_VOLATILE, "std_revision", ranked=True),
        _findings("sectors", stats_sql.TOP_MAGNITUDE, "avg_abs_revision", ranked=True),
        _findings("detail", stats_sql.POOLED_SUMMARY, "mean_abs_revision", "std_revision", "pct_upward"),
        _findings("detail", stats_sql.DETAIL_TOP_MAGNITUDE, "avg_abs_revision", ranked=True),
        _findings("detail", stats_sql.SHOCK_MULTIPLIER, "inside_avg_abs", "outside_avg_abs", "multiplier"),
    )
)
