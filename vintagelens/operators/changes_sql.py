"""Reference SQL for reported changes, bulletins, and what changed figures since."""

from vintagelens.operators.revisions_sql import VALID_ROWS, VERSIONS
from vintagelens.sqltext import with_ctes

# Values of the months around each month on its three probe dates.
_VALUES = """
SELECT p.series_id, p.obs_date, p.d, p.back, v.value
FROM probes p ASOF LEFT JOIN versions v
  ON p.series_id = v.series_id AND p.described = v.obs_date AND p.d >= v.realtime_start
"""

CHANGES_BETWEEN_DATES = with_ctes(
    """
SELECT series_id, obs_date,
       CASE WHEN o.value IS NULL THEN 'added' WHEN n.value IS NULL THEN 'withdrawn' ELSE 'revised' END AS kind,
       o.value AS old_value, n.value AS new_value, n.value - o.value AS change
FROM old o FULL JOIN new n USING (series_id, obs_date)
WHERE o.value IS DISTINCT FROM n.value
""",
    versions=VERSIONS,
    old="SELECT series_id, obs_date, arg_max_null(value, realtime_start) AS value FROM versions WHERE realtime_start <= DATE '2019-08-07' GROUP BY ALL",
    new="SELECT series_id, obs_date, arg_max_null(value, realtime_start) AS value FROM versions WHERE realtime_start <= DATE '2019-09-07' GROUP BY ALL",
)

REPORTED_CHANGE_REVISIONS = with_ctes(
    """
SELECT series_id, obs_date, c0 AS change_t, c1 AS change_t1, c2 AS change_t2,
       round(c1 - c0, 6) AS change_revision_1month, round(c2 - c1, 6) AS change_revision_2month,
       round(c2 - c0, 6) AS change_revision_total, CASE WHEN c0 IS NOT NULL AND c2 IS NOT NULL THEN (c0 > 0 AND c2 < 0) OR (c0 < 0 AND c2 > 0) END AS turned
FROM (
  SELECT series_id, obs_date, max(value) FILTER (h = 0 AND back = 0) AS t,
         round(max(value) FILTER (h = 0 AND back = 0) - max(value) FILTER (h = 0 AND back = 1), 6) AS c0,
         round(max(value) FILTER (h = 1 AND back = 0) - max(value) FILTER (h = 1 AND back = 1), 6) AS c1,
         round(max(value) FILTER (h = 2 AND back = 0) - max(value) FILTER (h = 2 AND back = 1), 6) AS c2
  FROM (SELECT *, datediff('month', obs_date, d) - 1 AS h FROM found WHERE d <= DATE '2025-09-30')
  GROUP BY series_id, obs_date
) WHERE t IS NOT NULL
""",
    versions=VERSIONS,
    months="SELECT DISTINCT series_id, obs_date FROM versions WHERE obs_date BETWEEN DATE '2012-01-01' AND DATE '2025-07-31'",
    probes="""
SELECT series_id, obs_date, back, CAST(obs_date - to_months(back) AS DATE) AS described,
       CAST(obs_date + to_months(1 + h) AS DATE) + 6 AS d
FROM months, (VALUES (0), (1), (2)) AS hs(h), (VALUES (0), (1)) AS bs(back)
""",
    found=_VALUES,
)

RELEASE_BULLETIN = with_ctes(
    """
SELECT series_id, d AS as_of_date, obs_date, v0 AS new_estimate, round(v0 - v1, 6) AS new_change,
       round(v1 - w1, 6) AS revision_last, round(v2 - w2, 6) AS revision_before_last,
       round(round(v1 - w1, 6) + round(v2 - w2, 6), 6) AS revision_combined
FROM (
  SELECT series_id, obs_date, CAST(obs_date + to_months(1) AS DATE) + 6 AS d,
         max(value) FILTER (back = 0 AND is_now) AS v0, max(value) FILTER (back = 1 AND is_now) AS v1,
         max(value) FILTER (back = 2 AND is_now) AS v2, max(value) FILTER (back = 1 AND NOT is_now) AS w1,
         max(value) FILTER (back = 2 AND NOT is_now) AS w2
  FROM (SELECT *, datediff('month', obs_date, d) = 1 AS is_now FROM found)
  GROUP BY series_id, obs_date
) WHERE coalesce(v0, v1, v2) IS NOT NULL
""",
    versions=VERSIONS,
    months="""
SELECT series_id, CAST(m AS DATE) AS obs_date
FROM (SELECT DISTINCT series_id FROM versions), generate_series(TIMESTAMP '2012-01-01', TIMESTAMP '2025-08-01', INTERVAL 1 MONTH) AS g(m)
""",
    probes="""
SELECT series_id, obs_date, back, CAST(obs_date - to_months(back) AS DATE) AS described,
       CAST(obs_date + to_months(h) AS DATE) + 6 AS d
FROM months, (VALUES (0), (1)) AS hs(h), (VALUES (0), (1), (2)) AS bs(back)
""",
    found=_VALUES,
)

REVISION_SOURCES = with_ctes(
    """
SELECT f.series_id, f.obs_date, f.value AS estimate_t, l.value AS latest_value, round(l.value - f.value, 6) AS total_change,
       round(coalesce(sum(change) FILTER (months <= 3), 0), 6) AS monthly_change,
       round(coalesce(sum(change) FILTER (months > 3 AND month(realtime_start) = 2), 0), 6) AS benchmark_change,
       round(coalesce(sum(change) FILTER (months > 3 AND month(realtime_start) <> 2), 0), 6) AS other_change
FROM firsts f
JOIN (SELECT series_id, obs_date, arg_max(value, realtime_start) AS value FROM figures GROUP BY ALL) l USING (series_id, obs_date)
LEFT JOIN (
  SELECT *, value - lag(value) OVER (PARTITION BY series_id, obs_date ORDER BY realtime_start) AS change,
         datediff('month', obs_date, realtime_start) AS months
  FROM figures
) c ON c.series_id = f.series_id AND c.obs_date = f.obs_date AND c.realtime_start > f.probe
GROUP BY ALL
""",
    versions=VERSIONS,
    figures="SELECT * FROM versions WHERE value IS NOT NULL AND realtime_start <= DATE '2025-09-30'",
    firsts="""
SELECT * FROM (
  SELECT series_id, obs_date, CAST(obs_date + to_months(1) AS DATE) + 6 AS probe, arg_max_null(value, realtime_start) AS value
  FROM versions WHERE realtime_start <= CAST(obs_date + to_months(1) AS DATE) + 6 AND obs_date BETWEEN DATE '2012-01-01' AND DATE '2025-07-31'
  GROUP BY ALL
) WHERE value IS NOT NULL
""",
)


def _estimates(rows: str) -> str:
    """Estimates known by the end of June 2021, from the given log rows."""
    return f"""
SELECT series_id, obs_date, max(value) FILTER (h = 0) AS t, max(value) FILTER (h = 1) AS t1, max(value) FILTER (h = 2) AS t2
FROM (
  SELECT series_id, obs_date, h, arg_max_null(value, realtime_start) AS value
  FROM (
    SELECT * FROM ({rows})
    QUALIFY row_number() OVER (PARTITION BY series_id, obs_date, realtime_start ORDER BY loaded_at DESC, value DESC NULLS LAST) = 1
  ), (VALUES (0), (1), (2)) AS hs(h)
  WHERE realtime_start <= CAST(obs_date + to_months(1 + h) AS DATE) + 6 AND CAST(obs_date + to_months(1 + h) AS DATE) + 6 <= DATE '2021-06-30'
    AND obs_date BETWEEN DATE '2012-01-01' AND DATE '2025-07-31'
  GROUP BY ALL
) GROUP BY ALL HAVING t IS NOT NULL
"""


PAST_RUN_AUDIT = with_ctes(
    """
SELECT series_id, obs_date, o.t AS old_t, o.t1 AS old_t1, o.t2 AS old_t2, n.t AS new_t, n.t1 AS new_t1, n.t2 AS new_t2
FROM old o FULL JOIN new n USING (series_id, obs_date)
WHERE (o.t, o.t1, o.t2) IS DISTINCT FROM (n.t, n.t1, n.t2)
""",
    valid=VALID_ROWS,
    old=_estimates("SELECT * FROM valid WHERE loaded_at < '2021-07-01 00:00:00'"),
    new=_estimates("SELECT * FROM valid"),
)

SERIES_QUALITY_AUDIT = with_ctes(
    """
SELECT r.series_id, r.n_rows, r.n_rows - coalesce(g.n_valid, 0) AS n_invalid, coalesce(c.n_conflicts, 0) AS n_conflicts, g.first_month, g.last_month,
       coalesce(list_sort(list_filter(CAST(generate_series(CAST(g.first_month AS TIMESTAMP), CAST(g.last_month AS TIMESTAMP), INTERVAL 1 MONTH) AS DATE[]), lambda m: NOT list_contains(g.months, m))), []) AS missing_months,
       coalesce(w.withdrawn_months, []) AS withdrawn_months
FROM (SELECT series_id, count(*) AS n_rows FROM vintage_log GROUP BY ALL) r
LEFT JOIN (SELECT series_id, count(*) AS n_valid, min(obs_date) AS first_month, max(obs_date) AS last_month, list(DISTINCT obs_date) AS months FROM valid GROUP BY ALL) g USING (series_id)
LEFT JOIN (
  SELECT series_id, count(*) AS n_conflicts
  FROM (SELECT series_id FROM valid GROUP BY series_id, obs_date, realtime_start HAVING count(DISTINCT coalesce(CAST(value AS VARCHAR), 'none')) > 1)
  GROUP BY ALL
) c USING (series_id)
LEFT JOIN (
  SELECT series_id, list(obs_date ORDER BY obs_date) AS withdrawn_months
  FROM (SELECT series_id, obs_date, arg_max_null(value, realtime_start) AS value FROM versions GROUP BY ALL) WHERE value IS NULL
  GROUP BY ALL
) w USING (series_id)
""",
    valid=VALID_ROWS,
    versions=VERSIONS,
)
