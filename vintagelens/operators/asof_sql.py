"""Reference SQL for as-of reads, planning and reconciliation."""

from vintagelens.operators.revisions_sql import VERSIONS as _VERSIONS
from vintagelens.sources.landing_sql import CLEAN_SNAPSHOTS, COUNTED_PAIRS
from vintagelens.sqltext import with_ctes

# Values as known on 2019-08-20.
SNAPSHOT_AS_OF = with_ctes(
    """
SELECT series_id, obs_date, value, realtime_start FROM latest WHERE value IS NOT NULL
""",
    latest=f"""
SELECT * FROM ({_VERSIONS}) WHERE realtime_start <= DATE '2019-08-20'
QUALIFY row_number() OVER (PARTITION BY series_id, obs_date ORDER BY realtime_start DESC) = 1
""",
)

# Every series-month on every monthly probe date at which it was known.
VINTAGE_PANEL = with_ctes(
    """
SELECT p.series_id, p.as_of_date, p.obs_date, v.value, v.realtime_start
FROM pairs p ASOF JOIN versions v
  ON p.series_id = v.series_id AND p.obs_date = v.obs_date AND p.as_of_date >= v.realtime_start
WHERE v.value IS NOT NULL
""",
    versions=_VERSIONS,
    dates="""
SELECT CAST(d AS DATE) AS as_of_date
FROM generate_series(TIMESTAMP '2012-02-07', TIMESTAMP '2025-09-07', INTERVAL 1 MONTH) AS g(d)
""",
    pairs="""
SELECT m.series_id, m.obs_date, d.as_of_date
FROM (SELECT DISTINCT series_id, obs_date FROM vintage_log) m JOIN dates d ON d.as_of_date > m.obs_date
""",
)

# Probe dates per series with the months each serves.
VINTAGE_REQUESTS = """
SELECT series_id, vintage_date, list_sort(list(DISTINCT obs_date)) AS months,
       CAST(count(DISTINCT obs_date) AS INTEGER) AS n_months,
       DATE '2011-10-01' AS obs_start, DATE '2025-11-01' AS obs_end
FROM (
  SELECT DISTINCT series_id, obs_date, CAST(obs_date + to_months(1 + h) AS DATE) + 6 AS vintage_date
  FROM vintage_log, (VALUES (0), (1), (2)) AS hs(h)
  WHERE obs_date BETWEEN DATE '2012-01-01' AND DATE '2025-07-31'
) GROUP BY series_id, vintage_date
"""

# Planned (series, as-of date) without a successful response.
PENDING_SNAPSHOTS = with_ctes(
    """
SELECT p.series_id, p.vintage_date,
       CASE WHEN r.attempts > 0 THEN 'failed' ELSE 'pending' END AS state,
       coalesce(r.attempts, 0) AS attempts, r.last_status
FROM plan p LEFT JOIN per_request r USING (series_id, vintage_date)
WHERE coalesce(r.successes, 0) = 0
""",
    plan="""
SELECT s.series_id, CAST(d AS DATE) AS vintage_date
FROM (SELECT DISTINCT series_id FROM api_responses) s,
     generate_series(TIMESTAMP '2012-02-07', TIMESTAMP '2025-09-07', INTERVAL 1 MONTH) AS g(d)
""",
    per_request="""
SELECT series_id, vintage_date, count(*) AS attempts,
       count(*) FILTER (WHERE http_status = 200) AS successes,
       arg_max(http_status, (fetched_at, response_id)) AS last_status
FROM api_responses GROUP BY series_id, vintage_date
""",
)

# As-of values where landed snapshots and the version log disagree.
SNAPSHOT_LOG_AGREEMENT = with_ctes(
    """
SELECT * FROM (
  SELECT p.series_id, p.vintage_date, p.obs_date, s.value AS snapshot_value, l.value AS log_value,
         CASE WHEN s.value IS NULL AND l.value IS NOT NULL THEN 'missing_in_snapshot'
              WHEN s.value IS NOT NULL AND l.value IS NULL THEN 'missing_in_log'
              WHEN s.value <> l.value THEN 'value_differs' END AS kind
  FROM pairs p
  LEFT JOIN snaps s USING (series_id, vintage_date, obs_date)
  ASOF LEFT JOIN versions l
    ON p.series_id = l.series_id AND p.obs_date = l.obs_date AND p.vintage_date >= l.realtime_start
) WHERE kind IS NOT NULL
""",
    versions=_VERSIONS,
    pairs=COUNTED_PAIRS,
    snaps=CLEAN_SNAPSHOTS,
)
