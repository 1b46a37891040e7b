"""Reference SQL for the streaming jobs' end state."""

from vintagelens.operators.revisions_sql import VERSIONS
from vintagelens.sqltext import with_ctes

# Latest version of every series-month, with version count and first release.
LATEST_VALUES = with_ctes(
    """
SELECT l.series_id, l.obs_date, l.realtime_start, l.value, a.n_versions, a.first_release
FROM latest l JOIN counts a USING (series_id, obs_date)
""",
    versions=VERSIONS,
    counts="""
SELECT series_id, obs_date, count(*) AS n_versions, min(realtime_start) AS first_release
FROM versions GROUP BY series_id, obs_date
""",
    latest="""
SELECT * FROM versions
QUALIFY row_number() OVER (PARTITION BY series_id, obs_date ORDER BY realtime_start DESC) = 1
""",
)
