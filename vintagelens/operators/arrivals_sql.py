"""Reference SQL for the arrival delays of version rows."""

from vintagelens.sqltext import with_ctes

# Rows per series group and whole-day delay, with shares within the group.
LOAD_DELAYS = with_ctes(
    """
SELECT series_group, delay_days, rows,
       rows / sum(rows) OVER (PARTITION BY series_group) AS share,
       sum(rows) OVER (PARTITION BY series_group ORDER BY delay_days) AS cumulative_rows,
       sum(rows) OVER (PARTITION BY series_group ORDER BY delay_days)
         / sum(rows) OVER (PARTITION BY series_group) AS cumulative_share
FROM counts
""",
    counts="""
SELECT CASE WHEN series_id = 'PAYNSA' THEN 'headline'
            WHEN starts_with(series_id, 'CEU') THEN 'national'
            WHEN starts_with(series_id, 'SMU') THEN 'state'
            ELSE 'other' END AS series_group,
       date_diff('day', realtime_start, CAST(loaded_at AS DATE)) AS delay_days,
       count(*) AS rows
FROM vintage_log
WHERE series_id IS NOT NULL AND realtime_start IS NOT NULL AND loaded_at IS NOT NULL
GROUP BY ALL
""",
)
