"""Reference SQL for the landing jobs (versions, snapshots, universe)."""

from vintagelens.sources.classification import SUPERSECTOR_NAMES
from vintagelens.sqltext import values_table, with_ctes

# The value of the latest-loaded copy, where a null value is a real answer.
INGEST_VINTAGE_LOG = with_ctes(
    """
SELECT g.series_id, g.obs_date, g.realtime_start, l.value,
       g.first_loaded_at, g.last_loaded_at, g.copies
FROM grouped g
JOIN latest l USING (series_id, obs_date, realtime_start)
""",
    valid="""
SELECT * FROM vintage_log
WHERE series_id IS NOT NULL AND obs_date IS NOT NULL AND realtime_start IS NOT NULL
  AND day(obs_date) = 1 AND realtime_start > obs_date
  AND (value IS NULL OR (isfinite(value) AND value >= 0))
""",
    grouped="""
SELECT series_id, obs_date, realtime_start, min(loaded_at) AS first_loaded_at,
       max(loaded_at) AS last_loaded_at, count(*) AS copies
FROM valid GROUP BY series_id, obs_date, realtime_start
""",
    latest="""
SELECT series_id, obs_date, realtime_start, value FROM valid
QUALIFY row_number() OVER (PARTITION BY series_id, obs_date, realtime_start
                           ORDER BY loaded_at DESC, value DESC NULLS LAST) = 1
""",
)

# Clean snapshots from the counted response of each (series, as-of date).
CLEAN_SNAPSHOTS = with_ctes(
    """
SELECT series_id, vintage_date, obs_date, value FROM elements
WHERE obs_date IS NOT NULL AND value IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, vintage_date, obs_date ORDER BY pos DESC) = 1
""",
    counted="""
SELECT * FROM api_responses
WHERE http_status = 200 AND observations IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, vintage_date ORDER BY fetched_at DESC, response_id DESC) = 1
""",
    elements="""
SELECT series_id, vintage_date, o.pos AS pos,
       TRY_CAST(try_strptime(o.obs.date, '%Y-%m-%d') AS DATE) AS obs_date,
       CASE WHEN regexp_full_match(regexp_replace(o.obs.value, '^\\s+|\\s+$', '', 'g'),
                                   '[+-]?[0-9]+(\\.[0-9]*)?([eE][+-]?[0-9]+)?')
            AND isfinite(TRY_CAST(regexp_replace(o.obs.value, '^\\s+|\\s+$', '', 'g') AS DOUBLE))
            THEN TRY_CAST(regexp_replace(o.obs.value, '^\\s+|\\s+$', '', 'g') AS DOUBLE) END AS value
FROM counted,
     LATERAL (SELECT unnest(observations) AS obs, generate_subscripts(observations, 1) AS pos) AS o
""",
)

# Every element of every counted response with a parsable month.
COUNTED_PAIRS = with_ctes(
    """
SELECT DISTINCT series_id, vintage_date,
       TRY_CAST(try_strptime(o.obs.date, '%Y-%m-%d') AS DATE) AS obs_date
FROM counted, LATERAL (SELECT unnest(observations) AS obs) AS o
WHERE TRY_CAST(try_strptime(o.obs.date, '%Y-%m-%d') AS DATE) IS NOT NULL
""",
    counted="""
SELECT * FROM api_responses
WHERE http_status = 200 AND observations IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY series_id, vintage_date ORDER BY fetched_at DESC, response_id DESC) = 1
""",
)

# The industry dimension parsed from the classification lines.
INDUSTRY_UNIVERSE = with_ctes(
    """
SELECT f.industry_code, f.naics_code, f.industry_name, f.display_level,
       substr(f.industry_code, 1, 2) AS supersector_code, n.supersector_name,
       'CES' || f.industry_code || '01' AS sa_series_id,
       'CEU' || f.industry_code || '01' AS nsa_series_id
FROM firsts f LEFT JOIN names n ON n.supersector_code = substr(f.industry_code, 1, 2)
""",
    parts="""
SELECT line_no, string_split(line, chr(9)) AS f FROM industry_lines WHERE line_no > 1
""",
    parsed="""
SELECT line_no,
       regexp_replace(f[1], '^\\s+|\\s+$', '', 'g') AS code,
       regexp_replace(f[2], '^\\s+|\\s+$', '', 'g') AS naics_code,
       regexp_replace(f[4], '^\\s+|\\s+$', '', 'g') AS industry_name,
       CASE WHEN regexp_full_match(f[5], '[0-9]+') THEN CAST(f[5] AS INTEGER) ELSE 0 END AS display_level
FROM parts WHERE len(f) >= 5
""",
    coded="""
SELECT line_no, CASE WHEN length(code) < 8 THEN lpad(code, 8, '0') ELSE code END AS industry_code,
       naics_code, industry_name, display_level
FROM parsed
""",
    firsts="""
SELECT * FROM coded QUALIFY row_number() OVER (PARTITION BY industry_code ORDER BY line_no) = 1
""",
    names=values_table(SUPERSECTOR_NAMES, ("supersector_code", "supersector_name")),
)
