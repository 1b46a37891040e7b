"""Reference SQL for the revision statistics, windows and distributions."""

from vintagelens.plans.datasets_sql import over_detail, over_headline, over_revisions, over_sectors

_SUPERSECTOR = """CASE WHEN starts_with(series_id, 'CEU') THEN substr(series_id, 4, 2)
     WHEN starts_with(series_id, 'SMU') THEN substr(series_id, 11, 2)
     WHEN series_id = 'PAYNSA' THEN '00' END"""

_ERA = """CASE WHEN obs_date < DATE '2020-01-01' THEN 'Pre-COVID (2015-2019)'
     WHEN obs_date <= DATE '2021-12-31' THEN 'COVID Era (2020-2021)'
     ELSE 'Post-COVID (2022+)' END"""

_ERA_ORDER = """CASE WHEN obs_date < DATE '2020-01-01' THEN 1
     WHEN obs_date <= DATE '2021-12-31' THEN 2 ELSE 3 END"""


def _corr(y: str, x: str) -> str:
    r = f"regr_sxy({y}, {x}) / nullif(sqrt(regr_sxx({y}, {x}) * regr_syy({y}, {x})), 0)"
    return f"CASE WHEN regr_count({y}, {x}) >= 2 AND ({r}) IS NOT NULL THEN greatest(-1.0, least(1.0, {r})) END"


# ------------------------------------------------------------- every series

SERIES_REVISION_STATS = over_revisions(
    """
SELECT series_id, count(*) AS n_obs, avg(estimate_t) AS avg_estimate_t,
       avg(revision_1month) AS avg_1m, stddev_samp(revision_1month) AS std_1m,
       avg(abs(revision_1month)) AS avg_abs_1m,
       avg(revision_2month) AS avg_2m, stddev_samp(revision_2month) AS std_2m,
       avg(abs(revision_2month)) AS avg_abs_2m,
       avg(revision_1month_pct) AS avg_1m_pct, stddev_samp(revision_1month_pct) AS std_1m_pct,
       avg(abs(revision_1month_pct)) AS avg_abs_1m_pct,
       avg(revision_2month_pct) AS avg_2m_pct, stddev_samp(revision_2month_pct) AS std_2m_pct,
       avg(abs(revision_2month_pct)) AS avg_abs_2m_pct,
       100.0 * count(*) FILTER (WHERE revision_1month > 0) / count(*) AS pct_upward
FROM rev GROUP BY series_id
"""
)

SERIES_DIRECTIONAL_BIAS = over_revisions(
    """
SELECT series_id,
       100.0 * count(*) FILTER (WHERE revision_1month_pct > 0) / count(*) AS pct_upward,
       100.0 * count(*) FILTER (WHERE revision_1month_pct < 0) / count(*) AS pct_downward,
       100.0 * count(*) FILTER (WHERE revision_1month_pct > 0) / count(*) - 50 AS net_bias,
       count(*) AS n_rows
FROM rev GROUP BY series_id
"""
)

SERIES_ROLLING_MAGNITUDE = over_revisions(
    """
SELECT series_id, obs_date, revision_1month,
       CASE WHEN count(revision_1month) OVER w >= 6 THEN avg(abs(revision_1month)) OVER w END AS rolling_abs,
       revision_pct,
       CASE WHEN count(revision_pct) OVER w >= 6 THEN avg(abs(revision_pct)) OVER w END AS rolling_abs_pct
FROM (SELECT *, revision_1month / nullif(estimate_t, 0) * 100 AS revision_pct FROM rev)
WINDOW w AS (PARTITION BY series_id ORDER BY obs_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""
)

SERIES_ANNUAL_REVISIONS = over_revisions(
    """
SELECT series_id, CAST(year(obs_date) AS INTEGER) AS year, avg(revision_1month) AS mean_revision,
       avg(abs(revision_1month)) AS avg_abs_revision, count(*) AS n_months
FROM rev GROUP BY series_id, year(obs_date)
"""
)

SERIES_ERA_COMPARISON = over_revisions(
    """
SELECT series_id, era, avg_abs_revision, std_revision,
       avg_abs_revision / nullif(max(avg_abs_revision) FILTER (WHERE era = 'Pre-COVID (2015-2019)')
                                 OVER (PARTITION BY series_id), 0) AS magnitude_ratio,
       std_revision / nullif(max(std_revision) FILTER (WHERE era = 'Pre-COVID (2015-2019)')
                             OVER (PARTITION BY series_id), 0) AS volatility_ratio
FROM (
  SELECT series_id, """
    + _ERA
    + """ AS era, avg(abs(revision_1month_pct)) AS avg_abs_revision,
         stddev_samp(revision_1month_pct) AS std_revision
  FROM rev GROUP BY ALL
)
"""
)

SUPERSECTOR_REVISION_STATS = over_revisions(
    f"""
SELECT supersector_code, count(DISTINCT series_id) AS n_series, count(*) AS n_rows,
       avg(abs(revision_1month_pct)) AS avg_abs_1m_pct, stddev_samp(revision_1month_pct) AS std_1m_pct,
       avg(revision_1month) AS avg_1m,
       100.0 * count(*) FILTER (WHERE revision_1month_pct > 0) / count(*) AS pct_upward
FROM (SELECT *, {_SUPERSECTOR} AS supersector_code FROM rev)
WHERE supersector_code IS NOT NULL GROUP BY supersector_code
"""
)

STATE_REVISION_STATS = over_revisions(
    """
SELECT substr(series_id, 4, 2) AS state_code, count(DISTINCT series_id) AS n_series, count(*) AS n_rows,
       avg(abs(revision_1month_pct)) AS avg_abs_1m_pct, stddev_samp(revision_1month_pct) AS std_1m_pct,
       avg(abs(revision_2month_pct)) AS avg_abs_2m_pct,
       count(*) FILTER (WHERE estimate_t = 0) AS zero_base_rows
FROM rev WHERE starts_with(series_id, 'SMU') GROUP BY substr(series_id, 4, 2)
"""
)

TOP_VOLATILE_SERIES_BY_SUPERSECTOR = over_revisions(
    f"""
SELECT supersector_code, CAST(rank AS INTEGER) AS rank, series_id, std_revision FROM (
  SELECT *, row_number() OVER (PARTITION BY supersector_code ORDER BY std_revision DESC, series_id) AS rank
  FROM (SELECT series_id, {_SUPERSECTOR} AS supersector_code, stddev_samp(revision_1month_pct) AS std_revision
        FROM rev GROUP BY series_id)
  WHERE supersector_code IS NOT NULL AND std_revision IS NOT NULL
) WHERE rank <= 10
"""
)

SERIES_CORRELATION_WITHIN_SUPERSECTOR = over_revisions(
    f"""
SELECT a.supersector_code, a.series_id AS series_a, b.series_id AS series_b, count(*) AS n_months,
       {_corr("a.v", "b.v")} AS correlation
FROM vals a JOIN vals b
  ON a.supersector_code = b.supersector_code AND a.obs_date = b.obs_date AND a.series_id < b.series_id
GROUP BY a.supersector_code, a.series_id, b.series_id
HAVING count(*) >= 2
""",
    vals=f"""
SELECT series_id, obs_date, revision_1month_pct AS v, {_SUPERSECTOR} AS supersector_code
FROM rev WHERE revision_1month_pct IS NOT NULL AND ({_SUPERSECTOR}) IS NOT NULL
""",
)

# ----------------------------------------------------------- headline total

ANNUAL_REVISIONS = over_headline(
    """
SELECT CAST(year(obs_date) AS INTEGER) AS year, avg(revision_1month) AS mean_revision,
       avg(abs(revision_1month)) AS avg_abs_revision, count(revision_1month) AS n_months
FROM head GROUP BY year(obs_date)
"""
)

HORIZON_MAGNITUDE = over_headline(
    """
SELECT avg(abs(revision_1month)) AS avg_abs_1m, avg(abs(revision_2month)) AS avg_abs_2m,
       count(revision_1month) AS n_1m, count(revision_2month) AS n_2m
FROM head
"""
)

HEADLINE_SUMMARY = over_headline(
    """
SELECT avg(abs(revision_1month)) AS mean_abs_revision, stddev_samp(revision_1month) AS std_revision,
       100.0 * count(*) FILTER (WHERE revision_1month > 0) / nullif(count(*), 0) AS pct_upward,
       max(abs(revision_1month)) AS max_abs_revision, count(*) AS n_rows
FROM head
"""
)

ROLLING_MAGNITUDE = over_headline(
    """
SELECT obs_date, revision_1month,
       CASE WHEN count(revision_1month) OVER w >= 6 THEN avg(abs(revision_1month)) OVER w END AS rolling_abs
FROM head WINDOW w AS (ORDER BY obs_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""
)

ROLLING_MAGNITUDE_PCT = over_headline(
    """
SELECT obs_date, revision_pct,
       CASE WHEN count(revision_pct) OVER w >= 6 THEN avg(abs(revision_pct)) OVER w END AS rolling_abs_pct
FROM (SELECT obs_date, revision_1month / nullif(estimate_t, 0) * 100 AS revision_pct FROM head)
WINDOW w AS (ORDER BY obs_date ROWS BETWEEN 11 PRECEDING AND CURRENT ROW)
"""
)


def _histogram(values: str, extra_cols: str = "") -> str:
    """30 bins over ``vals(x)``: [lower, upper) except the last, closed."""
    return f"""
SELECT CAST(b.i AS INTEGER) AS bin, s.lo + b.i * s.w AS lower, s.lo + (b.i + 1) * s.w AS upper,
       (SELECT count(*) FROM {values} v
         WHERE v.x >= s.lo + b.i * s.w AND (v.x < s.lo + (b.i + 1) * s.w OR (b.i = 29 AND v.x <= s.hi))) AS n
       {extra_cols}
FROM (SELECT lo, hi, (hi - lo) / 30 AS w, mean_revision FROM (
        SELECT CASE WHEN min(x) = max(x) THEN min(x) - 0.5 ELSE min(x) END AS lo,
               CASE WHEN min(x) = max(x) THEN max(x) + 0.5 ELSE max(x) END AS hi,
               avg(x) AS mean_revision, count(*) AS n FROM {values}) WHERE n > 0) s,
     range(30) AS b(i)
"""


REVISION_HISTOGRAM = over_headline(
    _histogram("vals", ", s.mean_revision"),
    vals="SELECT revision_1month AS x FROM head WHERE revision_1month IS NOT NULL",
)

TRIMMED_HISTOGRAM = over_headline(
    _histogram("kept", ", t.threshold, t.n_kept, s.mean_revision").replace(
        "range(30) AS b(i)", "range(30) AS b(i), (SELECT (SELECT threshold FROM thr) AS threshold, "
        "(SELECT count(*) FROM kept) AS n_kept) t"
    ),
    vals="SELECT revision_1month AS x FROM head WHERE revision_1month IS NOT NULL",
    thr="SELECT quantile_cont(abs(x), 0.98) AS threshold FROM vals",
    kept="SELECT x FROM vals WHERE abs(x) <= (SELECT threshold FROM thr)",
)

# ------------------------------------------------------------ broad sectors

NET_REVISION = over_sectors(
    """
SELECT industry_name, avg(revision_1month_pct) AS mean_revision,
       coalesce(avg(revision_1month_pct) < 0, false) AS is_negative, count(*) AS n_rows
FROM sectors GROUP BY industry_name
"""
)

REVISION_MAGNITUDE = over_sectors(
    """
SELECT industry_name, avg(abs(revision_1month_pct)) AS avg_abs_revision,
       count(revision_1month_pct) AS n_values
FROM sectors GROUP BY industry_name
"""
)

SECTOR_HORIZON_MAGNITUDE = over_sectors(
    """
SELECT industry_name, a1 AS avg_abs_1m_pct, a2 AS avg_abs_2m_pct,
       avg(a1) OVER () AS overall_1m_pct, avg(a2) OVER () AS overall_2m_pct
FROM (SELECT industry_name, avg(abs(revision_1month_pct)) AS a1, avg(abs(revision_2month_pct)) AS a2
      FROM sectors GROUP BY industry_name)
"""
)

SIZE_VS_VOLATILITY = over_sectors(
    """
SELECT industry_name, avg(estimate_t) AS avg_employment, stddev_samp(revision_1month_pct) AS std_revision
FROM sectors GROUP BY industry_name
"""
)

REVISION_MATRIX = over_sectors(
    """
SELECT obs_date, industry_name, arg_min(revision_1month_pct, series_id) AS value
FROM sectors WHERE revision_1month_pct IS NOT NULL GROUP BY obs_date, industry_name
"""
)

SECTOR_CORRELATION = over_sectors(
    f"""
SELECT n1.industry_name AS sector_a, n2.industry_name AS sector_b,
       count(b.value) AS n_months, {_corr("a.value", "b.value")} AS correlation
FROM names n1 JOIN names n2 ON n1.industry_name >= n2.industry_name
LEFT JOIN cells a ON a.industry_name = n1.industry_name
LEFT JOIN cells b ON b.industry_name = n2.industry_name AND b.obs_date = a.obs_date
GROUP BY n1.industry_name, n2.industry_name
""",
    cells="""
SELECT obs_date, industry_name, arg_min(revision_1month_pct, series_id) AS value
FROM sectors WHERE revision_1month_pct IS NOT NULL GROUP BY obs_date, industry_name
""",
    names="SELECT DISTINCT industry_name FROM cells",
)

QUARTERLY_REVISIONS = over_sectors(
    """
SELECT industry_name, CAST(date_trunc('quarter', obs_date) AS DATE) AS quarter_start,
       'Q' || quarter(min(obs_date)) || ' ' || year(min(obs_date)) AS quarter_label,
       avg(revision_1month_pct) AS mean_revision
FROM sectors GROUP BY industry_name, date_trunc('quarter', obs_date)
"""
)

CLIP_TO_PERCENTILES = over_sectors(
    """
SELECT industry_name, quarter_start, mean_revision,
       CASE WHEN mean_revision IS NOT NULL THEN least(greatest(mean_revision, p05), p95) END AS clipped, p05, p95
FROM cells, (SELECT quantile_cont(mean_revision, 0.05) AS p05, quantile_cont(mean_revision, 0.95) AS p95 FROM cells)
""",
    cells="""
SELECT industry_name, CAST(date_trunc('quarter', obs_date) AS DATE) AS quarter_start,
       avg(revision_1month_pct) AS mean_revision
FROM sectors GROUP BY industry_name, date_trunc('quarter', obs_date)
""",
)

MONTHLY_SEASONALITY = over_sectors(
    """
SELECT CAST(m AS INTEGER) AS month, strftime(make_date(2000, CAST(m AS INTEGER), 1), '%b') AS month_name,
       a AS avg_abs_revision, avg(a) OVER () AS overall, coalesce(a > avg(a) OVER (), false) AS above_average
FROM (SELECT month(obs_date) AS m, avg(abs(revision_1month_pct)) AS a FROM sectors GROUP BY month(obs_date))
"""
)

MONTHLY_CONTRIBUTIONS = over_sectors(
    """
SELECT CAST(ms.m AS INTEGER) AS month, strftime(make_date(2000, CAST(ms.m AS INTEGER), 1), '%b') AS month_name,
       l.label, coalesce(sum(c.cell_mean), 0.0) AS contribution
FROM (SELECT DISTINCT label FROM labelled) l CROSS JOIN range(1, 13) AS ms(m)
LEFT JOIN labelled c ON c.label = l.label AND c.m = ms.m
GROUP BY ms.m, l.label
""",
    cells="""
SELECT month(obs_date) AS m, industry_name, avg(revision_1month) AS cell_mean
FROM sectors GROUP BY month(obs_date), industry_name
""",
    top="""
SELECT industry_name FROM (SELECT industry_name, avg(abs(cell_mean)) AS score FROM cells GROUP BY industry_name)
ORDER BY score DESC NULLS LAST, industry_name LIMIT 10
""",
    labelled="""
SELECT m, CASE WHEN industry_name IN (SELECT industry_name FROM top) THEN industry_name ELSE 'Other' END AS label,
       cell_mean
FROM cells
""",
)

ERA_COMPARISON = over_sectors(
    f"""
SELECT {_ERA} AS era, {_ERA_ORDER} AS era_order, avg(abs(revision_1month_pct)) AS avg_abs_revision,
       stddev_samp(revision_1month_pct) AS std_revision, count(*) AS n_rows
FROM sectors GROUP BY ALL
"""
)

ERA_RATIOS = over_sectors(
    """
SELECT era, era_order,
       a / nullif((SELECT a FROM eras WHERE era = 'Pre-COVID (2015-2019)'), 0) AS magnitude_ratio,
       s / nullif((SELECT s FROM eras WHERE era = 'Pre-COVID (2015-2019)'), 0) AS volatility_ratio
FROM eras
""",
    eras=f"""
SELECT {_ERA} AS era, {_ERA_ORDER} AS era_order, avg(abs(revision_1month_pct)) AS a,
       stddev_samp(revision_1month_pct) AS s
FROM sectors GROUP BY ALL
""",
)

DIRECTIONAL_BIAS = over_sectors(
    """
SELECT industry_name,
       100.0 * count(*) FILTER (WHERE revision_1month_pct > 0) / count(*) AS pct_upward,
       100.0 * count(*) FILTER (WHERE revision_1month_pct < 0) / count(*) AS pct_downward,
       100.0 * count(*) FILTER (WHERE revision_1month_pct > 0) / count(*) - 50 AS net_bias
FROM sectors GROUP BY industry_name
"""
)


def _top3(metric_sql: str, metric: str, source: str) -> str:
    return f"""
SELECT CAST(row_number() OVER (ORDER BY {metric} DESC NULLS LAST, industry_name) AS INTEGER) AS rank,
       industry_name, {metric}
FROM (SELECT industry_name, {metric_sql} AS {metric} FROM {source} GROUP BY industry_name)
ORDER BY rank LIMIT 3
"""


TOP_VOLATILE = over_sectors(_top3("stddev_samp(revision_1month_pct)", "std_revision", "sectors"))

TOP_MAGNITUDE = over_sectors(_top3("avg(abs(revision_1month_pct))", "avg_abs_revision", "sectors"))

# ---------------------------------------------------------- detail drill-down

DETAIL_NET_REVISION = over_detail(
    """
SELECT industry_name, avg(revision_1month_pct) AS mean_revision,
       coalesce(avg(revision_1month_pct) < 0, false) AS is_negative
FROM detail WHERE industry_name IS NOT NULL GROUP BY industry_name
"""
)

DETAIL_REVISION_MAGNITUDE = over_detail(
    """
SELECT industry_name, avg(abs(revision_1month_pct)) AS avg_abs_revision
FROM detail WHERE industry_name IS NOT NULL GROUP BY industry_name
"""
)

DETAIL_DIRECTIONAL_BIAS = over_detail(
    """
SELECT industry_name,
       100.0 * count(*) FILTER (WHERE revision_1month_pct > 0) / count(*) AS pct_upward,
       100.0 * count(*) FILTER (WHERE revision_1month_pct < 0) / count(*) AS pct_downward,
       100.0 * count(*) FILTER (WHERE revision_1month_pct > 0) / count(*) - 50 AS net_bias
FROM detail WHERE industry_name IS NOT NULL GROUP BY industry_name
"""
)

DETAIL_TOP_MAGNITUDE = over_detail(
    _top3("avg(abs(revision_1month_pct))", "avg_abs_revision", "(SELECT * FROM detail WHERE industry_name IS NOT NULL)")
)

POOLED_SUMMARY = over_detail(
    """
SELECT avg(abs(revision_1month_pct)) AS mean_abs_revision, stddev_samp(revision_1month_pct) AS std_revision,
       100.0 * count(*) FILTER (WHERE revision_1month_pct > 0) / nullif(count(*), 0) AS pct_upward,
       count(*) AS n_rows, count(DISTINCT industry_name) AS n_industries
FROM detail
"""
)

SHOCK_MULTIPLIER = over_detail(
    """
SELECT i AS inside_avg_abs, o AS outside_avg_abs, CASE WHEN o > 0 THEN i / o END AS multiplier,
       ni AS inside_rows, no AS outside_rows
FROM (
  SELECT avg(abs(revision_1month_pct)) FILTER (WHERE inside) AS i,
         avg(abs(revision_1month_pct)) FILTER (WHERE NOT inside) AS o,
         count(*) FILTER (WHERE inside) AS ni, count(*) FILTER (WHERE NOT inside) AS no
  FROM (SELECT *, obs_date BETWEEN DATE '2020-03-01' AND DATE '2021-06-30' AS inside FROM detail)
) WHERE ni > 0 AND no > 0
"""
)

SUBGROUP_MAGNITUDE = over_detail(
    """
SELECT subgroup, industry_name, a AS avg_abs_revision, avg(a) OVER (PARTITION BY subgroup) AS subgroup_mean
FROM (SELECT supersector_name AS subgroup, industry_name, avg(abs(revision_1month_pct)) AS a
      FROM detail WHERE industry_name IS NOT NULL GROUP BY supersector_name, industry_name)
"""
)

