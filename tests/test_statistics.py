"""Hand-computed statistics, distributions, correlation and the power-law fit."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest

from vintagelens.operators import arrivals, distributions, fit, stats, windows

D = dt.date


def _months(n):
    return [D(2020 + i // 12, i % 12 + 1, 1) for i in range(n)]


def test_shares_count_every_row(spark):
    rows = [("A", 1.0), ("A", 0.0), ("A", -1.0), ("A", None)]
    df = spark.createDataFrame(rows, "industry_name string, revision_1month_pct double")
    (r,) = stats.directional_bias(df).collect()
    assert (r.pct_upward, r.pct_downward, r.net_bias) == (25.0, 25.0, -25.0)


def test_rolling_frame_is_rows_and_needs_six_values(spark):
    r1 = [1.0, -2.0, 3.0, None, -4.0, 5.0, -6.0, None]
    rows = [("S", d, v, 100.0) for d, v in zip(_months(8), r1)]
    df = spark.createDataFrame(rows, "series_id string, obs_date date, revision_1month double, estimate_t double")
    got = [r.rolling_abs for r in windows.rolling_magnitude(df).orderBy("obs_date").collect()]
    assert got[:6] == [None] * 6
    assert got[6:] == [pytest.approx(3.5), pytest.approx(3.5)]


def test_trimmed_histogram_threshold(spark):
    rows = [("S", v) for v in (1.0, -2.0, 3.0, -100.0)]
    df = spark.createDataFrame(rows, "series_id string, revision_1month double")
    out = distributions.trimmed_histogram(df, "revision_1month", ["series_id"]).collect()
    assert out[0].threshold == pytest.approx(94.18)
    assert out[0].n_kept == 3
    assert sum(r.n for r in out) == 3


def test_histogram_bins_are_half_open_except_the_last(spark):
    df = spark.createDataFrame([("S", float(v)) for v in (0, 1, 2, 3)], "series_id string, x double")
    got = [r.n for r in distributions.histogram(df, "x", ["series_id"], 3).orderBy("bin").collect()]
    assert got == [1, 1, 2]


def test_constant_values_widen_the_range(spark):
    df = spark.createDataFrame([("S", 5.0), ("S", 5.0)], "series_id string, x double")
    out = distributions.histogram(df, "x", ["series_id"], 30).orderBy("bin").collect()
    assert out[0].lower == 4.5 and out[-1].upper == pytest.approx(5.5)
    assert sum(r.n for r in out) == 2 and len(out) == 30


def test_histogram_matches_numpy(spark):
    rng = np.random.default_rng(7)
    values = rng.normal(size=500).round(1)
    df = spark.createDataFrame([("S", float(v)) for v in values], "series_id string, x double")
    got = [r.n for r in distributions.histogram(df, "x", ["series_id"], 30).orderBy("bin").collect()]
    expected, _ = np.histogram(values, bins=30)
    assert got == expected.tolist()


def test_unweighted_mean_of_sector_means(spark):
    rows = [("X", 1.0, 1.0)] * 3 + [("Y", 5.0, 5.0)]
    df = spark.createDataFrame(rows, "industry_name string, revision_1month_pct double, revision_2month_pct double")
    out = stats.sector_horizon_magnitude(df).collect()
    assert {r.overall_1m_pct for r in out} == {3.0}


def test_power_law_fit_recovers_exact_curve(spark):
    pts = spark.createDataFrame([(1.0, 8.0), (4.0, 4.0), (16.0, 2.0), (64.0, 1.0)], "avg_employment double, std_revision double")
    (r,) = fit.power_law_fit(pts).collect()
    assert r.a == pytest.approx(8.0, rel=1e-6) and r.b == pytest.approx(-0.5, rel=1e-6)
    assert r.n_points == 4 and r.sse < 1e-12


def test_power_law_fit_minimises_original_units(spark):
    rng = np.random.default_rng(3)
    x = rng.uniform(100, 20000, size=40)
    y = 30 * x ** -0.5 * rng.uniform(0.7, 1.3, size=40)
    pts = spark.createDataFrame([(float(a), float(b)) for a, b in zip(x, y)], "avg_employment double, std_revision double")
    (r,) = fit.power_law_fit(pts).collect()

    def sse(a, b):
        return float(np.sum((y - a * x ** b) ** 2))

    assert r.sse == pytest.approx(sse(r.a, r.b), rel=1e-9)
    # No nearby point does better: the returned pair is a local minimum.
    for da, db in [(1e-3, 0), (-1e-3, 0), (0, 1e-4), (0, -1e-4)]:
        assert sse(r.a * (1 + da), r.b + db) >= r.sse * (1 - 1e-6)


def test_power_law_needs_positive_sizes_and_two_points(spark):
    one = spark.createDataFrame([(1.0, 2.0)], "avg_employment double, std_revision double")
    (r,) = fit.power_law_fit(one).collect()
    assert r.a is None and r.n_points == 1
    assert fit.power_law_curve(one).count() == 0
    neg = spark.createDataFrame([(-1.0, 2.0), (2.0, 3.0)], "avg_employment double, std_revision double")
    assert fit.power_law_fit(neg).collect()[0].a is None


def test_power_law_curve_spans_the_range(spark):
    pts = spark.createDataFrame([(1.0, 8.0), (4.0, 4.0), (16.0, 2.0), (64.0, 1.0)], "avg_employment double, std_revision double")
    rows = fit.power_law_curve(pts).orderBy("i").collect()
    assert len(rows) == 100 and rows[0].x == 1.0 and rows[-1].x == pytest.approx(64.0)
    assert rows[-1].y == pytest.approx(1.0, rel=1e-6)


def test_era_ratios_against_baseline(spark):
    rows = [(D(2019, 1, 1), 1.0), (D(2019, 2, 1), -1.0), (D(2020, 5, 1), 4.0), (D(2020, 6, 1), -4.0), (D(2023, 1, 1), 2.0)]
    df = spark.createDataFrame(rows, "obs_date date, revision_1month_pct double")
    got = {r.era: r for r in stats.era_ratios(stats.era_comparison(df)).collect()}
    assert got["Pre-COVID (2015-2019)"].magnitude_ratio == 1.0
    assert got["COVID Era (2020-2021)"].magnitude_ratio == 4.0
    assert got["Post-COVID (2022+)"].volatility_ratio is None


def test_monthly_contributions_preserve_monthly_sums(spark):
    rows = []
    for i, name in enumerate(["A", "B", "C", "D"]):
        for d in _months(14):
            rows.append((name, d, float((i + 1) * (d.month % 3 - 1))))
    df = spark.createDataFrame(rows, "industry_name string, obs_date date, revision_1month double")
    out = stats.monthly_contributions(df, top_n=2).collect()
    # D has the largest typical monthly mean, then C; A and B become Other.
    assert {r.label for r in out} == {"C", "D", "Other"}
    assert len(out) == 12 * 3
    cells = df.groupBy(df.obs_date.substr(6, 2).alias("m"), "industry_name").avg("revision_1month").collect()
    total = sum(r[2] for r in cells)
    assert sum(r.contribution for r in out) == pytest.approx(total)


def test_approximate_quantiles_stay_within_rank_error(spark):
    rng = np.random.default_rng(11)
    values = rng.exponential(size=3000)
    df = spark.createDataFrame([(2020, float(v)) for v in values], "year int, v double")
    (r,) = distributions.approx_quantiles(df, "v", ["year"]).collect()
    ordered = np.sort(values)
    for q, got in ((0.5, r.q50), (0.9, r.q90), (0.98, r.q98)):
        rank = int(np.searchsorted(ordered, got, side="left"))
        assert got in set(values.tolist())
        assert abs(rank - q * len(values)) <= 0.01 * len(values) + 1


def test_shock_multiplier_needs_both_sides(spark):
    inside_only = spark.createDataFrame([(D(2020, 5, 1), 1.0)], "obs_date date, revision_1month_pct double")
    assert stats.shock_multiplier(inside_only).count() == 0
    both = spark.createDataFrame([(D(2020, 5, 1), 3.0), (D(2019, 5, 1), -1.5)], "obs_date date, revision_1month_pct double")
    (r,) = stats.shock_multiplier(both).collect()
    assert r.multiplier == 2.0 and (r.inside_rows, r.outside_rows) == (1, 1)


def test_top_k_orders_nulls_last_and_breaks_ties_by_name(spark):
    df = spark.createDataFrame([("b", 1.0), ("a", 1.0), ("c", None), ("d", 0.5)], "industry_name string, m double")
    got = [(r.rank, r.industry_name) for r in stats.top_k(df, "m", 3).collect()]
    assert got == [(1, "a"), (2, "b"), (3, "d")]


def test_percentile_clip_keeps_nulls(spark):
    df = spark.createDataFrame([("A", D(2020, 1, 1), float(v)) for v in range(21)] + [("A", D(2021, 1, 1), None)],
                               "industry_name string, quarter_start date, mean_revision double")
    out = distributions.clip_to_percentiles(df).collect()
    assert {r.p05 for r in out} == {1.0} and {r.p95 for r in out} == {19.0}
    assert [r.clipped for r in out if r.mean_revision is None] == [None]
    assert math.isclose(max(r.clipped for r in out if r.clipped is not None), 19.0)


def _brute_series_correlation(rows, min_months=2):
    """Pearson correlation per pair of series in one supersector, over the
    months both have, computed directly."""
    by_series = {}
    for sid, d, v in rows:
        if v is not None:
            by_series.setdefault(sid, {})[d] = v
    out = {}
    ids = sorted(by_series)
    for i, a in enumerate(ids):
        for b in ids[i + 1 :]:
            if a[3:5] != b[3:5]:
                continue
            shared = sorted(set(by_series[a]) & set(by_series[b]))
            if len(shared) < min_months:
                continue
            x = np.array([by_series[a][d] for d in shared])
            y = np.array([by_series[b][d] for d in shared])
            r = None
            if x.std() > 0 and y.std() > 0:
                r = float(np.corrcoef(x, y)[0, 1])
            out[(a, b)] = (len(shared), r)
    return out


def test_load_delays_count_every_copy_and_skip_unmeasurable_rows(spark):
    T = dt.datetime
    rows = [
        ("PAYNSA", D(2024, 1, 1), D(2024, 2, 2), 1.0, T(2024, 2, 2, 23, 0)),  # same day
        ("PAYNSA", D(2024, 1, 1), D(2024, 2, 2), 1.0, T(2024, 2, 5, 1, 0)),  # redelivered copy
        ("PAYNSA", D(2024, 2, 1), D(2024, 3, 8), None, T(2024, 3, 11)),  # withdrawal still counts
        ("CEU0500000001", D(2024, 1, 1), D(2024, 2, 2), 2.0, T(2024, 2, 3)),
        ("SMU0100000000000001", D(2024, 1, 1), D(2024, 2, 2), 3.0, T(2024, 2, 2)),
        ("LNS14000000", D(2024, 1, 1), D(2024, 2, 2), 4.0, T(2024, 2, 4)),
        (None, D(2024, 1, 1), D(2024, 2, 2), 5.0, T(2024, 2, 2)),
        ("CEU0500000001", D(2024, 2, 1), None, 6.0, T(2024, 3, 9)),
        ("CEU0500000001", D(2024, 3, 1), D(2024, 4, 5), 7.0, None),
    ]
    log = spark.createDataFrame(
        rows, "series_id string, obs_date date, realtime_start date, value double, loaded_at timestamp"
    )
    got = {
        (r.series_group, r.delay_days): (r.rows, r.share, r.cumulative_rows, r.cumulative_share)
        for r in arrivals.load_delay_distribution(log).collect()
    }
    third = pytest.approx(1 / 3)
    assert got == {
        ("headline", 0): (1, third, 1, third),
        ("headline", 3): (2, pytest.approx(2 / 3), 3, 1.0),
        ("national", 1): (1, 1.0, 1, 1.0),
        ("state", 0): (1, 1.0, 1, 1.0),
        ("other", 2): (1, 1.0, 1, 1.0),
    }
