"""Hand-computed alignment cases: one month (2024-01), probes on 02-07,
03-07 and 04-07, and versions published before, on and after them."""

from __future__ import annotations

import datetime as dt

import pytest
from vintagelens.operators.revisions import build_revision_table, missing_initial_estimates

D = dt.date
LOAD = dt.datetime(2024, 5, 1)

# (case, [(publication date, value)], expected (t, t1, t2, r1, p1, r2, p2, cum, cum_pct) or None)
CASES = [
    ("ordinary", [(D(2024, 2, 2), 200.0), (D(2024, 3, 1), 250.0), (D(2024, 4, 5), 225.0)],
     (200, 250, 225, 50, 25, -25, -10, 25, 12.5)),
    ("on_probe", [(D(2024, 2, 7), 100.0), (D(2024, 3, 7), 125.0), (D(2024, 4, 8), 999.0)],
     (100, 125, 125, 25, 25, 0, 0, 25, 25)),
    ("late_second", [(D(2024, 2, 2), 100.0), (D(2024, 3, 8), 110.0), (D(2024, 4, 5), 150.0)],
     (100, 100, 150, 0, 0, 50, 50, 50, 50)),
    ("zero_base", [(D(2024, 2, 2), 0.0), (D(2024, 3, 1), 4.0), (D(2024, 4, 5), 5.0)],
     (0, 4, 5, 4, None, 1, 25, 5, None)),
    ("middle_withdrawn", [(D(2024, 2, 2), 100.0), (D(2024, 3, 1), None), (D(2024, 4, 5), 75.0)],
     (100, None, 75, None, None, None, None, -25, -25)),
    ("last_withdrawn", [(D(2024, 2, 2), 100.0), (D(2024, 3, 1), 150.0), (D(2024, 4, 5), None)],
     (100, 150, None, 50, 50, None, None, None, None)),
    ("never_revised", [(D(2024, 2, 2), 100.0)], (100, 100, 100, 0, 0, 0, 0, 0, 0)),
    ("late_first", [(D(2024, 2, 8), 100.0), (D(2024, 3, 1), 110.0)], None),
]


@pytest.fixture(scope="module")
def log(spark):
    rows = []
    for case, versions in ((c, v) for c, v, _ in CASES):
        for published, value in versions:
            rows.append((case, D(2024, 1, 1), published, value, LOAD))
            # A repeated delivery of every version changes nothing.
            rows.append((case, D(2024, 1, 1), published, value, LOAD + dt.timedelta(days=3)))
    schema = "series_id string, obs_date date, realtime_start date, value double, loaded_at timestamp"
    return spark.createDataFrame(rows, schema)


def _close(a, b):
    if a is None or b is None:
        return a is None and b is None
    return abs(a - b) < 1e-9


@pytest.mark.parametrize("case,versions,expected", CASES, ids=[c[0] for c in CASES])
def test_alignment_case(log, case, versions, expected):
    rev = build_revision_table(log, "2024-01-01", "2024-01-31", "2025-09-30").where(f"series_id = '{case}'")
    rows = rev.collect()
    if expected is None:
        assert rows == []
        return
    (r,) = rows
    got = (r.estimate_t, r.estimate_t1, r.estimate_t2, r.revision_1month, r.revision_1month_pct,
           r.revision_2month, r.revision_2month_pct, r.rev2_cum, r.rev2_cum_pct)
    assert all(_close(g, e) for g, e in zip(got, expected)), (got, expected)
    assert r.vintage_t == D(2024, 2, 7)
    assert r.vintage_t1 == (D(2024, 3, 7) if r.estimate_t1 is not None else None)
    assert r.vintage_t2 == (D(2024, 4, 7) if r.estimate_t2 is not None else None)
    assert r.revision_t1_to_t2 == r.rev2_incr == r.revision_2month
    assert r.rev2_incr_pct == r.revision_2month_pct


def test_known_through_hides_unpublished_revisions(log):
    (r,) = build_revision_table(log, "2024-01-01", "2024-01-31", "2024-03-31").where(
        "series_id = 'never_revised'").collect()
    assert r.estimate_t1 == 100 and r.estimate_t2 is None and r.vintage_t2 is None


def test_late_first_release_is_reported(log):
    rows = {r.series_id: r for r in missing_initial_estimates(log, "2024-01-01", "2024-01-31").collect()}
    assert set(rows) == {"late_first"}
    assert rows["late_first"].reason == "late_first_release"
    assert rows["late_first"].days_late == 1
    assert rows["late_first"].first_release == D(2024, 2, 8)


def test_withdrawn_first_estimate_is_reported(spark):
    # Made-up versions: the figure visible at the first probe is a withdrawal.
    rows = [("w", D(2024, 1, 1), D(2024, 2, 2), 5.0, LOAD), ("w", D(2024, 1, 1), D(2024, 2, 5), None, LOAD)]
    log = spark.createDataFrame(rows, "series_id string, obs_date date, realtime_start date, value double, loaded_at timestamp")
    (r,) = missing_initial_estimates(log, "2024-01-01", "2024-01-31").collect()
    assert r.reason == "withdrawn" and r.days_late is None


def test_conflicting_copies_resolve_the_same_way_everywhere(spark):
    # Made-up conflicting deliveries of one version: the latest load wins and,
    # at equal load times, a figure wins over a withdrawal.
    rows = [
        ("c", D(2024, 1, 1), D(2024, 2, 2), 1.0, LOAD),
        ("c", D(2024, 1, 1), D(2024, 2, 2), 2.0, LOAD + dt.timedelta(hours=1)),
        ("c", D(2024, 1, 1), D(2024, 3, 2), None, LOAD),
        ("c", D(2024, 1, 1), D(2024, 3, 2), 7.0, LOAD),
    ]
    log = spark.createDataFrame(rows, "series_id string, obs_date date, realtime_start date, value double, loaded_at timestamp")
    for parts in (1, 3):
        (r,) = build_revision_table(log.repartition(parts), "2024-01-01", "2024-01-31").collect()
        assert (r.estimate_t, r.estimate_t1, r.estimate_t2) == (2.0, 7.0, 7.0)


def test_start_after_end_is_rejected(log):
    with pytest.raises(ValueError):
        build_revision_table(log, "2024-02-01", "2024-01-01")
