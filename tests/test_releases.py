"""Release days and benchmark restatements on hand-computed cases."""

from __future__ import annotations

import datetime as dt

import pytest

from vintagelens.operators.releases import benchmark_restatements, release_calendar
from vintagelens.sources.vintage_log import VINTAGE_LOG_SCHEMA, ingest_vintage_log

LOADED = dt.datetime(2021, 6, 1)
SERIES = "CEU0000000001"
VERSIONS = "series_id string, obs_date date, realtime_start date, value double"


def versions(spark, rows):
    log = [(SERIES, month, start, value, LOADED) for month, start, value in rows]
    return ingest_vintage_log(spark.createDataFrame(log * 2, VINTAGE_LOG_SCHEMA))


def test_a_month_released_after_the_probe_day_is_marked(spark):
    jan, feb, mar = (dt.date(2020, m, 1) for m in (1, 2, 3))
    rows = [(jan, dt.date(2020, 2, 7), 1.0), (feb, dt.date(2020, 3, 8), None), (jan, dt.date(2020, 3, 6), 2.0), (jan, dt.date(2020, 4, 3), 3.0)]
    found = {r.release_month: r for r in release_calendar(versions(spark, rows)).collect()}
    assert len(found) == 3
    assert tuple(found[feb])[2:] == (dt.date(2020, 2, 7), jan, dt.date(2020, 2, 7), dt.date(2020, 2, 7), False)
    assert tuple(found[mar])[2:] == (dt.date(2020, 3, 6), feb, dt.date(2020, 3, 7), dt.date(2020, 3, 8), True)
    april = found[dt.date(2020, 4, 1)]
    assert (april.due_month, april.first_release, april.after_probe) == (mar, None, None)


def test_the_benchmark_compares_with_the_value_at_the_end_of_january(spark):
    october, november, june, may = (dt.date(2020, m, 1) for m in (10, 11, 6, 5))
    rows = [
        (october, dt.date(2020, 11, 6), 90.0), (october, dt.date(2021, 1, 31), 100.0),
        (october, dt.date(2021, 2, 1), 104.0), (october, dt.date(2021, 2, 5), 110.0), (october, dt.date(2021, 3, 5), 7.0),
        (november, dt.date(2020, 12, 4), 5.0), (november, dt.date(2021, 2, 5), 6.0),
        (june, dt.date(2020, 7, 2), 0.0), (june, dt.date(2021, 2, 5), 3.0),
        (may, dt.date(2020, 6, 5), 4.0), (may, dt.date(2020, 7, 2), None), (may, dt.date(2021, 2, 5), 4.0),
    ]
    found = {r.obs_date: tuple(r)[3:] for r in benchmark_restatements(versions(spark, rows)).collect()}
    assert set(found) == {october, june, may}
    assert found[october] == (100.0, 110.0, 10.0, pytest.approx(10.0))
    assert found[june] == (0.0, 3.0, 3.0, None)
    assert found[may] == (None, 4.0, None, None)


def test_benchmarks_shuffle_the_versions_once(spark, capsys):
    month, january, february = dt.date(2020, 5, 1), dt.date(2021, 1, 8), dt.date(2021, 2, 5)
    clean = spark.createDataFrame([(SERIES, month, january, 1.0), (SERIES, month, february, 2.0)], VERSIONS)
    capsys.readouterr()
    benchmark_restatements(clean).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_benchmarks_of_repeated_disputed_and_incomplete_rows(spark):
    month, before, after = dt.date(2020, 5, 1), dt.date(2021, 1, 8), dt.date(2021, 2, 5)
    later = LOADED + dt.timedelta(days=1)
    rows = [
        (SERIES, month, before, 4.0, LOADED), (SERIES, month, before, 5.0, later), (SERIES, month, before, None, later),
        (SERIES, month, after, 6.0, None), (SERIES, month, after, None, None),
        (None, month, after, 7.0, LOADED), (SERIES, None, after, 7.0, LOADED), (SERIES, month, None, 7.0, LOADED),
        ("", month, after, None, LOADED), ("first seen", month, after, 0.0, LOADED),
    ]
    log = ingest_vintage_log(spark.createDataFrame(rows * 2, VINTAGE_LOG_SCHEMA))
    found = {r.series_id: tuple(r)[1:] for r in benchmark_restatements(log).collect()}
    assert found == {
        SERIES: (2021, month, 5.0, 6.0, 1.0, pytest.approx(20.0)),
        "": (2021, month, None, None, None, None),
        "first seen": (2021, month, None, 0.0, None, None),
    }


def test_an_empty_log_has_no_releases(spark):
    none = versions(spark, [])
    assert release_calendar(none).count() == 0 and benchmark_restatements(none).count() == 0
