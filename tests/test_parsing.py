"""Parsing of service responses and of the classification file."""

from __future__ import annotations

import datetime as dt
import re

import pytest

from vintagelens.operators.hierarchy import expand_supersector
from vintagelens.sources.api_responses import RESPONSE_SCHEMA, clean_snapshots, rejected_value_counts
from vintagelens.sources.classification import industry_universe, parse_industries
from vintagelens.sources import vintage_log
from vintagelens.sources.vintage_log import VINTAGE_LOG_SCHEMA, distinct_versions, land_vintage_log, versions_by_year

D = dt.date
T = dt.datetime(2025, 10, 1)


def _responses(spark, rows):
    return spark.createDataFrame(rows, RESPONSE_SCHEMA)


def test_only_finite_numbers_survive(spark):
    obs = [("2024-01-01", "1.5"), ("2024-02-01", "."), ("2024-03-01", ""), ("2024-04-01", "abc"),
           ("2024-05-01", None), ("2024-06-01", " 2.5 "), ("2024-07-01", "NaN"), ("2024-08-01", "inf"),
           ("2024-09-01", "1,024.5"), ("2024-10-01", "n/a"), ("2024-13-01", "3.0"), ("2024-11-01", "1e3")]
    df = _responses(spark, [(1, "S", D(2024, 12, 7), D(2023, 10, 1), D(2025, 1, 1), T, 200, obs)])
    got = {r.obs_date: r.value for r in clean_snapshots(df).collect()}
    assert got == {D(2024, 1, 1): 1.5, D(2024, 6, 1): 2.5, D(2024, 11, 1): 1000.0}
    (counts,) = rejected_value_counts(df).collect()
    assert counts.n_elements == 12 and counts.n_bad_dates == 1


def test_last_valid_element_wins_for_a_repeated_month(spark):
    obs = [("2024-01-01", "1"), ("2024-01-01", "2"), ("2024-01-01", ".")]
    df = _responses(spark, [(1, "S", D(2024, 2, 7), D(2023, 10, 1), D(2024, 5, 1), T, 200, obs)])
    assert [r.value for r in clean_snapshots(df).collect()] == [2.0]


def test_latest_successful_response_counts(spark):
    rows = [
        (1, "S", D(2024, 2, 7), D(2023, 10, 1), D(2024, 5, 1), T, 200, [("2024-01-01", "1")]),
        (2, "S", D(2024, 2, 7), D(2023, 10, 1), D(2024, 5, 1), T + dt.timedelta(hours=1), 200, [("2024-01-01", "2")]),
        (3, "S", D(2024, 2, 7), D(2023, 10, 1), D(2024, 5, 1), T + dt.timedelta(hours=1), 200, [("2024-01-01", "3")]),
        (4, "S", D(2024, 2, 7), D(2023, 10, 1), D(2024, 5, 1), T + dt.timedelta(hours=2), 503, None),
        (5, "E", D(2024, 2, 7), D(2023, 10, 1), D(2024, 5, 1), T, 200, []),
    ]
    got = [(r.series_id, r.value) for r in clean_snapshots(_responses(spark, rows)).collect()]
    assert got == [("S", 3.0)]


def _lines(spark, lines):
    header = "industry_code\tnaics_code\tpublishing_status\tindustry_name\tdisplay_level\tselectable\tsort_sequence"
    rows = [(1, header)] + [(i + 2, line) for i, line in enumerate(lines)]
    return spark.createDataFrame(rows, "line_no int, line string")


def test_codes_are_padded_and_levels_need_plain_digits(spark):
    lines = _lines(spark, [
        "5000000\t-\tA\t  Aggregate \t4\tF\t1",
        "123456789\t-\tA\tLong code\t 2\tF\t2",
        "31000000\t-\tA\tDurable\t-1\tF\t3\r",
        "32000000\t-\tA\tNondurable\t\tF\t4",
        "41000000\t-\tA\tShort line",
        "5000000\t-\tA\tRepeated later\t3\tF\t5",
        "",
    ])
    got = {r.industry_code: (r.industry_name, r.display_level) for r in parse_industries(lines).collect()}
    assert got == {
        "05000000": ("Aggregate", 4),
        "123456789": ("Long code", 0),
        "31000000": ("Durable", 0),
        "32000000": ("Nondurable", 0),
    }


def test_universe_names_and_series_ids(spark):
    lines = _lines(spark, ["31000000\t331\tA\tDurable goods\t2\tT\t1", "99000000\t-\tA\tUnknown\t2\tT\t2"])
    got = {r.industry_code: r for r in industry_universe(lines).collect()}
    assert got["31000000"].supersector_name == "Durable goods"
    assert got["31000000"].nsa_series_id == "CEU3100000001"
    assert got["31000000"].sa_series_id == "CES3100000001"
    assert got["99000000"].supersector_name is None


def test_supersector_expansion(spark):
    def codes(c):
        return sorted(r.supersector_code for r in expand_supersector(spark, c).collect())

    assert codes("30") == ["31", "32"]
    assert codes("40") == ["41", "42", "43", "44"]
    assert codes("70") == ["70"]


def test_versions_are_landed_with_one_shuffle(spark, capsys):
    early, late = T, T + dt.timedelta(days=3)
    key, other = ("S", D(2024, 1, 1), D(2024, 2, 2)), ("S", D(2023, 12, 1), D(2024, 2, 2))
    rows = [(*key, 9.0, early), (*key, 1.0, late), (*key, None, late), (*key, 2.0, late), (*key, 8.0, None)] * 3
    rows += [(*other, 5.0, early), (*other, None, late), ("R", *key[1:], None, None)]
    df = spark.createDataFrame(rows, VINTAGE_LOG_SCHEMA).repartition(5)
    made = versions_by_year(df)
    got = {tuple(r[:3]): tuple(r[3:]) for r in made.collect()}
    assert len(got) == made.count() == 3
    assert got[key][0] == 2.0 and got[key][3:] == (15, 2024)  # the latest loaded, then the larger figure
    assert got[other][0] is None and got[other][3:] == (2, 2023)
    assert {(*k, *v[:-1]) for k, v in got.items()} == set(map(tuple, distinct_versions(df).collect()))
    capsys.readouterr()
    versions_by_year(spark.createDataFrame(rows, VINTAGE_LOG_SCHEMA)).explain()
    assert capsys.readouterr().out.count("Exchange") == 1


def test_a_version_is_shuffled_with_its_latest_copy_only(spark, capsys):
    log = spark.createDataFrame([("S", D(2024, 1, 1), D(2024, 2, 2), 1.0, T)], VINTAGE_LOG_SCHEMA)
    capsys.readouterr()
    distinct_versions(log).explain("formatted")
    # The key, the latest copy, the first load and the number of copies.
    assert re.findall(r"Exchange\nInput \[(\d+)\]", capsys.readouterr().out) == ["6"]


def test_versions_are_placed_without_a_sampling_pass(spark, capsys):
    log = spark.createDataFrame([("S", D(2024, 1, 1), D(2024, 2, 2), 1.0, T)], VINTAGE_LOG_SCHEMA)
    capsys.readouterr()
    versions_by_year(log).explain()
    assert "rangepartitioning" not in capsys.readouterr().out


@pytest.mark.parametrize("task_rows", [3, 1_000_000])
def test_valid_rows_are_landed_by_year_and_the_others_kept_apart(spark, tmp_path, monkeypatch, task_rows):
    monkeypatch.setattr(vintage_log, "TASK_ROWS", task_rows)
    good = [(f"S{k % 4}", D(year, month, 1), D(2024, 2, 2), float(k), T) for year in (1939, 2020, 2021) for month in (1, 2) for k in range(6)]
    bad = [(None, *good[0][1:]), ("S1", None, *good[0][2:]), ("S1", D(2020, 1, 2), *good[0][2:]), (*good[0][:3], -1.0, None)]
    for name, rows in (("clean", good), ("mixed", good + bad), ("rejected", bad), ("empty", [])):
        log = spark.createDataFrame(rows * 2, VINTAGE_LOG_SCHEMA)
        versions, quarantine = str(tmp_path / name / "versions"), str(tmp_path / name / "quarantine")
        landed = land_vintage_log(log, versions, quarantine).collect()
        held = good if name in ("clean", "mixed") else []
        assert sorted(landed) == sorted(distinct_versions(spark.createDataFrame(held * 2, VINTAGE_LOG_SCHEMA)).collect())
        kept = spark.read.parquet(quarantine)
        assert kept.columns == [*VINTAGE_LOG_SCHEMA.names, "reason"]
        assert kept.count() == (2 * len(bad) if name in ("mixed", "rejected") else 0)
        assert {p.name for p in (tmp_path / name / "versions").glob("obs_year=*")} == {f"obs_year={r[1].year}" for r in held}
