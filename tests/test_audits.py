"""Quantiles, fits, stored tables and archives on made-up cases with known answers."""

from __future__ import annotations

import datetime as dt

import numpy as np
import pytest
from pyspark.sql import functions as F
from vintagelens.operators.fit import fit_power_law, grouped_power_laws, volatility_for_size
from vintagelens.operators.planning import history_gaps
from vintagelens.operators.quality import series_quality_audit
from vintagelens.operators.quantiles import exact_quantiles
from vintagelens.operators.revisions import REVISION_COLUMNS, build_revision_table
from vintagelens.operators.windows import bias_correction_backtest
from vintagelens.plans.revision_store import bucketed_revisions
from vintagelens.plans.stored_report import report_from_stored_revisions
from vintagelens.session import scratch_path
from vintagelens.sources.api_responses import RESPONSE_SCHEMA, version_history
from vintagelens.sources.response_archive import ARCHIVE_SCHEMA, read_archive, split_bodies, write_archive
from vintagelens.sources.tables import write_csv
from vintagelens.sources.vintage_log import VINTAGE_LOG_SCHEMA, ingest_vintage_log

NOW = dt.datetime(2021, 1, 1)


def day(text):
    return dt.date.fromisoformat(text)


@pytest.mark.parametrize("backwards", [False, True])
def test_of_copies_loaded_together_the_larger_figure_counts(spark, backwards):
    rows = [("CEU1", day("2020-01-01"), day("2020-02-05"), value, NOW) for value in (5.0, None, 7.0, 6.0)]
    log = spark.createDataFrame(rows[::-1] if backwards else rows, VINTAGE_LOG_SCHEMA).coalesce(1)
    assert [r.value for r in ingest_vintage_log(log).collect()] == [7.0]
    assert [r.estimate_t for r in build_revision_table(log).collect()] == [7.0]


def test_the_quality_audit_shuffles_versions_and_then_series(spark, capsys):
    log = spark.createDataFrame([("CEU1", day("2020-01-01"), day("2020-02-05"), 1.0, NOW)], VINTAGE_LOG_SCHEMA)
    capsys.readouterr()
    series_quality_audit(log).explain()
    assert capsys.readouterr().out.count("Exchange") == 2


def test_the_quality_audit_of_repeated_disputed_and_incomplete_rows(spark):
    jan, feb, apr, may = (day(f"2020-{m:02}-01") for m in (1, 2, 4, 5))
    soon, later, reloaded = day("2020-06-05"), day("2020-07-03"), NOW + dt.timedelta(days=1)
    rows = [
        ("CEU1", jan, soon, 1.0, NOW), ("CEU1", jan, later, 2.0, NOW), ("CEU1", jan, later, None, reloaded),
        ("CEU1", feb, soon, None, NOW), ("CEU1", feb, soon, 3.0, NOW),
        ("CEU1", apr, soon, None, NOW), ("CEU1", apr, later, -1.0, reloaded), ("CEU1", may, soon, 0.0, None),
        ("CEU1", None, soon, 1.0, NOW), (None, jan, soon, 1.0, NOW), ("", jan, None, None, None),
    ]
    log = spark.createDataFrame(rows * 2, VINTAGE_LOG_SCHEMA).repartition(3)
    found = {r.series_id: tuple(r)[1:] for r in series_quality_audit(log).collect()}
    assert found == {
        "CEU1": (18, 4, 2, jan, may, [day("2020-03-01")], [jan, apr]),
        None: (2, 2, 0, None, None, [], []),
        "": (2, 2, 0, None, None, [], []),
    }
    assert series_quality_audit(log.where("false")).count() == 0


@pytest.mark.parametrize("q", [0.0, 0.5, 0.98])
def test_quantiles_of_large_groups_equal_percentile(spark, q):
    rng = np.random.default_rng(1)
    rows = [("even", float(x)) for x in rng.normal(size=3000)] + [("wide", float(10.0**x)) for x in rng.uniform(-200, 200, 1000)]
    rows += [("hot", 1.0)] * 2000 + [("hot", float(x)) for x in rng.normal(size=40)] + [("halves", 0.0)] * 500 + [("halves", 1.0)] * 500
    rows += [(None, 2.0), (None, 3.5), ("nothing", None), ("one", 7.0), ("one", float("nan"))]
    table = spark.createDataFrame(rows, "name string, x double")
    found = {r["name"]: r["quantile"] for r in exact_quantiles(table, "x", ["name"], q, sorted_at_once=30).collect()}
    true = table.where("x is not null and not isnan(x)").groupBy("name").agg(F.percentile("x", F.lit(q)).alias("x")).collect()
    assert found == {r["name"]: pytest.approx(r["x"], rel=1e-12) for r in true}


def test_fits_of_many_groups_equal_single_fits(spark):
    rng = np.random.default_rng(2)
    rows = []
    for name, a, b in (("falling", 5.0, -0.4), ("rising", 0.01, 1.3), ("flat", 2.0, 0.0)):
        rows += [(name, f"{name}{k}", float(x), float(a * x**b * rng.uniform(0.8, 1.2))) for k, x in enumerate(rng.uniform(1, 5000, 40))]
    rows += [("alone", "alone", 3.0, 1.0), ("rising", "bad", -1.0, 1.0)]
    table = spark.createDataFrame(rows, "supersector_code string, series_id string, avg_employment double, std_revision double")
    found = {r.supersector_code: r for r in grouped_power_laws(table, "supersector_code", "avg_employment", "std_revision").collect()}
    assert set(found) == {"falling", "rising", "flat"}
    for name, fit in found.items():
        single = fit_power_law(table.where((F.col("supersector_code") == name) & (F.col("avg_employment") > 0)), "avg_employment", "std_revision")
        assert (fit.a, fit.b) == (pytest.approx(single["a"], rel=1e-4), pytest.approx(single["b"], abs=1e-5))
    assert volatility_for_size(table).where("supersector_code = 'alone'").first().expected_std is None


def test_the_deepest_valley_wins(spark):
    # Two far points decide between a steep rise and a steep fall; the search must see both.
    rows = [("g", 1.0, 1.0), ("g", 2.0, 0.1), ("g", 3.0, 0.1), ("g", 4.0, 0.9), ("g", 5.0, 1.2)]
    fit = grouped_power_laws(spark.createDataFrame(rows, "g string, x double, y double"), "g", "x", "y").first()
    x, y = np.array([r[1:] for r in rows]).T
    powers = x ** np.linspace(-5, 5, 200_001)[:, None]
    least = ((y**2).sum() - (powers @ y) ** 2 / (powers**2).sum(axis=1)).min()
    assert ((y - fit.a * x**fit.b) ** 2).sum() == pytest.approx(least, rel=1e-6)


def revisions(spark, series):
    rows = []
    for name in series:
        for k in range(30):
            month = dt.date(2018 + k // 12, k % 12 + 1, 1)
            rows += [(name, month, month + dt.timedelta(34), 100.0 + k, NOW), (name, month, month + dt.timedelta(60), 101.0 + k + k % 3, NOW)]
    return build_revision_table(spark.createDataFrame(rows, VINTAGE_LOG_SCHEMA))


def test_per_series_work_on_a_bucketed_table_needs_no_shuffle(spark):
    rev = revisions(spark, ["CEU1", "CEU2", "SMU3"])
    result = bias_correction_backtest(bucketed_revisions(rev, n_buckets=4))
    assert "Exchange" not in result._jdf.queryExecution().executedPlan().toString()
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, bias_correction_backtest(rev).collect()))


def test_a_report_needs_no_detail_table_and_reads_written_levels(spark):
    folder = scratch_path(spark, "report-test")
    rev = revisions(spark, ["PAYNSA", "CEU1", "CEU2"])
    level = F.when(F.col("series_id") == "PAYNSA", "0.0").otherwise("2.0").alias("display_level")
    write_csv(rev.select(*REVISION_COLUMNS, F.col("series_id").alias("industry_name"), level), f"{folder}/with-level")
    write_csv(rev.select(*REVISION_COLUMNS, F.col("series_id").alias("industry_name")), f"{folder}/without")
    found = report_from_stored_revisions(spark, f"{folder}/with-level", f"{folder}/missing", f"{folder}/one").collect()
    assert [(r.section, r.measure) for r in found][:4] == [("total", m) for m in ("mean_abs_revision", "std_revision", "pct_upward", "max_abs_revision")]
    assert {r.section for r in found} == {"total", "sectors"}
    assert {(r["rank"], r.industry_name) for r in found if r.measure == "avg_abs_revision"} == {(1, "CEU1"), (2, "CEU2")}
    found = report_from_stored_revisions(spark, f"{folder}/without", None, f"{folder}/two").collect()
    assert {r.section for r in found} == {"total"}


def response(id, start, end, status=200, asked="2012-03-07", observations=()):
    return (id, "CEU1", day(asked), day(start), day(end), NOW, status, None if observations is None else list(observations))


def test_half_ranges_add_up_and_holes_are_reported(spark):
    rows = [response(1, "2011-09-15", "2011-10-31"), response(2, "2011-12-01", "2012-02-28"), response(3, "2011-01-01", "2013-01-01", 500), response(4, "2011-01-01", "2013-01-01", observations=None)]
    gaps = history_gaps(spark.createDataFrame(rows + rows[:1], RESPONSE_SCHEMA)).where("vintage_date <= '2012-03-07'").collect()
    assert {(r.vintage_date, r.gap_start, r.gap_end, r.n_months) for r in gaps} == {
        (day("2012-02-07"), day("2011-10-01"), day("2012-01-01"), 4), (day("2012-03-07"), day("2011-11-01"), day("2011-11-01"), 1),
    }


def test_a_history_keeps_first_figures_losses_and_returns(spark):
    said = [("2012-02-07", "."), ("2012-03-07", "5"), ("2012-04-07", "5.0"), ("2012-05-07", "n/a"), ("2012-06-07", " . "), ("2012-07-07", "5")]
    rows = [response(k, "2012-01-01", "2012-01-31", asked=asked, observations=[("2012-01-01", text)]) for k, (asked, text) in enumerate(said)]
    found = [(str(r.realtime_start)[5:7], r.value, str(r.changed_after)[5:7]) for r in version_history(spark.createDataFrame(rows, RESPONSE_SCHEMA)).orderBy("realtime_start").collect()]
    assert found == [("03", 5.0, "02"), ("06", None, "04"), ("07", 5.0, "06")]


def test_broken_bodies_say_nothing(spark):
    # Made-up bodies; several are cut off or hold something else on purpose.
    whole = '{"observations":[{"date":"2012-01-01","value":"5"}]}'
    bodies = [whole, '{"error_code":429}', whole[:-1], "", None, "[]", "null", '{"observations":null}', "{}", "<html>"]
    rows = [(k, "CEU1", day("2012-02-07"), day("2012-01-01"), day("2012-01-31"), NOW, body) for k, body in enumerate(bodies)]
    path = scratch_path(spark, "archive-test")
    write_archive(spark.createDataFrame(rows, ARCHIVE_SCHEMA), path)
    answers, broken = split_bodies(read_archive(spark, path))
    found = {r.response_id: (r.http_status, r.observations and [tuple(o) for o in r.observations]) for r in answers.collect()}
    assert found == {0: (200, [("2012-01-01", "5")]), 1: (429, None), 7: (200, None), 8: (200, None)}
    assert {r.response_id: r.body for r in broken.collect()} == {k: bodies[k] for k in (2, 3, 4, 5, 6, 9)}
