"""Per-series window operators over revision tables.

A revision table has at most one row per series and month, so a window
partitioned by series holds a bounded number of rows however large the log.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagelens.functions import pct_of


def _rolling_abs(c: str, w: Window, min_periods: int) -> F.Column:
    a = F.abs(F.col(c))
    return F.when(F.count(a).over(w) >= min_periods, F.avg(a).over(w))


def rolling_magnitude(
    rev: DataFrame,
    by: Sequence[str] = ("series_id",),
    window: int = 12,
    min_periods: int = 6,
    with_pct: bool = True,
) -> DataFrame:
    """Trailing mean absolute first revision over the current row and the
    ``window - 1`` rows before it (rows, not months, so gaps are spanned);
    null with fewer than ``min_periods`` non-null values in the frame.  With
    ``with_pct`` also the revision as a percent of the initial estimate and
    its rolling magnitude."""
    w = Window.partitionBy(*by).orderBy("obs_date").rowsBetween(-(window - 1), Window.currentRow)
    out = rev.select(
        *by,
        "obs_date",
        "revision_1month",
        pct_of("revision_1month", "estimate_t").alias("revision_pct"),
    )
    cols = [*by, "obs_date", "revision_1month", _rolling_abs("revision_1month", w, min_periods).alias("rolling_abs")]
    if with_pct:
        cols += ["revision_pct", _rolling_abs("revision_pct", w, min_periods).alias("rolling_abs_pct")]
    return out.select(*cols)


def cumulative_revisions(rev: DataFrame, by: Sequence[str] = ("series_id",)) -> DataFrame:
    """Running sums of one- and two-month revisions per series over time.
    A null month carries the previous sum; null until the first value."""
    w = Window.partitionBy(*by).orderBy("obs_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    extra = ["industry_name"] if "industry_name" in rev.columns else []
    return rev.select(
        *by,
        "obs_date",
        *extra,
        F.sum("revision_1month").over(w).alias("cum_revision_1m"),
        F.sum("revision_2month").over(w).alias("cum_revision_2m"),
    )


def revision_timeline(rev: DataFrame) -> DataFrame:
    """Long form: a ``1M`` and a ``2M`` row per series-month."""
    cells = F.array(
        F.struct(F.lit("1M").alias("horizon"), F.col("revision_1month").alias("revision"),
                 F.col("revision_1month_pct").alias("revision_pct")),
        F.struct(F.lit("2M").alias("horizon"), F.col("revision_2month").alias("revision"),
                 F.col("revision_2month_pct").alias("revision_pct")),
    )
    return rev.select("series_id", "obs_date", F.explode(cells).alias("c")).select(
        "series_id", "obs_date", "c.horizon", "c.revision", "c.revision_pct"
    )


def bias_correction_backtest(rev: DataFrame, rows_before: int = 12, least: int = 6, digits: int = 6) -> DataFrame:
    """Per series: the error of its first estimates against the next release, as
    published and corrected by the mean revision of the rows before.

    Those revisions were all public by the first probe of the row they correct.
    A row counts if at least ``least`` of them are known and the next release is;
    series without such a row are left out. On a table bucketed by series this
    needs no shuffle."""
    before = Window.partitionBy("series_id").orderBy("obs_date").rowsBetween(-rows_before, -1)
    usual = F.when(F.count("revision_1month_pct").over(before) >= least, F.avg("revision_1month_pct").over(before))
    rows = rev.select("series_id", "estimate_t", "estimate_t1", usual.alias("expected")).where(F.col("expected").isNotNull() & F.col("estimate_t1").isNotNull())
    corrected = F.col("estimate_t") * (1 + F.col("expected") / 100)
    error = lambda estimate: F.round(F.avg(F.abs(F.col("estimate_t1") - estimate)), digits)
    return rows.groupBy("series_id").agg(
        F.count("*").alias("n_months"), error(F.col("estimate_t")).alias("mean_abs_error"), error(corrected).alias("mean_abs_error_corrected")
    )
