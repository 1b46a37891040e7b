"""Histograms, exact percentiles and approximate quantiles of revisions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagelens.operators.quantiles import exact_quantiles


def _bin_index(x: F.Column, lo: F.Column, w: F.Column, bins: int) -> F.Column:
    """Index of the half-open bin [lo + i*w, lo + (i+1)*w) holding x, the
    last bin closed; corrected for rounding right at an edge."""
    i = F.floor((x - lo) / w).cast("int")
    i = F.when(x < lo + i * w, i - 1).when(x >= lo + (i + 1) * w, i + 1).otherwise(i)
    return F.least(F.greatest(i, F.lit(0)), F.lit(bins - 1))


def histogram(values: DataFrame, value: str, by: Sequence[str], bins: int = 30) -> DataFrame:
    """Equal-width histogram of non-null ``value`` per group ``by``.

    Bins span min to max (widened by 0.5 each way when they are equal); every
    bin appears, empty ones with n = 0.  Also returns the mean of the values.
    Per-group bounds are joined back on the group key; the bin spine is a
    generator, not a join.
    """
    by = list(by)
    vals = values.where(F.col(value).isNotNull()).select(*by, F.col(value).alias("x"))
    stats = vals.groupBy(*by).agg(
        F.min("x").alias("_min"), F.max("x").alias("_max"), F.avg("x").alias("mean_revision")
    )
    same = F.col("_min") == F.col("_max")
    stats = stats.select(
        *by,
        F.when(same, F.col("_min") - 0.5).otherwise(F.col("_min")).alias("lo"),
        F.when(same, F.col("_max") + 0.5).otherwise(F.col("_max")).alias("hi"),
        "mean_revision",
    ).withColumn("w", (F.col("hi") - F.col("lo")) / bins)
    counts = (
        vals.join(stats, by)
        .select(*by, _bin_index(F.col("x"), F.col("lo"), F.col("w"), bins).alias("bin"))
        .groupBy(*by, "bin")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    spine = stats.select(*by, "lo", "w", "mean_revision", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    return spine.join(counts, [*by, "bin"], "left").select(
        *by,
        F.col("bin").cast("int"),
        (F.col("lo") + F.col("bin") * F.col("w")).alias("lower"),
        (F.col("lo") + (F.col("bin") + 1) * F.col("w")).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
        "mean_revision",
    )


def trimmed_histogram(values: DataFrame, value: str, by: Sequence[str], q: float = 0.98, bins: int = 30) -> DataFrame:
    """Histogram after dropping values whose absolute value is above the
    exact ``q`` quantile (linear interpolation) of absolute values."""
    by = list(by)
    vals = values.where(F.col(value).isNotNull()).select(*by, F.col(value))
    thresholds = vals.groupBy(*by).agg(F.percentile(F.abs(F.col(value)), F.lit(q)).alias("threshold"))
    kept = vals.join(thresholds, by).where(F.abs(F.col(value)) <= F.col("threshold"))
    hist = histogram(kept, value, by, bins)
    extra = kept.groupBy(*by).agg(F.first("threshold").alias("threshold"), F.count(F.lit(1)).alias("n_kept"))
    return hist.join(extra, by).select(*by, "bin", "lower", "upper", "n", "threshold", "n_kept", "mean_revision")


def clip_to_percentiles(cells: DataFrame, value: str = "mean_revision", lower: float = 0.05,
                        upper: float = 0.95, by: Sequence[str] = ()) -> DataFrame:
    """Exact lower and upper percentiles of all non-null cells (per ``by``
    group), and each cell's value clipped to them (null stays null)."""
    w = Window.partitionBy(*by)
    v = F.col(value)
    out = cells.withColumn("p05", F.percentile(v, F.lit(lower)).over(w)).withColumn(
        "p95", F.percentile(v, F.lit(upper)).over(w)
    )
    return out.withColumn("clipped", F.when(v.isNotNull(), F.least(F.greatest(v, F.col("p05")), F.col("p95"))))


def approx_quantiles(values: DataFrame, value: str, by: Sequence[str], qs: Sequence[float] = (0.5, 0.9, 0.98),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles per group (rank error about 1/accuracy), with
    the exact count.  Memory per group is bounded, unlike exact percentiles."""
    vals = values.where(F.col(value).isNotNull())
    q = F.percentile_approx(F.col(value), list(qs), accuracy)
    out = vals.groupBy(*by).agg(F.count(F.lit(1)).alias("n_values"), q.alias("_q"))
    names = [f"q{int(round(x * 100)):02d}" for x in qs]
    return out.select(*by, "n_values", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])


def extreme_values(rows: DataFrame, value: str, by: str, q: float = 0.98, margin: float = 1e-9) -> DataFrame:
    """Rows whose absolute ``value`` lies above the exact ``q`` quantile of its
    group, by more than ``margin``, with that ``threshold``.  Rows without a
    value or a group don't count."""
    rows = rows.where(F.col(value).isNotNull() & F.col(by).isNotNull())
    thresholds = exact_quantiles(rows.withColumn("size", F.abs(value)), "size", [by], q).withColumnRenamed("quantile", "threshold")
    return rows.join(thresholds, by).where(F.abs(value) > F.col("threshold") + margin)
