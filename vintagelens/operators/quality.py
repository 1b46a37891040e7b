"""Checks on a version log before it is analysed."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelens.sources.vintage_log import rejection_reason


def series_quality_audit(landed: DataFrame) -> DataFrame:
    """Per series: rows, invalid rows, versions whose copies disagree, the months
    it covers, those missing in between and those withdrawn at last.

    Rows are counted per version, so that copies collapse before the first
    shuffle. The second brings the versions of a series together, to count its
    months; they are few, as a month has one version per publication date. Only
    valid rows count beyond ``n_invalid``; a null value differs from every figure."""
    rows = landed.withColumn("valid", rejection_reason(landed).isNull())
    value, valid = F.when(F.col("valid"), F.col("value")), F.count_if("valid")
    one_sided = (F.count(value) > 0) & (F.count(value) < valid)
    # Which copy counts, as in copy_order, where only a withdrawal matters here.
    latest = F.max(F.when(F.col("valid"), F.struct("loaded_at", F.col("value").isNotNull().alias("has_figure"))))
    versions = rows.groupBy("series_id", "obs_date", "realtime_start").agg(
        F.count("*").alias("n_rows"),
        valid.alias("n_valid"),
        F.coalesce(one_sided | (F.min(value) < F.max(value)), F.lit(False)).alias("conflict"),
        latest.getField("has_figure").alias("has_figure"),
    )
    usable = F.col("n_valid") > 0
    months = versions.repartition("series_id").groupBy("series_id", "obs_date").agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_valid").alias("n_valid"),
        F.count_if("conflict").alias("n_conflicts"),
        (~F.max_by("has_figure", F.when(usable, F.col("realtime_start")))).alias("withdrawn"),
    )
    held = F.when(usable, F.col("obs_date"))
    dates = lambda column: F.array_sort(F.collect_list(column))
    series = months.groupBy("series_id").agg(
        F.sum("n_rows").alias("n_rows"),
        (F.sum("n_rows") - F.sum("n_valid")).alias("n_invalid"),
        F.sum("n_conflicts").alias("n_conflicts"),
        F.min(held).alias("first_month"),
        F.max(held).alias("last_month"),
        dates(held).alias("months"),
        dates(F.when(F.col("withdrawn"), held)).alias("withdrawn_months"),
    )
    every = F.sequence("first_month", "last_month", F.expr("INTERVAL 1 MONTH"))
    missing = F.coalesce(F.array_except(every, "months"), F.array().cast("array<date>"))
    return series.withColumn("missing_months", missing).select(
        "series_id", "n_rows", "n_invalid", "n_conflicts", "first_month", "last_month", "missing_months", "withdrawn_months"
    )
