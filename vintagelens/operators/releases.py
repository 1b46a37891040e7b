"""When figures are released, and what the yearly benchmark changes.

Both operators take the clean versions table: one row per series, month and
publication date.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vintagelens.functions.columns import pct_of, probe_date


def release_calendar(versions: DataFrame) -> DataFrame:
    """Per series and calendar month with a publication: its first release day,
    and whether the month then due came out after the probe day.

    The month due is the one before. If it is first released after its probe
    day, it has no first estimate; ``after_probe`` is null if it was never released.
    """
    releases = versions.groupBy("series_id", F.trunc("realtime_start", "month").alias("release_month"))
    releases = releases.agg(F.min("realtime_start").alias("release_date"))
    releases = releases.withColumn("due_month", F.add_months("release_month", -1))
    firsts = versions.groupBy("series_id", F.col("obs_date").alias("due_month")).agg(F.min("realtime_start").alias("first_release"))
    return releases.join(firsts, ["series_id", "due_month"], "left").select(
        "series_id",
        "release_month",
        "release_date",
        "due_month",
        probe_date("due_month").alias("probe_date"),
        "first_release",
        (F.col("first_release") > probe_date("due_month")).alias("after_probe"),
    )


def benchmark_restatements(versions: DataFrame) -> DataFrame:
    """How much each February benchmark restated each month of each series.

    Only months up to October of the year before count: later ones get their
    regular estimates in February. The value before is the one known at the end
    of January; a withdrawn or missing value gives a null restatement.
    """
    history = Window.partitionBy("series_id", "obs_date").orderBy("realtime_start")
    published = F.trunc("realtime_start", "month")
    # Only the last version of a calendar month counts. Both windows use the same
    # partitions and order, so the versions are shuffled and sorted once for them.
    following = F.trunc(F.lead("realtime_start").over(history), "month")
    monthly = versions.withColumn("following", following).where(~F.col("following").eqNullSafe(published))
    restated = monthly.withColumn("value_before", F.lag("value").over(history)).where(
        (F.month("realtime_start") == 2) & (F.col("obs_date") <= F.add_months(published, -4))
    )
    change = F.col("value") - F.col("value_before")
    return restated.select(
        "series_id",
        F.year("realtime_start").alias("benchmark_year"),
        "obs_date",
        "value_before",
        F.col("value").alias("value_after"),
        change.alias("restatement"),
        pct_of(change, "value_before").alias("restatement_pct"),
    )
