"""The version log: one row per published version of a series-month.

A version holds from its ``realtime_start`` until the next version of the same
series and month; a null value withdraws the figure.  Rows may be delivered
more than once (exact repeats and redeliveries with a later ``loaded_at``) and
in any order.
"""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, DoubleType, StringType, StructField, StructType, TimestampType

VINTAGE_LOG_SCHEMA = StructType(
    [
        StructField("series_id", StringType()),
        StructField("obs_date", DateType()),
        StructField("realtime_start", DateType()),
        StructField("value", DoubleType()),
        StructField("loaded_at", TimestampType()),
    ]
)

VERSION_COLUMNS = [
    "series_id",
    "obs_date",
    "realtime_start",
    "value",
    "first_loaded_at",
    "last_loaded_at",
    "copies",
]

# About so many rows of an observation year are landed by one task; larger years are shared out.
TASK_ROWS = 1_000_000


def read_vintage_log(spark: SparkSession, path: str) -> DataFrame:
    """Read landed version rows with the declared schema."""
    return spark.read.schema(VINTAGE_LOG_SCHEMA).parquet(path)


def rejection_reason(df: DataFrame) -> F.Column:
    """Why a landed row cannot be a version; null for a valid row."""
    value = F.col("value")
    return (
        F.when(
            F.col("series_id").isNull() | F.col("obs_date").isNull() | F.col("realtime_start").isNull(),
            F.lit("missing_key"),
        )
        .when(F.dayofmonth("obs_date") != 1, F.lit("obs_date_not_month_start"))
        .when(F.col("realtime_start") <= F.col("obs_date"), F.lit("published_before_month"))
        .when(value.isNotNull() & F.isnan(value), F.lit("value_not_a_number"))
        .when(value.isNotNull() & (F.abs(value) == F.lit(float("inf"))), F.lit("value_infinite"))
        .when(value.isNotNull() & (value < 0), F.lit("value_negative"))
    )


def split_valid(raw: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split landed rows into valid rows and quarantined rows with a reason."""
    tagged = raw.withColumn("reason", rejection_reason(raw))
    valid = tagged.where(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.where(F.col("reason").isNotNull())
    return valid, quarantine


def read_valid_versions(spark: SparkSession, path: str) -> DataFrame:
    """Read landed version rows and leave out those that cannot be versions."""
    return split_valid(read_vintage_log(spark, path))[0]


def copy_order() -> F.Column:
    """Order of the copies of one version: the latest loaded wins, and at
    equal load times a figure wins over a withdrawal (nulls sort lowest) and the
    larger figure over the smaller.  Copies normally agree, so this only matters
    for conflicting deliveries, and it makes the pick independent of how rows
    are partitioned."""
    return F.struct("loaded_at", "value")


def version_order() -> F.Column:
    """Order of all rows of one series-month: publication date first, then
    :func:`copy_order`.  The maximum is the version in force, resolved."""
    return F.struct("realtime_start", "loaded_at", "value")


def resolve_versions(log: DataFrame) -> DataFrame:
    """One row per (series_id, obs_date, realtime_start) with the value of
    its winning copy; partial aggregation collapses copies before the
    shuffle."""
    return log.groupBy("series_id", "obs_date", "realtime_start").agg(
        F.max_by("value", copy_order()).alias("value")
    )


def distinct_versions(valid: DataFrame) -> DataFrame:
    """One row per (series_id, obs_date, realtime_start).

    The value is that of the latest-loaded copy; copies counts every valid
    delivery.  Partial aggregation collapses repeated deliveries before the
    shuffle, so a hot group of copies never lands in one task whole.
    """
    versions = valid.groupBy("series_id", "obs_date", "realtime_start").agg(
        F.max(copy_order()).alias("latest"),
        F.min("loaded_at").alias("first_loaded_at"),
        F.count(F.lit(1)).alias("copies"),
    )
    last_loaded_at = F.col("latest.loaded_at").alias("last_loaded_at")
    return versions.select("series_id", "obs_date", "realtime_start", "latest.value", "first_loaded_at", last_loaded_at, "copies")


def _fold_copies(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Copies of a version within a batch as one row, by the rule of :func:`copy_order`."""
    last = pc.ScalarAggregateOptions(skip_nulls=False)
    for batch in batches:
        order = pc.sort_indices(batch, sort_keys=[("loaded_at", "ascending"), ("value", "ascending")], null_placement="at_start")
        rows = pa.Table.from_batches([batch]).take(order).group_by(VERSION_COLUMNS[:3], use_threads=False)
        folded = rows.aggregate([("value", "last", last), ("loaded_at", "min"), ("loaded_at", "max"), ([], "count_all")])
        names = [*VERSION_COLUMNS[:3], "value_last", "loaded_at_min", "loaded_at_max", "count_all"]
        yield from folded.select(names).rename_columns(VERSION_COLUMNS).combine_chunks().to_batches()


def year_sizes(raw: DataFrame) -> Row:
    """Number of observation years with valid rows, rows of the largest, and rejected rows in all."""
    reason = rejection_reason(raw)
    by_year = raw.groupBy(F.year("obs_date")).agg(F.count_if(reason.isNull()).alias("valid"), F.count(reason).alias("rejected"))
    largest, rejected = F.coalesce(F.max("valid"), F.lit(0)), F.coalesce(F.sum("rejected"), F.lit(0))
    return by_year.agg(F.count_if(F.col("valid") > 0).alias("years"), largest.alias("largest"), rejected.alias("rejected")).first()


def versions_by_year(valid: DataFrame, sizes: Row | None = None) -> DataFrame:
    """The rows of :func:`distinct_versions` with their obs_year, each year in few tasks.

    Rows are shuffled once, to the tasks of their year by series, which also
    brings all copies of a version together.  Copies are folded before that, so
    that a version delivered very often does not reach its task copy by copy.
    ``sizes`` (of :func:`year_sizes`) sets the number of tasks; it is counted if
    not given.
    """
    sizes = sizes or year_sizes(valid)
    shares = 1 + sizes.largest // TASK_ROWS
    kinds = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in VINTAGE_LOG_SCHEMA[:4])
    folded = valid.select(*VINTAGE_LOG_SCHEMA.names).mapInArrow(
        _fold_copies, f"{kinds}, first_loaded_at timestamp, last_loaded_at timestamp, copies long"
    )
    # Task numbers are taken modulo the number of tasks, so that successive years get tasks of their own.
    task = F.col("obs_year") * shares + F.pmod(F.hash("series_id"), F.lit(shares))
    placed = folded.withColumn("obs_year", F.year("obs_date")).withColumn("task", task.cast("int"))
    together = placed.repartitionById(max(1, sizes.years * shares), "task")
    versions = together.groupBy("obs_year", *VERSION_COLUMNS[:3], "task").agg(
        F.max_by("value", F.struct("last_loaded_at", "value")).alias("value"),
        F.min("first_loaded_at").alias("first_loaded_at"),
        F.max("last_loaded_at").alias("last_loaded_at"),
        F.sum("copies").alias("copies"),
    )
    return versions.select(*VERSION_COLUMNS, "obs_year")


def ingest_vintage_log(raw: DataFrame) -> DataFrame:
    """Clean versions table from landed rows (invalid rows are left out)."""
    valid, _ = split_valid(raw)
    return distinct_versions(valid).select(*VERSION_COLUMNS)


def land_vintage_log(raw: DataFrame, versions_path: str, quarantine_path: str) -> DataFrame:
    """Write the versions table partitioned by observation year, and the
    quarantined rows beside it.

    Both writes overwrite their target and the content is a pure function of
    the input, so a rerun after a stop produces the same tables.  Returns the
    versions table as read back from storage.
    """
    valid, quarantine = split_valid(raw)
    sizes = year_sizes(raw)
    versions = versions_by_year(valid, sizes)
    (
        versions.sortWithinPartitions("obs_year", "series_id", "obs_date", "realtime_start")
        .write.mode("overwrite")
        .partitionBy("obs_year")
        .parquet(versions_path)
    )
    # A log without rejected rows is not read again for them.
    quarantine.where(F.lit(sizes.rejected > 0)).write.mode("overwrite").parquet(quarantine_path)
    spark = raw.sparkSession
    return spark.read.schema(versions.schema).parquet(versions_path).select(*VERSION_COLUMNS)


def value_periods(versions: DataFrame) -> DataFrame:
    """Periods during which one published value of a series-month held.

    A version holds until the next one; successive versions with the same
    value are one period, and a withdrawn figure ends the period before it.
    ``realtime_end`` is the last day, null while the value still holds."""
    history = Window.partitionBy("series_id", "obs_date").orderBy("realtime_start")
    changed = F.lag("value").over(history).eqNullSafe(F.col("value"))
    starts = versions.withColumn("same", changed).where(~F.col("same"))
    return (
        starts.withColumn("realtime_end", F.date_sub(F.lead("realtime_start").over(history), 1))
        .where(F.col("value").isNotNull())
        .select("series_id", "obs_date", "realtime_start", "realtime_end", "value")
    )
