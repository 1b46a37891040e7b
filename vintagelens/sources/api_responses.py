"""Landed answers of the observation service.

Each response holds, for one series and one as-of date, the months known on
that date as (date text, value text) pairs.  Requests can fail, be retried
and land more than once; value texts can be dirty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    ArrayType,
    DateType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampType,
)

from vintagelens.functions.columns import finite_number, strip_text

OBSERVATION_TYPE = StructType([StructField("date", StringType()), StructField("value", StringType())])

RESPONSE_SCHEMA = StructType(
    [
        StructField("response_id", LongType()),
        StructField("series_id", StringType()),
        StructField("vintage_date", DateType()),
        StructField("obs_start", DateType()),
        StructField("obs_end", DateType()),
        StructField("fetched_at", TimestampType()),
        StructField("http_status", IntegerType()),
        StructField("observations", ArrayType(OBSERVATION_TYPE)),
    ]
)

SNAPSHOT_COLUMNS = ["series_id", "vintage_date", "obs_date", "value"]

# Folders that the series of one as-of date are hashed into.
SERIES_BUCKETS = 4


def read_api_responses(spark: SparkSession, path: str) -> DataFrame:
    """Read landed responses with the declared nested schema."""
    return spark.read.schema(RESPONSE_SCHEMA).parquet(path)


def is_success() -> F.Column:
    return (F.col("http_status") == 200) & F.col("observations").isNotNull()


def latest_first(*keys: str) -> Window:
    """Order responses of one request latest-fetched first (ties: largest id)."""
    return Window.partitionBy(*keys).orderBy(F.col("fetched_at").desc(), F.col("response_id").desc())


def counted_responses(responses: DataFrame) -> DataFrame:
    """The one successful response that counts per (series_id, vintage_date):
    the latest fetched, ties broken by the largest response_id.

    ``row_number() == 1`` lets Spark apply a partial group limit before the
    shuffle, so a request retried very often still moves one row per task.
    """
    ok = responses.where(is_success())
    return (
        ok.withColumn("_rank", F.row_number().over(latest_first("series_id", "vintage_date")))
        .where(F.col("_rank") == 1)
        .drop("_rank")
    )


def failed_responses(responses: DataFrame) -> DataFrame:
    """Responses that carry no usable observations (non-200 or no body)."""
    return responses.where(~is_success()).drop("observations")


def observation_elements(counted: DataFrame) -> DataFrame:
    """One row per array element of the counted responses, with its position,
    parsed month and parsed value (null when the text is not a valid number)."""
    return counted.select(
        "response_id",
        "series_id",
        "vintage_date",
        F.posexplode("observations").alias("pos", "obs"),
    ).select(
        "response_id",
        "series_id",
        "vintage_date",
        "pos",
        F.col("obs.date").alias("date_text"),
        F.col("obs.value").alias("value_text"),
        F.to_date(F.try_to_timestamp(F.col("obs.date"), F.lit("yyyy-MM-dd"))).alias("obs_date"),
        finite_number(F.col("obs.value")).alias("value"),
    )


def clean_snapshots(responses: DataFrame) -> DataFrame:
    """Flatten responses into snapshots: one value per series, as-of date and
    month, from the response that counts; for a month repeated inside it, the
    last element with a valid value wins."""
    elements = observation_elements(counted_responses(responses))
    valid = elements.where(F.col("obs_date").isNotNull() & F.col("value").isNotNull())
    return valid.groupBy("series_id", "vintage_date", "obs_date").agg(
        F.max_by("value", "pos").alias("value")
    ).select(*SNAPSHOT_COLUMNS)


def version_history(responses: DataFrame) -> DataFrame:
    """A version log rebuilt from what responses said on their as-of dates.

    A counted response states the figure of a month, or that there is none (the
    text ``.``). Each first figure and each later statement that differs from the
    one before it is a version: the change became public after ``changed_after``
    and by ``realtime_start``. A null value withdraws the figure."""
    elements = observation_elements(counted_responses(responses)).where(F.col("obs_date").isNotNull())
    said = elements.groupBy("series_id", "vintage_date", "obs_date").agg(
        F.max_by("value", F.when(F.col("value").isNotNull(), F.col("pos"))).alias("value"),
        F.coalesce(F.bool_or(strip_text("value_text") == "."), F.lit(False)).alias("none"),
    )
    line = Window.partitionBy("series_id", "obs_date").orderBy("vintage_date")
    said = said.where(F.col("value").isNotNull() | F.col("none")).select(
        "*", F.lag("value").over(line).alias("before"), F.lag("vintage_date").over(line).alias("changed_after")
    )
    return said.where(~F.col("value").eqNullSafe(F.col("before"))).select(
        "series_id", "obs_date", F.col("vintage_date").alias("realtime_start"), "value", "changed_after"
    )


def rejected_value_counts(responses: DataFrame) -> DataFrame:
    """Per successful response: elements, rejected value texts and bad dates."""
    elements = observation_elements(responses.where(is_success()))
    return elements.groupBy("response_id", "series_id", "vintage_date").agg(
        F.count(F.lit(1)).alias("n_elements"),
        F.count_if(F.col("value").isNull()).alias("n_rejected_values"),
        F.count_if(F.col("obs_date").isNull()).alias("n_bad_dates"),
    )


def series_bucket(n_buckets: int) -> F.Column:
    """Stable hash bucket of a series id, used as a partition column so that
    a table partitioned by series keeps a bounded number of folders."""
    return F.pmod(F.xxhash64("series_id"), F.lit(n_buckets)).cast("int")


def land_api_responses(
    responses: DataFrame,
    snapshots_path: str,
    failures_path: str,
    rejects_path: str,
    n_buckets: int = SERIES_BUCKETS,
) -> DataFrame:
    """Write clean snapshots partitioned by as-of date and series bucket, the
    failed responses, and the per-response reject counts.  Returns the
    snapshots as read back.

    Each as-of date has ``n_buckets`` folders, whatever the table's size. Rows are
    rebalanced on the partition columns before the write, so each folder gets
    few files; Spark splits an oversized folder's data across tasks rather
    than sending it to one.
    """
    snaps = clean_snapshots(responses).withColumn("series_bucket", series_bucket(n_buckets))
    (
        snaps.hint("rebalance", "vintage_date", "series_bucket")
        .sortWithinPartitions("vintage_date", "series_bucket", "series_id", "obs_date")
        .write.mode("overwrite")
        .partitionBy("vintage_date", "series_bucket")
        .parquet(snapshots_path)
    )
    failed_responses(responses).write.mode("overwrite").parquet(failures_path)
    rejected_value_counts(responses).write.mode("overwrite").parquet(rejects_path)
    spark = responses.sparkSession
    return spark.read.schema(snaps.schema).parquet(snapshots_path).select(*SNAPSHOT_COLUMNS)
