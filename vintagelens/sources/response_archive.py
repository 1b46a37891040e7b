"""The archive of raw response bodies: JSON text as the service sent it.

One row per response, in folders by as-of date, with the request beside the body.
A body is an object with the ``observations`` of a successful answer or the
``error_code`` of a failed one. Bodies that break off are no answer at all.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructField, StructType

from vintagelens.sources.api_responses import OBSERVATION_TYPE, RESPONSE_SCHEMA

BODY_SCHEMA = StructType(
    [
        StructField("observations", ArrayType(OBSERVATION_TYPE)),
        StructField("error_code", IntegerType()),
        StructField("unreadable", StringType()),
    ]
)

#: Columns of an archived response beside its body.
REQUEST_FIELDS = [field for field in RESPONSE_SCHEMA if field.name not in ("http_status", "observations")]
ARCHIVE_SCHEMA = StructType([*REQUEST_FIELDS, StructField("body", StringType())])


def write_archive(bodies: DataFrame, path: str) -> None:
    """Write archived responses in one folder per as-of date."""
    bodies.hint("rebalance", "vintage_date").write.partitionBy("vintage_date").parquet(path)


def read_archive(spark: SparkSession, path: str) -> DataFrame:
    """Archived responses with the declared schema; the as-of date is the folder's."""
    return spark.read.schema(ARCHIVE_SCHEMA).parquet(path).select(*ARCHIVE_SCHEMA.names)


def split_bodies(archive: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Responses as they land in ``api_responses``, and rows with a broken body.

    A body is broken if it is missing, empty, cut off, or no JSON object. It says
    nothing, not even in part. An intact body without an error code has status 200."""
    options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "unreadable"}
    parsed = archive.withColumn("parsed", F.from_json("body", BODY_SCHEMA, options))
    whole = F.col("parsed").isNotNull() & F.col("parsed.unreadable").isNull() & F.ltrim("body").startswith("{")
    parsed = parsed.withColumn("whole", F.coalesce(whole, F.lit(False)))
    answers = parsed.where("whole").select(
        *(field.name for field in REQUEST_FIELDS), F.coalesce("parsed.error_code", F.lit(200)).alias("http_status"), "parsed.observations"
    )
    return answers.select(*RESPONSE_SCHEMA.names), parsed.where("not whole").select(*ARCHIVE_SCHEMA.names)
