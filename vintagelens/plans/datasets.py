"""Revision datasets enriched with the industry hierarchy.

Each dataset is one plan: the series selection (a small dimension) is
semi-joined to the log before the single aggregation that aligns vintages,
and the metadata join afterwards is a broadcast of the selected dimension.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelens.operators.hierarchy import (
    TOTAL_SERIES_ID,
    attach_metadata,
    expand_supersector,
    label_total,
    restrict_to_series,
    select_detail,
    select_level,
)
from vintagelens.operators.revisions import (
    DEFAULT_END,
    DEFAULT_KNOWN_THROUGH,
    DEFAULT_START,
    REVISION_COLUMNS,
    build_revision_table,
    snapshot_revision_table,
)
from vintagelens.sources.api_responses import clean_snapshots, failed_responses
from vintagelens.sources.response_archive import read_archive, split_bodies

METADATA_COLUMNS = ["nsa_series_id", "industry_name", "supersector_name"]
BROAD_COLUMNS = REVISION_COLUMNS + METADATA_COLUMNS + ["display_level"]
DETAIL_COLUMNS = REVISION_COLUMNS + METADATA_COLUMNS


def requested_broad_series(universe: DataFrame, level: int = 2, total_id: str = TOTAL_SERIES_ID) -> DataFrame:
    """Series ids of one display level plus the headline total."""
    spark = universe.sparkSession
    sectors = select_level(universe, level).select(F.col("nsa_series_id").alias("series_id"))
    total = spark.createDataFrame([(total_id,)], "series_id string")
    return sectors.unionByName(total).distinct()


def broad_revision_dataset(
    log: DataFrame,
    universe: DataFrame,
    level: int = 2,
    total_id: str = TOTAL_SERIES_ID,
    start=DEFAULT_START,
    end=DEFAULT_END,
    known_through=DEFAULT_KNOWN_THROUGH,
) -> DataFrame:
    """Revision table of one display level's sectors plus the headline total,
    with names and level attached; the total is labelled as such."""
    series = requested_broad_series(universe, level, total_id)
    rev = build_revision_table(restrict_to_series(log, series), start, end, known_through)
    enriched = attach_metadata(rev, select_level(universe, level), with_level=True)
    return label_total(enriched, total_id).select(*BROAD_COLUMNS)


def detail_selection(universe: DataFrame, code: str = "30", level: int = 4) -> DataFrame:
    """Industries under an expanded supersector code at one level."""
    codes = expand_supersector(universe.sparkSession, code)
    return select_detail(universe, codes, level)


def detailed_revision_dataset(
    log: DataFrame,
    universe: DataFrame,
    code: str = "30",
    level: int = 4,
    start=DEFAULT_START,
    end=DEFAULT_END,
    known_through=DEFAULT_KNOWN_THROUGH,
) -> DataFrame:
    """Revision table of one supersector's industries at one level, with
    names attached (no level column).  An empty selection gives no rows."""
    detail = detail_selection(universe, code, level)
    series = detail.select(F.col("nsa_series_id").alias("series_id"))
    rev = build_revision_table(restrict_to_series(log, series), start, end, known_through)
    return attach_metadata(rev, detail, with_level=False).select(*DETAIL_COLUMNS)


def coverage(broad: DataFrame, requested: DataFrame) -> DataFrame:
    """Rows produced, series with rows, series requested and missing."""
    req = requested.select("series_id", F.lit(1).alias("requested"), F.lit(0).cast("long").alias("rows"))
    got = broad.groupBy("series_id").agg(F.count(F.lit(1)).alias("rows")).select(
        "series_id", F.lit(0).alias("requested"), "rows"
    )
    per = req.unionByName(got).groupBy("series_id").agg(
        F.max("requested").alias("requested"), F.sum("rows").alias("rows")
    )
    out = per.agg(
        F.coalesce(F.sum("rows"), F.lit(0)).cast("long").alias("record_count"),
        F.count_if(F.col("rows") > 0).alias("series_with_rows"),
        F.count_if(F.col("requested") == 1).alias("series_requested"),
    )
    return out.withColumn("series_missing", F.col("series_requested") - F.col("series_with_rows"))


def dataset_from_archive(spark: SparkSession, archive_path: str, universe: DataFrame, out_dir: str) -> DataFrame:
    """Revisions with industry metadata, built from archived response bodies.

    Writes broken bodies, failed requests and the dataset (Parquet and CSV) as
    tables below ``out_dir``. Every series has its rows, named or not."""
    responses, broken = split_bodies(read_archive(spark, archive_path))
    broken.write.parquet(f"{out_dir}/broken_bodies")
    responses.write.parquet(f"{out_dir}/responses")
    responses = spark.read.schema(responses.schema).parquet(f"{out_dir}/responses")
    failed_responses(responses).write.parquet(f"{out_dir}/failed_requests")
    rev = snapshot_revision_table(clean_snapshots(responses))
    named = label_total(attach_metadata(rev, universe, with_level=True))
    return write_dataset(named.select(*REVISION_COLUMNS, "industry_name", "supersector_name", "display_level"), out_dir, "archived_revisions")


def sector_rows(broad: DataFrame, level: int = 2) -> DataFrame:
    """Broad rows of one display level that have a name."""
    return broad.where((F.col("display_level") == F.lit(level)) & F.col("industry_name").isNotNull())


def headline_rows(rev: DataFrame, total_id: str = TOTAL_SERIES_ID) -> DataFrame:
    """Rows of the headline total series."""
    return rev.where(F.col("series_id") == F.lit(total_id))


def write_dataset(df: DataFrame, folder: str, name: str) -> DataFrame:
    """Store a dataset as Parquet, then export that stored copy as CSV with
    a header (no index column); returns the stored copy.  The CSV is written
    from the stored Parquet, so the dataset is computed once."""
    from vintagelens.sources.tables import write_csv

    spark = df.sparkSession
    df.write.mode("overwrite").parquet(f"{folder}/parquet/{name}")
    stored = spark.read.parquet(f"{folder}/parquet/{name}")
    write_csv(stored, f"{folder}/csv/{name}")
    return stored


def detail_file_name(code: str, level: int, supersector_name: str | None) -> str:
    """File name of a drill-down export: level, code and a safe name."""
    from vintagelens.sources.tables import safe_file_name

    return f"detailed_level{level}_{code}_{safe_file_name(supersector_name, code)}"
