"""Industry hierarchy: code expansion, dimension selection and enrichment."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelens.sources.classification import supersector_edges

TOTAL_SERIES_ID = "PAYNSA"
TOTAL_INDUSTRY_NAME = "Total Nonfarm (PAYNSA)"
TOTAL_SUPERSECTOR_NAME = "Total nonfarm"


def expand_supersector(spark: SparkSession, code: str, edges: DataFrame | None = None) -> DataFrame:
    """Codes a supersector stands for when drilling down: a parent becomes
    its children only; any other code stands for itself."""
    if edges is None:
        edges = supersector_edges(spark)
    wanted = spark.createDataFrame([(code,)], "parent_code string")
    return (
        wanted.join(edges, "parent_code", "left")
        .select(F.coalesce("child_code", "parent_code").alias("supersector_code"))
        .distinct()
    )


def select_level(universe: DataFrame, level: int) -> DataFrame:
    """Industries at one display level."""
    return universe.where(F.col("display_level") == F.lit(level))


def select_detail(universe: DataFrame, codes: DataFrame, level: int) -> DataFrame:
    """Industries under the given supersector codes at exactly one level."""
    return select_level(universe, level).join(codes, "supersector_code", "left_semi")


def level_counts(universe: DataFrame, codes: DataFrame) -> DataFrame:
    """Number of industries per display level under the given codes."""
    return (
        universe.join(codes, "supersector_code", "left_semi")
        .groupBy("display_level")
        .agg(F.countDistinct("industry_code").alias("n_industries"))
        .orderBy("display_level")
    )


def restrict_to_series(log: DataFrame, series: DataFrame) -> DataFrame:
    """Keep log rows of the selected series (a semi join, before any shuffle
    of the log when the selection is small)."""
    return log.join(series.select("series_id").distinct(), "series_id", "left_semi")


def attach_metadata(rev: DataFrame, universe: DataFrame, with_level: bool) -> DataFrame:
    """Left join industry metadata on series_id = nsa_series_id."""
    cols = ["nsa_series_id", "industry_name", "supersector_name"] + (["display_level"] if with_level else [])
    dim = universe.select(*cols)
    return rev.join(dim, rev["series_id"] == dim["nsa_series_id"], "left")


def label_total(df: DataFrame, total_id: str = TOTAL_SERIES_ID) -> DataFrame:
    """Name the headline total, which has no row in the classification."""
    is_total = F.col("series_id") == F.lit(total_id)
    out = df.withColumn(
        "industry_name", F.when(is_total, F.lit(TOTAL_INDUSTRY_NAME)).otherwise(F.col("industry_name"))
    ).withColumn(
        "supersector_name", F.when(is_total, F.lit(TOTAL_SUPERSECTOR_NAME)).otherwise(F.col("supersector_name"))
    )
    if "display_level" in df.columns:
        out = out.withColumn("display_level", F.when(is_total, F.lit(0)).otherwise(F.col("display_level")))
    return out.withColumn(
        "nsa_series_id", F.when(is_total, F.lit(None).cast("string")).otherwise(F.col("nsa_series_id"))
    )
