"""Writing and reading result tables (CSV for interchange, Parquet for storage)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelens.operators.revisions import REVISION_COLUMNS

METADATA_TYPES = {
    "nsa_series_id": "string",
    "industry_name": "string",
    "supersector_name": "string",
}


def safe_name(name: F.Column | str) -> F.Column:
    """File-name-safe text: spaces and '/' become '_', commas are removed."""
    c = F.col(name) if isinstance(name, str) else name
    return F.translate(c, " /,", "__")


def safe_file_name(name: str | None, code: str) -> str:
    """Python twin of :func:`safe_name` for naming one output file."""
    if name is None:
        return f"Supersector_{code}"
    return name.replace(" ", "_").replace("/", "_").replace(",", "")


def write_csv(df: DataFrame, path: str) -> None:
    """Overwrite a CSV folder with a header row and no index column."""
    df.write.mode("overwrite").option("header", True).csv(path)


def write_parquet(df: DataFrame, path: str, partition_by: list[str] | None = None) -> None:
    writer = df.write.mode("overwrite")
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)


def read_revisions(spark: SparkSession, path: str) -> DataFrame:
    """Read a revision CSV written by :func:`write_csv` and restore the types.

    Every column is read as text and cast by name, so both layouts (with or
    without ``display_level``) load; the level is read as a double first, which
    also accepts ``2.0``.  A table without it gets a null level.
    """
    raw = spark.read.option("header", True).csv(path)
    cols = []
    for name in raw.columns:
        c = F.col(name)
        if name == "display_level":
            cols.append(c.try_cast("double").cast("int").alias(name))
        elif name in ("obs_date", "vintage_t", "vintage_t1", "vintage_t2"):
            cols.append(c.try_cast("date").alias(name))
        elif name in REVISION_COLUMNS and name != "series_id":
            cols.append(c.try_cast("double").alias(name))
        else:
            cols.append(c.alias(name))
    if "display_level" not in raw.columns:
        cols.append(F.lit(None).cast("int").alias("display_level"))
    return raw.select(*cols)
