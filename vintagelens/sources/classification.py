"""The industry classification file and the fixed supersector lookups."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelens.functions import strip_text

# Two-digit supersector code -> supersector name, as published with the
# classification (22 entries).
SUPERSECTOR_NAMES: tuple[tuple[str, str], ...] = (
    ("00", "Total nonfarm"),
    ("05", "Total private"),
    ("06", "Goods-producing"),
    ("07", "Service-providing"),
    ("08", "Private service-providing"),
    ("10", "Mining and logging"),
    ("20", "Construction"),
    ("30", "Manufacturing"),
    ("31", "Durable goods"),
    ("32", "Nondurable goods"),
    ("40", "Trade, transportation, and utilities"),
    ("41", "Wholesale trade"),
    ("42", "Retail trade"),
    ("43", "Transportation and warehousing"),
    ("44", "Utilities"),
    ("50", "Information"),
    ("55", "Financial activities"),
    ("60", "Professional and business services"),
    ("65", "Education and health services"),
    ("70", "Leisure and hospitality"),
    ("80", "Other services"),
    ("90", "Government"),
)

# Parent supersector -> child supersectors that replace it when drilling down.
SUPERSECTOR_CHILDREN: tuple[tuple[str, tuple[str, ...]], ...] = (
    ("30", ("31", "32")),
    ("40", ("41", "42", "43", "44")),
)

UNIVERSE_COLUMNS = [
    "industry_code",
    "naics_code",
    "industry_name",
    "display_level",
    "supersector_code",
    "supersector_name",
    "sa_series_id",
    "nsa_series_id",
]


def supersector_names(spark: SparkSession) -> DataFrame:
    """The code -> name lookup as a DataFrame (callers may pass their own)."""
    return spark.createDataFrame(list(SUPERSECTOR_NAMES), "supersector_code string, supersector_name string")


def supersector_edges(spark: SparkSession) -> DataFrame:
    """Parent -> child edges of the supersector hierarchy (one hop)."""
    rows = [(parent, child) for parent, children in SUPERSECTOR_CHILDREN for child in children]
    return spark.createDataFrame(rows, "parent_code string, child_code string")


def read_industry_lines(spark: SparkSession, path: str) -> DataFrame:
    """Landed classification lines as (line_no, line)."""
    return spark.read.schema("line_no int, line string").parquet(path)


def read_industry_text(spark: SparkSession, path: str) -> DataFrame:
    """The raw tab-delimited classification file as (line_no, line).

    The file is a fixed-size code list (a few hundred lines), so it is read
    whole to keep exact line numbers; line endings are kept as they are.
    """
    text = spark.read.text(path, wholetext=True)
    return text.select(F.posexplode(F.split("value", "\n")).alias("pos", "line")).select(
        (F.col("pos") + 1).cast("int").alias("line_no"), "line"
    )


def parse_industries(lines: DataFrame) -> DataFrame:
    """Parse classification lines into (industry_code, naics_code,
    industry_name, display_level).

    The header (line 1) and lines with fewer than five tab-separated fields are
    dropped.  Codes are trimmed and zero-padded to eight characters when
    shorter (never cut).  The level is used only when the raw field is all
    digits, so `` 2``, ``-1`` and empty text read as 0.  A code given on several
    lines keeps its first line.
    """
    fields = F.split(F.col("line"), "\t")
    code = strip_text(F.get(fields, 0))
    level_text = F.get(fields, 4)
    parsed = (
        lines.where((F.col("line_no") > 1) & (F.size(fields) >= 5))
        .select(
            "line_no",
            F.when(F.length(code) < 8, F.lpad(code, 8, "0")).otherwise(code).alias("industry_code"),
            strip_text(F.get(fields, 1)).alias("naics_code"),
            strip_text(F.get(fields, 3)).alias("industry_name"),
            F.when(level_text.rlike(r"^[0-9]+\z"), F.coalesce(level_text.try_cast("int"), F.lit(0)))
            .otherwise(F.lit(0))
            .alias("display_level"),
        )
    )
    first = parsed.groupBy("industry_code").agg(
        F.min_by(F.struct("naics_code", "industry_name", "display_level"), "line_no").alias("f")
    )
    return first.select("industry_code", "f.naics_code", "f.industry_name", "f.display_level")


def industry_universe(lines: DataFrame, names: DataFrame | None = None) -> DataFrame:
    """The industry dimension: parsed lines plus supersector code and name and
    the seasonally adjusted and unadjusted series ids."""
    industries = parse_industries(lines)
    if names is None:
        names = supersector_names(lines.sparkSession)
    return (
        industries.withColumn("supersector_code", F.substring("industry_code", 1, 2))
        .join(names, "supersector_code", "left")
        .select(
            "industry_code",
            "naics_code",
            "industry_name",
            "display_level",
            "supersector_code",
            "supersector_name",
            F.concat(F.lit("CES"), "industry_code", F.lit("01")).alias("sa_series_id"),
            F.concat(F.lit("CEU"), "industry_code", F.lit("01")).alias("nsa_series_id"),
        )
    )


def order_universe(universe: DataFrame) -> DataFrame:
    """Universe in publication order: supersector, display level, code."""
    return universe.orderBy("supersector_code", "display_level", "industry_code")


def write_universe(universe: DataFrame, path: str) -> None:
    """Write the universe table in publication order."""
    order_universe(universe).write.mode("overwrite").parquet(path)
