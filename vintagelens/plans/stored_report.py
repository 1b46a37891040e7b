"""The report over revision tables that were exported as CSV earlier.

It needs neither the version log nor the classification, so a report can be
repeated, or made elsewhere, from two small exports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vintagelens.plans.datasets import headline_rows, sector_rows
from vintagelens.plans.report import write_analyses
from vintagelens.session import path_exists
from vintagelens.sources.tables import read_revisions

#: Findings by section: the result table they stand in, and their columns there.
FINDINGS = (
    ("total", "headline/headline_summary", ("mean_abs_revision", "std_revision", "pct_upward", "max_abs_revision")),
    ("sectors", "sector/top_volatile", ("std_revision",)),
    ("sectors", "sector/top_magnitude", ("avg_abs_revision",)),
    ("detail", "detail_all/pooled_summary", ("mean_abs_revision", "std_revision", "pct_upward")),
    ("detail", "detail/detail_top_magnitude", ("avg_abs_revision",)),
    ("detail", "detail_all/shock_multiplier", ("inside_avg_abs", "outside_avg_abs", "multiplier")),
)


def _stored_table(spark: SparkSession, csv_path: str, path: str) -> DataFrame:
    """The typed rows of a CSV table, kept as Parquet: every analysis reads them."""
    rows = read_revisions(spark, csv_path)
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def report_from_stored_revisions(spark: SparkSession, broad_csv: str, detail_csv: str | None, out_dir: str) -> DataFrame:
    """Write all result tables of the report below ``out_dir`` and return the key
    findings: section, measure, rank, industry_name, value.

    Without a table at ``detail_csv`` the drill-down part is skipped. A section
    without stored rows has no findings; a finding without a value stays. rank and
    industry_name tell ranked findings apart; others have rank 1 and no name."""
    broad = _stored_table(spark, broad_csv, f"{out_dir}/inputs/broad")
    detail = _stored_table(spark, detail_csv, f"{out_dir}/inputs/detail") if detail_csv and path_exists(spark, detail_csv) else None
    write_analyses(broad, out_dir, detail)
    sections = {"total": headline_rows(broad), "sectors": sector_rows(broad)} | ({"detail": detail} if detail is not None else {})
    filled = {name for name, rows in sections.items() if not rows.isEmpty()}
    found = spark.createDataFrame([], "section string, measure string, rank int, industry_name string, value double")
    for section, table, measures in FINDINGS:
        if section not in filled:
            continue
        rows = spark.read.parquet(f"{out_dir}/{table}")
        ranked = "rank" in rows.columns
        rank, name = (F.col("rank"), F.col("industry_name")) if ranked else (F.lit(1), F.lit(None).cast("string"))
        values = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("double").alias("value")) for m in measures))
        rows = rows.select(rank.alias("rank"), name.alias("industry_name"), F.inline(values))
        found = found.union(rows.select(F.lit(section), "measure", "rank", "industry_name", "value"))
    return found
