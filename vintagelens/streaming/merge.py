"""Merging a micro-batch into a Parquet table (upsert and delete).

Only the partitions a batch touches are rewritten, with dynamic partition
overwrite.  The rows kept from those partitions are checkpointed first, so
the write never reads the files it replaces.  The caller persists the
micro-batch, which is read several times here.  Removed keys leave a tombstone
row (``_deleted`` = true), so a partition never silently keeps stale rows.
Re-applying the same batch gives the same table, which makes the sink safe
to replay after a restart.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vintagelens.session import ensure_checkpoint_dir, path_exists

DELETED = "_deleted"


def merge_into(
    table_path: str,
    new_rows: DataFrame,
    group_keys: Sequence[str],
    partition_col: str,
    touched_groups: DataFrame | None = None,
) -> None:
    """Replace whole groups of rows in the table.

    Every group (values of ``group_keys``) present in ``new_rows`` or in
    ``touched_groups`` loses its current rows and gets the new ones; a
    touched group without new rows becomes a tombstone.  Both inputs carry
    ``partition_col``, which must be a function of the group.
    """
    spark = new_rows.sparkSession
    ensure_checkpoint_dir(spark)
    keys = list(group_keys)
    new_rows = new_rows.withColumn(DELETED, F.lit(False))
    columns = new_rows.columns
    groups = new_rows.select(*keys, partition_col)
    if touched_groups is not None:
        groups = groups.unionByName(touched_groups.select(*keys, partition_col))
    groups = groups.distinct()
    tombstones = groups.join(new_rows.select(*keys).distinct(), keys, "left_anti").select(
        *[
            F.col(c) if c in keys or c == partition_col else F.lit(None).cast(new_rows.schema[c].dataType).alias(c)
            for c in columns
            if c != DELETED
        ],
        F.lit(True).alias(DELETED),
    )
    merged = new_rows.unionByName(tombstones)
    if path_exists(spark, table_path):
        partitions = [r[0] for r in groups.select(partition_col).distinct().collect()]
        current = spark.read.schema(merged.schema).parquet(table_path).where(F.col(partition_col).isin(partitions))
        kept = current.join(groups.select(*keys), keys, "left_anti").select(*columns)
        merged = kept.unionByName(merged)
    detached = merged.checkpoint()
    (
        detached.hint("rebalance", partition_col)
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy(partition_col)
        .parquet(table_path)
    )


def read_current(spark, table_path: str, columns: Sequence[str]) -> DataFrame:
    """The live rows of a merged table."""
    return spark.read.parquet(table_path).where(~F.col(DELETED)).select(*columns)
