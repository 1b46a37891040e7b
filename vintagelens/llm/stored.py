"""Tables that a job writes for itself and reads again."""

from __future__ import annotations

from pyspark.sql import DataFrame

from vintagelens.session import scratch_path


def stored(rows: DataFrame) -> DataFrame:
    """The same rows, read from Parquet files in the cluster's shared folder.

    What comes after depends on the files only: a lost executor does not repeat
    the work before them, and Spark plans joins by their true size. Use as
    ``rows.transform(stored)``.
    """
    path = scratch_path(rows.sparkSession, "step")
    rows.write.parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)
