"""Reading the landed tables of a folder by name."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read ``<folder>/<name>.parquet``; filters and projections reach the scan."""
    return spark.read.parquet(f"{folder.rstrip('/')}/{name}.parquet")


def sent_if_small(rows: DataFrame, most: int = 200_000) -> DataFrame:
    """``rows``, sent to all tasks of a join where they are at most ``most``; beyond that the join shuffles."""
    return F.broadcast(rows) if rows.count() <= most else rows
