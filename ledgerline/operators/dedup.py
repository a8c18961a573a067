"""Exact-repeat handling. Rows are equal when every column is equal, NULL equal to NULL."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def dedup_rows(df: DataFrame) -> DataFrame:
    """Drop rows equal in every column.

    Planned as a hash aggregate on all columns, so the map side combines repeats before
    the shuffle and even a row repeated a third of all times costs one row per task.
    """
    return df.dropDuplicates()


def repeated_rows(df: DataFrame, count_name: str = "copies") -> DataFrame:
    """Each distinct row occurring two or more times, with its number of occurrences."""
    cols = df.columns
    return df.groupBy(*cols).agg(F.count(F.lit(1)).alias(count_name)).where(F.col(count_name) > 1)
