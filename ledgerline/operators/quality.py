"""Load checks: NOT NULL, unique keys and string widths, each one aggregate pass."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def null_counts(df: DataFrame, table_name: str, cols: list[str]) -> DataFrame:
    """One row per column: ``(table_name, column_name, null_rows)``, zero counts included."""
    agg = df.agg(*[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    stack = ", ".join(f"'{c}', `{c}`" for c in cols)
    return agg.select(F.lit(table_name).alias("table_name"),
                      F.expr(f"stack({len(cols)}, {stack}) as (column_name, null_rows)"))


def key_text(cols: list[str]) -> F.Column:
    """Key values joined by '|': dates as yyyy-MM-dd, integers in plain decimal."""
    return F.concat_ws("|", *[F.coalesce(F.col(c).cast("string"), F.lit("")) for c in cols])


def duplicate_keys(df: DataFrame, table_name: str, keys: list[str]) -> DataFrame:
    """Key values held by two or more rows, with the number of rows and of distinct rows."""
    counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("_n"))
    per_key = counted.groupBy(*keys).agg(F.sum("_n").alias("n_rows"), F.count(F.lit(1)).alias("n_distinct"))
    return per_key.where(F.col("n_rows") > 1).select(
        F.lit(table_name).alias("table_name"), key_text(keys).alias("key_text"),
        F.col("n_rows").cast("bigint"), F.col("n_distinct").cast("bigint"))


def overlong_values(df: DataFrame, table_name: str, widths: dict[str, int]) -> DataFrame:
    """One row per column and distinct value longer than its width, with its row count."""
    parts = []
    for c, n in widths.items():
        parts.append(df.where(F.char_length(F.col(c)) > n)
                     .groupBy(F.col(c).alias("value")).agg(F.count(F.lit(1)).alias("n_rows"))
                     .select(F.lit(table_name).alias("table_name"), F.lit(c).alias("column_name"), "value",
                             F.char_length("value").cast("int").alias("length"), "n_rows"))
    return reduce(DataFrame.unionByName, parts)


def has_rows(df: DataFrame) -> bool:
    """True when ``df`` has at least one row (a bounded action)."""
    return df.limit(1).count() > 0
