"""Backward as-of lookups: each key's last row before (or on) a day, at any distance, and histories merged in date order."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def latest_before(df: DataFrame, key: str, date_col: str, day, inclusive: bool = False) -> DataFrame:
    """Per key, the row with the greatest ``date_col`` strictly before ``day`` (or on it if inclusive).

    One partial/final aggregate with ``max_by``: no self-join, and the map side keeps one
    row per key, so a busy key never concentrates in a task.
    """
    cond = F.col(date_col) <= F.lit(day) if inclusive else F.col(date_col) < F.lit(day)
    others = [c for c in df.columns if c != key]
    picked = df.where(cond).groupBy(key).agg(F.max_by(F.struct(*others), F.col(date_col)).alias("_r"))
    return picked.select(key, *[F.col("_r." + c).alias(c) for c in others])


def last_date(df: DataFrame, key: str, date_col: str) -> DataFrame:
    """Latest date per key."""
    return df.groupBy(key).agg(F.max(date_col).alias(date_col))


def merge_asof(points: DataFrame, history: DataFrame, key: str, day: str, start: str, values: list[str],
               or_first: bool = False) -> DataFrame:
    """``points`` with the ``values`` of the history row of their key that starts latest on or before their ``day``.

    Both tables are merged in date order and the last history row is carried forward, so a point never meets earlier
    rows. A NULL value is carried like any other. Points before the first history row get NULLs, or that row with
    ``or_first``. ``history`` holds one row per key and start. A key's rows pass through one task: where a key has
    very many points, look up its distinct days and join them back.
    """
    cols = points.columns
    merged = points.select(F.col(key).alias("_key"), F.col(day).alias("_at"), F.struct(*cols).alias("_point"),
                           F.lit(None).cast(history.select(F.struct(*values)).schema[0].dataType).alias("_held"))
    merged = merged.unionByName(history.select(F.col(key).alias("_key"), F.col(start).alias("_at"), F.struct(*values).alias("_held")),
                                allowMissingColumns=True)
    # On one day history comes first.
    order = Window.partitionBy("_key").orderBy("_at", F.isnotnull("_point"))
    held = F.last("_held", ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    if or_first:
        held = F.coalesce(held, F.first("_held", ignorenulls=True).over(
            order.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)))
    found = merged.select("_point", held.alias("_held")).where(F.isnotnull("_point"))
    return found.select("_point.*", *[F.col("_held")[v].alias(v) for v in values])
