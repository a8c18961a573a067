"""Contiguous shards of nearly equal bytes, cut from global prefix sums."""

from __future__ import annotations

import itertools

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage


def balanced_shards(rows: DataFrame, shards: int, order: list[str], size: str = "size") -> DataFrame:
    """``rows`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the gapless position inside the shard.

    Rows are range-sorted by ``order`` (name enough columns that only equal rows tie; nulls come first), each
    partition reports its total of ``size``, and a running sum of those totals gives every row its global byte
    offset. The whole is cut at equal byte targets, a row going where its middle byte falls, so a shard misses
    its target by at most one row. A null or negative size counts as zero bytes; if there are no bytes at all,
    every row goes to shard 0. An empty table gives an empty result. Columns named ``shard`` or ``slot`` are replaced.

    Only one total per partition reaches the driver. Wide rows should be sharded by key and size, and joined
    back where they are written.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    rows = rows.drop("shard", "slot")
    taken = {name.lower() for name in rows.columns}
    part, before, nth = (next(n for n in (f"_{stem}{i or ''}" for i in itertools.count()) if n not in taken)
                         for stem in ("part", "before", "nth"))
    sized = F.greatest(F.coalesce(F.col(size).cast("long"), F.lit(0)), F.lit(0))
    parts = cut_lineage(rows.repartitionByRange(*order).withColumn(part, F.spark_partition_id()), "ranges")
    totals = parts.groupBy(part).agg(F.sum(sized).alias("bytes"), F.count("*").alias("rows")).orderBy(part).collect()
    total = sum(t["bytes"] for t in totals)
    offsets = list(itertools.accumulate(((t["bytes"], t["rows"]) for t in totals), lambda a, b: (a[0] + b[0], a[1] + b[1]), initial=(0, 0)))
    starts = rows.sparkSession.createDataFrame(
        [(t[part], *offset) for t, offset in zip(totals, offsets)], f"{part} int, {before} long, {nth} long")
    upto = Window.partitionBy(part).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    placed = parts.join(F.broadcast(starts), part).select(
        *rows.columns,
        (F.col(before) + F.sum(sized).over(upto) - sized).alias(before),
        (F.col(nth) + F.row_number().over(Window.partitionBy(part).orderBy(*order)) - 1).alias(nth))
    middle = 2 * F.col(before) + sized
    shard = F.least(F.floor(middle / F.lit(max(2 * total, 1)) * shards), F.lit(shards - 1)).cast("int")
    placed = cut_lineage(placed.withColumn("shard", shard).drop(before), "shards")
    firsts = placed.groupBy("shard").agg(F.min(nth).alias(before))
    return (placed.join(F.broadcast(firsts), "shard").withColumn("slot", F.col(nth) - F.col(before))
            .select(*rows.columns, "shard", "slot"))
