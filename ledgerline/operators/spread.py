"""Equality lookups whose busiest keys are spread over many tasks."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A key is busy if it holds more than one in this many of all rows; so there are fewer busy keys than that.
BUSY_SHARE = 10_000
TASKS_PER_BUSY_KEY = 64


def spread_lookup(facts: DataFrame, lookup: DataFrame, fact_keys: list[str], lookup_keys: list[str], weight: str,
                  total: int, prefix: str) -> DataFrame:
    """``facts`` with the columns of the ``lookup`` row of their key, named ``prefix`` + name; NULL if there is none.

    ``lookup`` has one row per key. Its column ``weight`` is the number of facts with that key and ``total`` their
    sum. Lookup rows of busy keys are copied, and their facts dealt over the copies by a hash of the whole row. The
    lookup grows with the facts and is far larger in memory than as a file, so it is always shuffled.
    """
    keys = [f"_key{n}" for n in range(len(lookup_keys))]
    named = lookup.select(*[F.col(c).alias(k) for c, k in zip(lookup_keys, keys)], (F.col(weight) * BUSY_SHARE > total).alias("_busy"),
                          *[F.col(c).alias(prefix + c) for c in lookup.columns if c not in (*lookup_keys, weight)])
    same_key = reduce(Column.__and__, [F.col(c) == F.col(k) for c, k in zip(fact_keys, keys)])
    busy = F.broadcast(named.where("_busy").select(*keys, "_busy"))
    part = F.when(F.col("_busy"), F.pmod(F.xxhash64(*facts.columns), F.lit(TASKS_PER_BUSY_KEY))).otherwise(0)
    parts = F.when(F.col("_busy"), F.sequence(F.lit(0), F.lit(TASKS_PER_BUSY_KEY - 1))).otherwise(F.array(F.lit(0)))
    dealt = facts.join(busy, same_key, "left").select(*facts.columns, part.cast("int").alias("_part"))
    copies = named.withColumn("_copy", F.explode(parts)).drop("_busy").hint("merge")
    return dealt.join(copies, same_key & (F.col("_part") == F.col("_copy")), "left").drop(*keys, "_part", "_copy")
