"""Versioned dimensions: validity tests, interval joins and point-in-time version choice.

A version row is valid from its start to its end date, both inclusive. By default a NULL
end contains no day (the ledger's rule); ``open_ended=True`` reads it as open.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F



def valid_on(day: Column, start: Column, end: Column, open_ended: bool = False) -> Column:
    """Inclusive validity test of ``day`` in ``[start, end]``."""
    if open_ended:
        return (day >= start) & (end.isNull() | (day <= end))
    return day.between(start, end)


def overlapping(df: DataFrame, start_col: str, end_col: str, lo, hi, open_ended: bool = False) -> DataFrame:
    """Keep the versions that share at least one day with ``[lo, hi]`` (prunes a dimension to a period)."""
    s, e = F.col(start_col), F.col(end_col)
    cond = s <= F.lit(hi)
    cond = cond & ((e >= F.lit(lo)) | e.isNull()) if open_ended else cond & (e >= F.lit(lo))
    return df.where(cond)


def merged_coverage(versions: DataFrame, key: str, start_col: str = "data_actual_date",
                    end_col: str = "data_actual_end_date", open_ended: bool = False) -> DataFrame:
    """Disjoint covered intervals per key: the union of the versions' validity intervals.

    Returns ``(key, cover_from, cover_to)`` with at most one interval containing any day,
    so a lookup joins at most one row. ``cover_to`` is NULL for an open interval.
    Gaps-and-islands over the (small) dimension: a new island starts when a version
    starts after every earlier version has ended.
    """
    v = versions.select(F.col(key), F.col(start_col).alias("s"), F.col(end_col).alias("e"))
    if not open_ended:
        v = v.where(F.col("e").isNotNull())
    far = F.lit("9999-12-31").cast("date")
    v = v.withColumn("e2", F.coalesce(F.col("e"), far))
    w = Window.partitionBy(key).orderBy("s", "e2").rowsBetween(Window.unboundedPreceding, -1)
    v = v.withColumn("prev_end", F.max("e2").over(w))
    v = v.withColumn("new_island", F.when(F.col("prev_end").isNull() | (F.col("s") > F.col("prev_end")), 1).otherwise(0))
    v = v.withColumn("island", F.sum("new_island").over(Window.partitionBy(key).orderBy("s", "e2")
                                                         .rowsBetween(Window.unboundedPreceding, 0)))
    out = v.groupBy(key, "island").agg(F.min("s").alias("cover_from"), F.max("e2").alias("cover_to"))
    return out.select(key, "cover_from",
                      F.when(F.col("cover_to") == far, F.lit(None).cast("date")).otherwise(F.col("cover_to")).alias("cover_to"))


def flatten_versions(versions: DataFrame, key: str, value_cols: list[str], start_col: str = "data_actual_date",
                     end_col: str = "data_actual_end_date", open_ended: bool = False) -> DataFrame:
    """One history per key in which every day belongs to one version: the latest started of those containing it.

    Returns ``(key, start_date, end_date, version_start, *value_cols)``, one row per run of days that one version
    holds; ``end_date`` is NULL for an open run. A short correction takes its days, and the older version resumes
    after it. Days that no version contains stay gaps.

    The sweep takes a key's versions in order of their start. A new version cuts every run that is still going on
    at its start and leaves what lies beyond its end. A key has at most one version per day, so its array is bounded
    by the calendar. Runs that ended before the newest start are final and not looked at again.
    """
    far = F.lit("9999-12-31").cast("date")
    end = F.coalesce(F.col(end_col), far) if open_ended else F.col(end_col)
    v = versions.select(F.col(key), F.col(start_col).alias("start"), end.alias("end"), F.struct(*value_cols).alias("row"))
    v = v.where(F.col("start") <= F.col("end"))

    def run(first: Column, last: Column, version: Column) -> Column:
        return F.struct(first.alias("first"), last.alias("last"), version["start"].alias("start"), version["row"].alias("row"))

    def step(state: Column, new: Column) -> Column:
        live, cut = state["live"], F.date_sub(new["start"], 1)
        ended = F.transform(F.filter(live, lambda r: r["first"] < new["start"]), lambda r: run(r["first"], F.least(r["last"], cut), r))
        resumed = F.transform(F.filter(live, lambda r: r["last"] > new["end"]),
                              lambda r: run(F.greatest(r["first"], F.date_add(new["end"], 1)), r["last"], r))
        return F.struct(F.concat(state["done"], ended).alias("done"),
                        F.concat(F.array(run(new["start"], new["end"], new)), resumed).alias("live"))

    runs = f"array<struct<first:date,last:date,start:date,row:{v.schema['row'].dataType.simpleString()}>>"
    empty = F.struct(F.array().cast(runs).alias("done"), F.array().cast(runs).alias("live"))
    swept = v.groupBy(key).agg(F.sort_array(F.collect_set(F.struct("start", "end", "row"))).alias("versions")).select(
        key, F.inline(F.aggregate("versions", empty, step, lambda state: F.concat(state["done"], state["live"]))))
    return swept.select(key, F.col("first").alias("start_date"), F.when(F.col("last") < far, F.col("last")).alias("end_date"),
                        F.col("start").alias("version_start"), *[F.col("row")[c].alias(c) for c in value_cols])


def latest_start_segments(versions: DataFrame, key: str, value_cols: list[str], start_col: str = "data_actual_date",
                          end_col: str = "data_actual_end_date", open_ended: bool = False) -> DataFrame:
    """The flattened history as ``(key, seg_from, seg_to, *value_cols)``, to look up the version of a day."""
    flat = flatten_versions(versions, key, value_cols, start_col, end_col, open_ended)
    return flat.select(key, F.col("start_date").alias("seg_from"), F.col("end_date").alias("seg_to"), *value_cols)


def lookup_segment(facts: DataFrame, segments: DataFrame, fact_key: str, seg_key: str, day: str,
                   how: str = "left", prefix: str = "seg_", marker: str | None = None) -> DataFrame:
    """Attach the disjoint segment (from ``latest_start_segments`` / ``merged_coverage``) containing ``day``.

    Value columns come back as ``prefix + name``; ``marker`` names an optional boolean
    column that is true when a segment matched. Disjointness means no fact row is multiplied.
    """
    lo_name = "seg_from" if "seg_from" in segments.columns else "cover_from"
    hi_name = "seg_to" if "seg_to" in segments.columns else "cover_to"
    values = [c for c in segments.columns if c not in (seg_key, lo_name, hi_name)]
    s = segments.select(F.col(seg_key).alias("_sk"), F.col(lo_name).alias("_slo"), F.col(hi_name).alias("_shi"),
                        *[F.col(c).alias(prefix + c) for c in values],
                        *([F.lit(True).alias(marker)] if marker else []))
    cond = (facts[fact_key] == s["_sk"]) & (facts[day] >= s["_slo"]) & (s["_shi"].isNull() | (facts[day] <= s["_shi"]))
    out = facts.join(s, cond, how).drop("_sk", "_slo", "_shi")
    if marker:
        out = out.withColumn(marker, F.coalesce(F.col(marker), F.lit(False)))
    return out


def version_at(points: DataFrame, versions: DataFrame, key: str, day: str, version_cols: list[str],
               start_col: str = "data_actual_date", how: str = "inner") -> DataFrame:
    """For each ``(key, day)`` point, the version latest starting on or before ``day``, else the earliest.

    Validity is not tested, so points before the first version still get one. Returns
    the points with ``version_cols`` attached; ``how='inner'`` drops points whose key has
    no version at all. Each version holds from its start to the next one's (the earliest from
    ever), so a point meets one version only and is not grouped afterwards.
    """
    v = versions.groupBy(F.col(key).alias("_vk"), F.col(start_col).alias("_vs")).agg(F.max(F.struct(*version_cols)).alias("_ver"))
    w = Window.partitionBy("_vk").orderBy("_vs")
    v = v.select("_vk", F.when(F.row_number().over(w) > 1, F.col("_vs")).alias("_vs"), F.lead("_vs").over(w).alias("_next"),
                 *[F.col("_ver")[c].alias(c) for c in version_cols])
    held = (F.isnull("_vs") | (F.col("_vs") <= points[day])) & (F.isnull("_next") | (points[day] < F.col("_next")))
    return points.join(v, (points[key] == v["_vk"]) & held, how).select(*[points[c] for c in points.columns], *[v[c] for c in version_cols])


def dimension(df: DataFrame, cols: list[str]) -> DataFrame:
    """A dimension without exact repeated rows, projected to the columns a job needs."""
    return df.dropDuplicates().select(*cols)


def overlapping_pairs(versions: DataFrame, key: str, start_col: str, end_col: str) -> DataFrame:
    """Pairs of versions of one key with different starts whose intervals share a day (NULL end open).

    Returns ``(key, start_a, end_a, start_b, end_b)`` with ``start_a < start_b``. Only the
    output pairs are generated, never all pairs of a key: sorted by start, the versions
    overlapping ``a`` from later starts are a contiguous run of positions, from the first
    position after ``a``'s start to the last position whose start is on or before ``a``'s
    end. That last position is found by an as-of pass over starts and ends in date order,
    and the run is expanded with ``sequence`` and joined back on ``(key, position)``.
    """
    far = F.lit("9999-12-31").cast("date")
    v = versions.select(F.col(key).alias("_k"), F.col(start_col).alias("_s"), F.col(end_col).alias("_e")).distinct()
    v = v.withColumn("_e2", F.coalesce(F.col("_e"), far))
    v = v.withColumn("_pos", F.row_number().over(Window.partitionBy("_k").orderBy("_s", "_e2")))
    v = v.withColumn("_same_last", F.max("_pos").over(Window.partitionBy("_k", "_s")))
    starts = v.select("_k", F.col("_s").alias("_d"), F.lit(0).alias("_t"), F.col("_pos").alias("_p"),
                      F.lit(None).cast("int").alias("_a"))
    ends = v.select("_k", F.col("_e2").alias("_d"), F.lit(1).alias("_t"), F.lit(None).cast("int").alias("_p"),
                    F.col("_pos").alias("_a"))
    upto = Window.partitionBy("_k").orderBy("_d", "_t").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    reach = starts.unionByName(ends).withColumn("_last", F.max("_p").over(upto)) \
        .where(F.col("_t") == 1).select("_k", F.col("_a").alias("_pos"), "_last")
    a = v.join(reach, ["_k", "_pos"]).where(F.col("_last") > F.col("_same_last"))
    runs = a.select("_k", F.col("_s").alias("start_a"), F.col("_e").alias("end_a"),
                    F.explode(F.sequence(F.col("_same_last") + 1, F.col("_last"))).alias("_bpos"))
    b = v.select("_k", F.col("_pos").alias("_bpos"), F.col("_s").alias("start_b"), F.col("_e").alias("end_b"))
    return runs.join(b, ["_k", "_bpos"]).select(F.col("_k").alias(key), "start_a", "end_a", "start_b", "end_b")


# One version per day of the account, currency and rate histories, from the versions that hold between two boundaries (DuckDB).
FLATTEN_DIMENSION_VERSIONS_SQL = """
WITH v AS (
  SELECT DISTINCT * FROM (
    SELECT 'md_account_d' AS table_name, account_rk AS id, data_actual_date AS s, data_actual_end_date AS e FROM md_account_d
    UNION ALL SELECT 'md_currency_d', currency_rk, data_actual_date, data_actual_end_date FROM md_currency_d
    UNION ALL SELECT 'md_exchange_rate_d', currency_rk, data_actual_date, data_actual_end_date FROM md_exchange_rate_d)
  WHERE s <= e),
bounds AS (SELECT table_name, id, s AS b FROM v UNION SELECT table_name, id, CAST(e + 1 AS DATE) FROM v),
segments AS (SELECT *, CAST(lead(b) OVER (PARTITION BY table_name, id ORDER BY b) - 1 AS DATE) AS seg_to FROM bounds),
held AS (
  SELECT g.table_name, g.id, g.b, g.seg_to, max(v.s) AS version_start
  FROM segments g JOIN v ON v.table_name = g.table_name AND v.id = g.id AND g.b BETWEEN v.s AND v.e GROUP BY ALL),
marked AS (
  SELECT *, coalesce(lag(seg_to) OVER w + 1 = b AND lag(version_start) OVER w = version_start, false) AS continues
  FROM held WINDOW w AS (PARTITION BY table_name, id ORDER BY b)),
runs AS (SELECT *, sum(CASE WHEN continues THEN 0 ELSE 1 END) OVER (PARTITION BY table_name, id ORDER BY b) AS run FROM marked)
SELECT table_name, id, min(b) AS start_date, max(seg_to) AS end_date, version_start
FROM runs GROUP BY table_name, id, run, version_start"""
