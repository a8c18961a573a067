"""Flattened histories, merged as-of lookups and spread lookups against plain loops. All rows are made up for the tests."""

import datetime as dt
import random

from pyspark.sql import functions as F

from ledgerline.operators import spread
from ledgerline.operators.asof import merge_asof
from ledgerline.operators.versions import flatten_versions

DAY = dt.date(2018, 1, 1)
VERSIONS = "id long, data_actual_date date, data_actual_end_date date, rate double"


def day(n):
    return None if n is None else DAY + dt.timedelta(n)


def made_up_versions(seed):
    """Short corrections inside long versions, gaps, ends before starts, NULL ends and repeated rows."""
    rng, rows = random.Random(seed), []
    for key in range(12):
        starts = rng.sample(range(60), rng.randint(1, 15))
        rows += [(key, day(s), day(rng.choice([s - 1, s, s + 1, s + 5, s + 40, None])), float(s)) for s in starts]
    return rows + rows[:4]


def runs_by_day(rows, last=110):
    """Walk over the days one by one and join neighbouring ones of the same version."""
    runs = []
    for key in sorted({r[0] for r in rows}):
        for n in range(last):
            holding = [r[1] for r in rows if r[0] == key and r[2] and r[1] <= day(n) <= r[2]]
            if holding and runs and runs[-1][0] == key and runs[-1][2] == day(n - 1) and runs[-1][3] == max(holding):
                runs[-1][2] = day(n)
            elif holding:
                runs.append([key, day(n), day(n), max(holding)])
    return runs


def test_every_day_belongs_to_the_latest_started_version(spark):
    for seed in range(4):
        rows = made_up_versions(seed)
        flat = flatten_versions(spark.createDataFrame(rows, VERSIONS), "id", ["rate"])
        found = sorted(map(list, flat.select("id", "start_date", "end_date", "version_start").collect()))
        assert found == runs_by_day(rows)
        assert all((r.version_start - DAY).days == r.rate for r in flat.collect())
        again = flatten_versions(flat, "id", ["rate"], "start_date", "end_date").select("id", "start_date", "end_date")
        assert sorted(map(list, again.collect())) == [run[:3] for run in found]


def test_open_versions_resume_without_an_end(spark):
    rows = [(1, day(0), None, 1.0), (1, day(5), day(6), 2.0), (2, day(3), day(2), 3.0)]
    flat = flatten_versions(spark.createDataFrame(rows, VERSIONS), "id", ["rate"], open_ended=True)
    assert sorted((r.start_date, r.end_date, r.rate) for r in flat.collect()) == [
        (day(0), day(4), 1.0), (day(5), day(6), 2.0), (day(7), None, 1.0)]


def test_points_take_the_latest_history_row(spark):
    rng = random.Random(1)
    history = [(k, day(n), rng.choice([None, float(n)])) for k in (1, 2) for n in rng.sample(range(30), 6)]
    points = [(k, day(rng.randrange(40)), n) for n in range(80) for k in (1, 2, 3, None)]
    frames = (spark.createDataFrame(points, "id long, on_date date, n int"), spark.createDataFrame(history, "id long, start date, rate double"))
    for or_first in (False, True):
        found = merge_asof(*frames, "id", "on_date", "start", ["rate"], or_first)
        want = []
        for k, at, n in points:
            mine = sorted((s, r) for i, s, r in history if i == k)
            before = [r for s, r in mine if s <= at] or ([mine[0][1]] if or_first and mine else [])
            want.append((k, at, n, before[-1] if before else None))
        assert sorted(map(tuple, found.collect()), key=str) == sorted(want, key=str)


def test_busy_keys_are_dealt_over_tasks_and_lose_no_row(spark, monkeypatch):
    monkeypatch.setattr(spread, "BUSY_SHARE", 3)
    facts = spark.range(0, 6000).select(F.col("id").alias("n"), F.when(F.col("id") % 3 > 0, 7).otherwise(F.col("id") % 50).alias("account"))
    lookup = facts.groupBy("account").count().where("account != 9").withColumn("name", F.concat(F.lit("a"), "account"))
    found = spread.spread_lookup(facts, lookup, ["account"], ["account"], "count", 6000, "of_")
    rows = found.collect()
    assert len(rows) == 6000 and found.columns == ["n", "account", "of_name"]
    assert all(r.of_name == (None if r.account == 9 else f"a{r.account}") for r in rows)


def test_a_lookup_as_long_as_its_facts_is_shuffled(spark):
    lookup = spark.range(9).select(F.col("id").alias("account"), F.lit(1).alias("count"), F.lit("x").alias("name"))
    found = spread.spread_lookup(spark.range(9).withColumnRenamed("id", "account"), lookup, ["account"], ["account"], "count", 9, "of_")
    assert "SortMergeJoin" in found._jdf.queryExecution().executedPlan().toString()
