"""Corrected marts against marts built afresh. All rows are made up for the tests."""

import random

import golden as G
from test_daily_run import day_files, marts
from ledgerline import jobs
from ledgerline.plans import balances as B
from ledgerline.plans import pipeline
from ledgerline.plans import turnover as T
from ledgerline.plans.restatement import restate_marts
from ledgerline.schemas import ACCOUNT_BALANCE_F, ACCOUNT_TURNOVER_F
from ledgerline.sources.tables import LedgerTables
from ledgerline.sources.warehouse import Warehouse

LATE = "posting_id long, oper_date date, credit_account_rk long, debet_account_rk long, credit_amount double, debet_amount double"
SNAPSHOTS = "on_date date, account_rk long, currency_rk int, balance_out double"


def published(spark, t):
    wh = Warehouse(spark)
    pipeline.store_turnover(wh, T.turnover_range(t.postings, t.accounts, t.currencies, t.rates, G.START, G.END), G.START, G.END)
    pipeline.refresh_balances(wh, t, wh.read(ACCOUNT_TURNOVER_F), G.START, G.END)
    return wh


def corrections(seed):
    rng = random.Random(seed)
    days = ["2017-12-30", "2018-01-02", "2018-01-03", "2018-01-04"]
    accounts = rng.sample([10, 20, 30, 40, 50, 60, 70, 99], 4)
    late = [(n, G.d(rng.choice(days)), rng.choice(accounts), rng.choice(accounts), *[rng.choice([None, 5.0, -3.5])] * 2) for n in range(5)]
    late.append((9, G.d("2018-01-02"), 30, 50, 1.0, 60.0))
    snapshots = {(rng.choice([*days, "2017-12-31", "2018-01-01"]), rng.choice([*accounts, 10, 70])): rng.choice([None, 0.0, 77.5])
                 for _ in range(4)}
    return late, [(G.d(day), account, 1, value) for (day, account), value in snapshots.items()]


def values(rows):
    return {(str(r.on_date), r.account_rk): (r.balance_out, r.balance_out_rub) for r in rows.collect()}


def test_corrected_marts_equal_fresh_ones(spark):
    t = LedgerTables(*(G.frames(spark)[n] for n in range(5)))
    for seed in range(3):
        late, restated = corrections(seed)
        late, restated = spark.createDataFrame(late, LATE), spark.createDataFrame(restated, SNAPSHOTS)
        wh = published(spark, t)
        old = values(wh.read(ACCOUNT_BALANCE_F))
        report = restate_marts(wh, t, late, restated, G.START, G.END).collect()
        postings = t.postings.dropDuplicates().unionByName(late.drop("posting_id"))
        turnover = T.turnover(postings, t.accounts, t.currencies, t.rates, G.START, G.END, dedup=False)
        snapshots = B.upsert_rows(t.balances, restated, ["on_date", "account_rk"])
        seeds = B.opening_balances(snapshots, t.accounts, t.currencies, t.rates)
        fresh = values(B.balance_range(seeds, turnover, t.accounts, t.currencies, t.rates, G.START, G.END))
        assert marts(wh)[0] == sorted(map(tuple, turnover.collect()))
        assert values(wh.read(ACCOUNT_BALANCE_F)) == fresh
        changed = {key: ("changed" if key in old else "new", *old.get(key, (None, None)), *fresh[key])
                   for key in fresh if key not in old or old[key][0] != fresh[key][0]}
        assert {(str(r.on_date), r.account_rk): tuple(r[2:]) for r in report} == changed
        assert restate_marts(wh, t, late, restated, G.START, G.END).count() == 0


def test_days_before_the_first_correction_keep_their_files(spark):
    t = LedgerTables(*(G.frames(spark)[n] for n in range(5)))
    wh = published(spark, t)
    before = [day_files(wh, day) for day in ("2017-12-31", "2018-01-01", "2018-01-02", "2018-01-03")]
    late = spark.createDataFrame([(1, G.d("2018-01-03"), 10, 20, 5.0, 5.0)], LATE)
    report = restate_marts(wh, t, late, spark.createDataFrame([], SNAPSHOTS), G.START, G.END)
    assert {(str(r.on_date), r.account_rk) for r in report.collect()} == {(f"2018-01-0{n}", a) for n in (3, 4) for a in (10, 20)}
    after = [day_files(wh, day) for day in ("2017-12-31", "2018-01-01", "2018-01-02", "2018-01-03")]
    assert after[:3] == before[:3] and after[3] != before[3]


def test_an_interrupted_backfill_resumes_at_the_first_day_not_logged(spark):
    t = LedgerTables(*(G.frames(spark)[n] for n in range(5)))
    later = spark.createDataFrame([(G.d("2018-01-20"), 20, 1, 5.0)], SNAPSHOTS)
    t.balances = t.balances.unionByName(later)
    whole = jobs.january_balances(t).collect()
    wh = Warehouse(spark)
    wh.create_table_as(B.opening_balances(t.balances, t.accounts, t.currencies, t.rates), ACCOUNT_BALANCE_F)
    pipeline.backfill_balances(wh, t, jobs.january_turnover(t), jobs.PERIOD_START, G.d("2018-01-02"))
    resumed = jobs.resume_balances(wh, t)
    assert pipeline.first_open_day(wh, ACCOUNT_BALANCE_F, jobs.PERIOD_START, jobs.PERIOD_END) == jobs.PERIOD_END
    assert values(resumed) == {(str(r.on_date), r.account_rk): (r.balance_out, r.balance_out_rub) for r in whole}
