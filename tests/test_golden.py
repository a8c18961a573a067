"""The hand-derived ledger: turnover and balances, and the one-day rules against the period plans."""

import datetime as dt

import golden as G
from ledgerline.plans import balances as B
from ledgerline.plans import turnover as T


def _turnover_rows(df):
    return sorted((r.on_date, r.account_rk, *[None if v is None else float(v) for v in r[2:]]) for r in df.collect())


def test_turnover_matches_hand_derived(spark):
    post, bal, acc, cur, rat = G.frames(spark)
    got = _turnover_rows(T.turnover_range(post, acc, cur, rat, G.START, G.END))
    exp = sorted((G.d(a), b, *[None if x is None else float(x) for x in rest]) for a, b, *rest in G.EXPECTED_TURNOVER)
    assert got == exp


def test_balances_match_hand_derived(spark):
    post, bal, acc, cur, rat = G.frames(spark)
    turn = T.turnover_range(post, acc, cur, rat, G.START, G.END)
    seed = B.opening_balances(bal, acc, cur, rat)
    mart = B.balance_range(seed, turn, acc, cur, rat, G.START, G.END)
    got = sorted((str(r.on_date), r.account_rk, r.balance_out, r.balance_out_rub) for r in mart.collect())
    assert got == G.EXPECTED_BALANCE
    assert len(got) == 23


def test_period_turnover_is_union_of_days(spark):
    post, bal, acc, cur, rat = G.frames(spark)
    period = _turnover_rows(T.turnover_range(post, acc, cur, rat, G.START, G.END))
    days = []
    d = G.START
    while d <= G.END:
        days += _turnover_rows(T.daily_turnover(post, acc, cur, rat, d))
        d += dt.timedelta(days=1)
    assert sorted(days) == period


def test_period_balances_equal_day_by_day_steps(spark):
    post, bal, acc, cur, rat = G.frames(spark)
    turn = T.turnover_range(post, acc, cur, rat, G.START, G.END)
    mart = B.opening_balances(bal, acc, cur, rat)
    d = G.START
    while d <= G.END:
        step = B.daily_balance(mart, turn, acc, cur, rat, d)
        mart = B.upsert_rows(mart, step, ["on_date", "account_rk"])
        mart = spark.createDataFrame(mart.collect(), mart.schema)
        d += dt.timedelta(days=1)
    stepwise = sorted((str(r.on_date), r.account_rk, r.balance_out, r.balance_out_rub) for r in mart.collect())
    assert stepwise == G.EXPECTED_BALANCE


def test_current_rate_variant_changes_only_rouble_values(spark):
    post, bal, acc, cur, rat = G.frames(spark)
    turn = T.turnover_range(post, acc, cur, rat, G.START, G.END)
    seed = B.opening_balances(bal, acc, cur, rat)
    prior = {(r.on_date, r.account_rk): r for r in B.balance_range(seed, turn, acc, cur, rat, G.START, G.END).collect()}
    current = {(r.on_date, r.account_rk): r for r in
               B.balance_range(seed, turn, acc, cur, rat, G.START, G.END, rate_date="current").collect()}
    assert prior.keys() == current.keys()
    assert all(prior[k].balance_out == current[k].balance_out for k in prior)
    # account 30 (USD) on 2018-01-02 is valued at that day's rate of 60
    assert current[(dt.date(2018, 1, 2), 30)].balance_out_rub == 11 * 60
