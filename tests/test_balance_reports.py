"""Average daily balance and FX revaluation against direct Python computations on the golden ledger."""

import datetime as dt

import golden as G
from ledgerline.plans import reports as R


def _mart_rows():
    rows = [(G.d(a), acc, b, r) for a, acc, b, r in G.EXPECTED_BALANCE]
    # Odd rows, made up for the test: a NULL balance on one day of a foreign-currency account.
    rows.append((G.d("2018-01-03"), 40, None, None))
    rows.append((G.d("2018-01-04"), 40, 5.0, 400.0))
    return rows


def _mart(spark):
    return spark.createDataFrame(_mart_rows(), "on_date date, account_rk bigint, balance_out double, balance_out_rub double")


def _currency_of():
    return {acc: cur for _, _, acc, _, _, cur, _ in G.ACCOUNTS}


def _rate(cur, day):
    found = [(G.d(s), v) for s, e, c, v, _ in G.RATES if c == cur and e is not None and G.d(s) <= day <= G.d(e)]
    return max(found)[1] if found else None


def test_average_daily_balance(spark):
    post, bal, acc, cur, rat = G.frames(spark)
    got = {r.account_rk: r for r in R.average_daily_balance(_mart(spark), acc, G.START, G.END).collect()}
    by_acc = {}
    for day, a, b, r in _mart_rows():
        if G.START <= day <= G.END:
            by_acc.setdefault(a, []).append((b, r))
    assert set(got) == set(by_acc)
    for a, rows in by_acc.items():
        bs = [b for b, _ in rows if b is not None]
        rs = [r for _, r in rows if r is not None]
        g = got[a]
        assert g.days == len(rows)
        assert g.currency_rk == _currency_of()[a]
        assert g.avg_balance_out == (sum(bs) / len(bs) if bs else None)
        assert g.avg_balance_out_rub == (sum(rs) / len(rs) if rs else None)
        assert (g.min_balance_out, g.max_balance_out) == ((min(bs), max(bs)) if bs else (None, None))


def test_fx_revaluation(spark):
    post, bal, acc, cur, rat = G.frames(spark)
    got = sorted(tuple(r) for r in R.fx_revaluation(_mart(spark), acc, rat, G.START, G.END).collect())
    rows = sorted(_mart_rows(), key=lambda x: (x[1], x[0]))
    want = []
    for i, (day, a, b, _) in enumerate(rows):
        if i == 0 or rows[i - 1][1] != a or not (G.START <= day <= G.END):
            continue
        prev_day, _, prev_b, _ = rows[i - 1]
        c = _currency_of()[a]
        rd, rp = _rate(c, day), _rate(c, prev_day)
        if rd is None and rp is None:
            continue
        rd, rp = rd or 1.0, rp or 1.0
        want.append((day, a, c, prev_day, prev_b, rp, rd, None if prev_b is None else prev_b * (rd - rp)))
    assert got == sorted(want)
    assert any(w[-1] not in (None, 0.0) for w in want)
    assert all(isinstance(w[0], dt.date) for w in want)
