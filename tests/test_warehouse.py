"""Merge semantics and the table sinks."""

import pytest

from ledgerline.schemas import ACCOUNT_BALANCE_F, FT_BALANCE_F
from ledgerline.sources.warehouse import TableExistsError, Warehouse, merge_rows

SCHEMA = "on_date date, account_rk bigint, balance_out double, balance_out_rub double"


def test_merge_updates_every_copy_inserts_new_and_deletes_nothing(spark):
    import datetime as dt
    d1, d2 = dt.date(2018, 1, 1), dt.date(2018, 1, 2)
    target = spark.createDataFrame([(d1, 1, 1.0, 1.0), (d1, 1, 2.0, 2.0), (d1, 2, 5.0, 5.0)], SCHEMA)
    source = spark.createDataFrame([(d1, 1, None, 9.0), (d2, 3, 7.0, 7.0)], SCHEMA)
    once = merge_rows(target, source, ["on_date", "account_rk"])
    got = sorted((r.on_date, r.account_rk, r.balance_out, r.balance_out_rub) for r in once.collect())
    assert got == [(d1, 1, None, 9.0), (d1, 1, None, 9.0), (d1, 2, 5.0, 5.0), (d2, 3, 7.0, 7.0)]
    twice = merge_rows(once, source, ["on_date", "account_rk"])
    assert sorted(map(tuple, twice.collect()), key=str) == sorted(map(tuple, once.collect()), key=str)


def test_create_table_as_fails_when_the_table_exists(spark):
    import datetime as dt
    wh = Warehouse(spark)
    df = spark.createDataFrame([(dt.date(2018, 1, 1), 1, 1.0, 1.0)], SCHEMA)
    wh.create_table_as(df, ACCOUNT_BALANCE_F)
    with pytest.raises(TableExistsError):
        wh.create_table_as(df, ACCOUNT_BALANCE_F)


def test_mart_upsert_rewrites_only_touched_days(spark):
    import datetime as dt
    d1, d2 = dt.date(2018, 1, 1), dt.date(2018, 1, 2)
    wh = Warehouse(spark)
    wh.upsert_mart(spark.createDataFrame([(d1, 1, 1.0, 1.0), (d2, 1, 2.0, 2.0)], SCHEMA), ACCOUNT_BALANCE_F,
                   ["on_date", "account_rk"])
    wh.upsert_mart(spark.createDataFrame([(d2, 1, 3.0, 3.0), (d2, 2, 4.0, 4.0)], SCHEMA), ACCOUNT_BALANCE_F,
                   ["on_date", "account_rk"])
    got = sorted((r.on_date, r.account_rk, r.balance_out) for r in wh.read(ACCOUNT_BALANCE_F).collect())
    assert got == [(d1, 1, 1.0), (d2, 1, 3.0), (d2, 2, 4.0)]


def test_an_upsert_of_a_keyed_table_keeps_the_files_of_other_months(spark):
    import datetime as dt
    november, january = dt.date(2017, 11, 30), dt.date(2018, 1, 9)
    wh, schema = Warehouse(spark), "on_date date, account_rk long, currency_rk int, balance_out double"

    def load(*rows):
        wh.publish({FT_BALANCE_F.name: wh.upsert_detail(spark.createDataFrame(rows, schema), FT_BALANCE_F, ["currency_rk", "balance_out"])})
        return wh.manifest()["tables"][FT_BALANCE_F.name]
    first = load((november, 1, 34, 1.0), (january, 1, 34, 2.0), (january, 2, 34, 3.0))
    second = load((january, 1, None, 5.0), (january, 3, 34, 6.0))
    assert len(first) == len(second) == 2 and len(set(first.values()) & set(second.values())) == 1
    assert sorted(map(tuple, wh.read(FT_BALANCE_F).collect())) == [
        (november, 1, 34, 1.0), (january, 1, None, 5.0), (january, 2, 34, 3.0), (january, 3, 34, 6.0)]
