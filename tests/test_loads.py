"""Typed loads, validation and the all-or-nothing drop load. File contents are made up for the tests."""

from ledgerline.plans.loads import load_table, status_from_log, validate
from ledgerline.plans.pipeline import load_detail_layer
from ledgerline.schemas import FT_BALANCE_F, FT_POSTING_F, MD_ACCOUNT_D, MD_CURRENCY_D, MD_EXCHANGE_RATE_D, MD_LEDGER_ACCOUNT_S
from ledgerline.session import cut_lineage
from ledgerline.sources.extracts import staged_records
from ledgerline.sources.warehouse import Warehouse

BAL_HEADER = b"ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT"
CUR_HEADER = b"CURRENCY_RK;DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_CODE;CODE_ISO_CHAR"


def lines(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no bigint, raw binary")


def two_drops(spark, second_bad: bool):
    rows = [
        ("20180103/0001/ft_balance_f.csv", 1, BAL_HEADER),
        ("20180103/0001/ft_balance_f.csv", 2, b"2017-12-31;10;44.0;100"),
        ("20180103/0000/md_currency_d.csv", 1, CUR_HEADER),
        ("20180103/0000/md_currency_d.csv", 2, b"34;2000-01-01;2999-12-31;643;RUBLE"),
        ("20180110/0001/ft_balance_f.csv", 1, BAL_HEADER),
        ("20180110/0001/ft_balance_f.csv", 2, b"31.12.2017;10;44;NA"),
        ("20180110/0001/ft_balance_f.csv", 3, b"2018-01-09;11;34;5"),
    ]
    if second_bad:
        rows.append(("20180110/0001/ft_balance_f.csv", 4, b"2017-13-01;12;34;5"))
    return lines(spark, rows)


def test_upsert_takes_latest_drop_and_null_overwrites(spark):
    recs = staged_records(two_drops(spark, second_bad=False))
    faults = validate(recs)
    assert faults.count() == 0
    bal = {(str(r.on_date), r.account_rk): r for r in load_table(recs, faults, FT_BALANCE_F).collect()}
    assert bal[("2017-12-31", 10)].balance_out is None
    assert bal[("2017-12-31", 10)].currency_rk == 44
    assert ("2018-01-09", 11) in bal
    cur = load_table(recs, faults, MD_CURRENCY_D).first()
    assert cur.code_iso_char == "RUB" and cur.currency_code == "643"


def test_a_bad_drop_changes_nothing_and_logs_failure(spark):
    recs = staged_records(two_drops(spark, second_bad=True))
    faults = validate(recs).collect()
    assert [(f.line_no, f.column_name, f.rule) for f in faults] == [(4, "on_date", "bad_date")]
    bal = load_table(recs, validate(recs), FT_BALANCE_F).collect()
    assert [(str(r.on_date), r.account_rk, r.balance_out) for r in bal] == [("2017-12-31", 10, 100.0)]


def test_drop_by_drop_load_publishes_whole_drops(spark):
    wh = Warehouse(spark)
    load_detail_layer(wh, two_drops(spark, second_bad=True))
    status = {(str(r.drop_date), r.table_name): (r.status, r.source_rows) for r in status_from_log(wh.audit()).collect()}
    assert status[("2018-01-03", "ft_balance_f")] == ("SUCCES", 1)
    assert status[("2018-01-10", "ft_balance_f")] == ("FAILURE", 3)
    assert status[("2018-01-10", "md_currency_d")] == ("FAILURE", 0)
    assert len(status) == 12
    bal = wh.read(FT_BALANCE_F).collect()
    assert [(r.account_rk, r.balance_out) for r in bal] == [(10, 100.0)]
    load_detail_layer(wh, two_drops(spark, second_bad=True))
    assert status_from_log(wh.audit()).count() == 12


def test_ledger_load_writes_only_mapped_columns(spark):
    header = b"CHAPTER;CHAPTER_NAME;SECTION_NUMBER;LEDGER_ACCOUNT;LEDGER_ACCOUNT_NAME;IS_LOAN;START_DATE;END_DATE"
    df = lines(spark, [
        ("20180103/0000/md_ledger_account_s.csv", 1, header),
        ("20180103/0000/md_ledger_account_s.csv", 2, "А;Balance sheet;3;30102;Nostro;1;2000-01-01;".encode()),
        ("20180103/0000/md_ledger_account_s.csv", 3, ("А;Balance sheet;3;30110;" + "x" * 154 + ";1;2000-01-01;").encode()),
    ])
    recs = staged_records(df)
    faults = validate(recs).collect()
    assert [(f.line_no, f.rule) for f in faults] == [(3, "too_long")]
    ok = staged_records(lines(spark, [r for r in [
        ("20180103/0000/md_ledger_account_s.csv", 1, header),
        ("20180103/0000/md_ledger_account_s.csv", 2, "А;Balance sheet;3;30102;Nostro;1;2000-01-01;".encode())]]))
    row = load_table(ok, validate(ok), MD_LEDGER_ACCOUNT_S).first()
    assert row.chapter is None and row.is_loan is None and row.chapter_name == "Balance sheet" and row.end_date is None


def test_one_scan_finds_repeated_keys_and_faults_of_all_tables(spark):
    posting = b"OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT"
    found = validate(cut_lineage(staged_records(lines(spark, [
        ("20180103/0001/ft_balance_f.csv", 1, BAL_HEADER), ("20180103/0001/ft_balance_f.csv", 2, b"2018-01-01;7.0;34;1"),
        ("20180103/0002/ft_balance_f.csv", 1, BAL_HEADER), ("20180103/0002/ft_balance_f.csv", 2, b"01.01.2018;7;34;x"),
        ("20180103/0002/ft_balance_f.csv", 3, b"2018-01-01;;34;1"), ("20180103/0002/ft_balance_f.csv", 4, b"2018-01-01;;35;1"),
        ("20180110/0001/ft_balance_f.csv", 1, BAL_HEADER), ("20180110/0001/ft_balance_f.csv", 2, b"2018-01-01;7;34;1"),
        ("20180110/0001/ft_posting_f.csv", 1, posting), ("20180110/0001/ft_posting_f.csv", 2, b"2018-01-01;1;2;3;4;"),
        ("20180110/0001/ft_posting_f.csv", 3, b"2018-01-01;1;;3;4")]))))
    assert found._jdf.queryExecution().executedPlan().toString().count("FileScan parquet") == 1
    assert {(r.file_path[:13], r.line_no, r.column_name, r.rule) for r in found.collect()} == {
        ("20180103/0001", 2, None, "repeated_key"), ("20180103/0002", 2, None, "repeated_key"), ("20180103/0002", 2, "balance_out", "bad_number"),
        ("20180103/0002", 3, "account_rk", "not_null"), ("20180103/0002", 4, "account_rk", "not_null"),
        ("20180110/0001", 3, "debet_account_rk", "not_null")}


def test_postings_are_replaced_and_dimensions_upserted(spark):
    posting = b"OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT;SOURCE_SYSTEM"
    account = b"DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;ACCOUNT_RK;ACCOUNT_NUMBER;CHAR_TYPE;CURRENCY_RK;CURRENCY_CODE"
    rate = b"DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_RK;REDUCED_COURCE;CODE_ISO_NUM"
    recs = staged_records(lines(spark, [
        ("20180103/0001/ft_posting_f.csv", 1, posting), ("20180103/0001/ft_posting_f.csv", 2, b"2018-01-01;1;2;3;3;A"),
        ("20180110/0001/ft_posting_f.csv", 1, posting), ("20180110/0001/ft_posting_f.csv", 2, b"09-01-2018;1;2;3.50;;A"),
        ("20180110/0001/ft_posting_f.csv", 3, b"09-01-2018;1;2;3.5;;A"), ("20180110/0001/ft_posting_f.csv", 4, b"09-01-2018;1;2;3.5;;B"),
        ("20180103/0001/md_account_d.csv", 1, account), ("20180103/0001/md_account_d.csv", 2, b"2018-01-01;2999-12-31;7;30102810000000000007X;A;34.0;0643"),
        ("20180110/0001/md_account_d.csv", 1, account), ("20180110/0001/md_account_d.csv", 2, b"01.01.2018;2018-01-31;7;30102810000000000007;B;34;643"),
        ("20180103/0000/md_exchange_rate_d.csv", 1, rate), ("20180103/0000/md_exchange_rate_d.csv", 2, b"2018-01-01;2018-01-01;44;57.60;840"),
        ("20180103/0000/md_exchange_rate_d.csv", 3, b"2018-01-02;;44;58;840"),
        ("20180110/0000/md_exchange_rate_d.csv", 1, rate), ("20180110/0000/md_exchange_rate_d.csv", 2, b"2018-01-01;2018-01-01;44;NA;840")]))
    faults = validate(recs)

    def loaded(spec):
        return sorted((tuple(str(v) for v in row) for row in load_table(recs, faults, spec).collect()))
    assert loaded(FT_POSTING_F) == [("2018-01-09", "1", "2", "3.5", "None")] * 2
    assert loaded(MD_ACCOUNT_D) == [("2018-01-01", "2018-01-31", "7", "30102810000000000007", "B", "34", "643")]
    assert loaded(MD_EXCHANGE_RATE_D) == [("2018-01-01", "2018-01-01", "44", "None", "840"), ("2018-01-02", "None", "44", "58.0", "840")]
