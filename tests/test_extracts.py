"""Decoding and splitting of delivered files. The file contents below are made up for the tests."""

from ledgerline.sources.extracts import file_report, header_columns, staged_records


def lines(spark, rows):
    return spark.createDataFrame(rows, "file_path string, line_no bigint, raw binary")


def test_a_file_with_one_bad_byte_falls_back_whole_to_cp1252(spark):
    df = lines(spark, [
        ("20180110/0000/md_currency_d.csv", 1, b"CURRENCY_RK;DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_CODE;CODE_ISO_CHAR\r"),
        ("20180110/0000/md_currency_d.csv", 2, b"1;2000-01-01;;978;EUR \x80\r"),
        ("20180110/0000/md_currency_d.csv", 3, b"2;2000-01-01;;840;USD\r"),
        ("20180110/0001/md_currency_d.csv", 1, b"currency_rk;data_actual_date;data_actual_end_date;currency_code;code_iso_char"),
        ("20180110/0001/md_currency_d.csv", 2, "3;2000-01-01;;643;Р".encode("utf-8")),
    ])
    report = {r.file_path: r for r in file_report(df).collect()}
    assert report["20180110/0000/md_currency_d.csv"].encoding == "cp1252"
    assert report["20180110/0000/md_currency_d.csv"].bad_lines == 1
    assert report["20180110/0001/md_currency_d.csv"].encoding == "utf-8"
    recs = {(r.file_path, r.line_no): r.fields for r in staged_records(df).collect()}
    assert recs[("20180110/0000/md_currency_d.csv", 2)]["code_iso_char"] == "EUR €"
    assert recs[("20180110/0000/md_currency_d.csv", 3)]["code_iso_char"] == "USD"
    assert recs[("20180110/0000/md_currency_d.csv", 2)]["data_actual_end_date"] is None
    assert recs[("20180110/0001/md_currency_d.csv", 2)]["code_iso_char"] == "Р"


def test_quotes_tokens_trailing_fields_and_numeric_repeats(spark):
    path = "20180103/0001/ft_posting_f.csv"
    df = lines(spark, [
        (path, 1, b"OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT;SOURCE_SYSTEM"),
        (path, 2, b"2018-01-02;10;20;100.5;100.5;A"),
        (path, 3, b"2018-01-02;10;20;100.50;100.5;A"),
        (path, 4, b"2018-01-02;10;20;100.5;100.5;B"),
        (path, 5, b'2018-01-02;10;20;NA;"1;2";"say ""hi"""'),
        (path, 6, b"2018-01-03;10"),
    ])
    recs = {r.line_no: r for r in staged_records(df).collect()}
    assert sorted(recs) == [2, 4, 5, 6]
    assert recs[2].fields["credit_amount"] == "100.5"
    assert recs[2].table_name == "ft_posting_f" and str(recs[2].drop_date) == "2018-01-03"
    assert recs[5].fields["credit_amount"] is None
    assert recs[5].fields["debet_amount"] == "1;2"
    assert recs[5].fields["source_system"] == 'say "hi"'
    assert recs[6].fields["debet_account_rk"] is None


def test_header_report_marks_loaded_columns(spark):
    df = lines(spark, [
        ("20180103/0000/md_ledger_account_s.csv", 1, b"Chapter;CHAPTER_NAME;Ledger_Account;START_DATE"),
        ("20180103/0001/ft_posting_f.csv", 1, b"OPER_DATE;SOURCE_SYSTEM"),
    ])
    got = {(r.file_path.split("/")[-1], r.position): (r.column_name, r.loaded) for r in header_columns(df).collect()}
    assert got[("md_ledger_account_s.csv", 1)] == ("chapter", False)
    assert got[("md_ledger_account_s.csv", 2)] == ("chapter_name", True)
    assert got[("ft_posting_f.csv", 2)] == ("source_system", False)
