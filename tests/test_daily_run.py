"""Repeated, resumed and interrupted runs of one warehouse, and odd extract files. File contents are made up for the tests."""

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from ledgerline.operators.versions import latest_start_segments
from ledgerline.plans import pipeline
from ledgerline.plans.loads import status_from_log, validate
from ledgerline.plans.turnover import turnover
from ledgerline.schemas import ACCOUNT_BALANCE_F, ACCOUNT_TURNOVER_F
from ledgerline.session import cut_lineage
from ledgerline.sources.extracts import read_extract_files, staged_records
from ledgerline.sources.warehouse import Warehouse
from ledgerline.streaming.ingest import ExtractStream

START, END = dt.date(2018, 1, 1), dt.date(2018, 1, 4)
FILES = {
    "20180103/0001/ft_balance_f.csv": ["ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT", "2017-12-30;1;34;100", "2017-12-30;2;34;50"],
    "20180103/0001/ft_posting_f.csv": ["OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT",
                                       "2018-01-02;1;2;10;10", "2018-01-03;2;1;4;4"],
    "20180103/0000/md_currency_d.csv": ["CURRENCY_RK;DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;CURRENCY_CODE;CODE_ISO_CHAR",
                                        "34;2000-01-01;2999-12-31;643;RUB"],
    "20180103/0000/md_account_d.csv": [
        "DATA_ACTUAL_DATE;DATA_ACTUAL_END_DATE;ACCOUNT_RK;ACCOUNT_NUMBER;CHAR_TYPE;CURRENCY_RK;CURRENCY_CODE",
        "2017-01-01;2999-12-31;1;30102810000000000001;А;34;643", "2017-01-01;2999-12-31;2;40702810000000000002;П;34;643"],
}


def lines(spark, files):
    rows = [(path, n, text if isinstance(text, bytes) else text.encode())
            for path, texts in files.items() for n, text in enumerate(texts, 1)]
    return spark.createDataFrame(rows, "file_path string, line_no bigint, raw binary")


def marts(wh):
    return [sorted(map(tuple, wh.read(spec).collect())) for spec in (ACCOUNT_TURNOVER_F, ACCOUNT_BALANCE_F)]


def day_files(wh, day):
    folder = f"{wh.path(ACCOUNT_BALANCE_F)}/on_date={day}"
    return {name: os.stat(f"{folder}/{name}").st_mtime_ns for name in os.listdir(folder)}


def test_a_second_run_gives_the_same_marts_and_reset_empties_the_warehouse(spark):
    wh = Warehouse(spark)
    pipeline.run_pipeline(wh, lines(spark, FILES), START, END)
    first, seeded = marts(wh), day_files(wh, "2017-12-30")
    balances = {(str(day), account): own for day, account, own, _ in
                wh.read(ACCOUNT_BALANCE_F).select("on_date", "account_rk", "balance_out", "balance_out_rub").collect()}
    assert balances == {
        ("2017-12-30", 1): 100, ("2018-01-01", 1): 100, ("2018-01-02", 1): 90, ("2018-01-03", 1): 94, ("2018-01-04", 1): 94,
        ("2017-12-30", 2): 50, ("2018-01-01", 2): 50, ("2018-01-02", 2): 40, ("2018-01-03", 2): 44, ("2018-01-04", 2): 44}
    pipeline.run_pipeline(wh, lines(spark, FILES), START, END)
    assert marts(wh) == first
    assert day_files(wh, "2017-12-30") == seeded
    pipeline.run_pipeline(wh, lines(spark, FILES), START, END, reset=True)
    assert marts(wh) == first
    assert status_from_log(wh.audit()).count() == 6
    wh.reset()
    assert marts(Warehouse(spark, wh.root)) == [[], []]


def test_audit_rows_follow_the_publish(spark):
    wh = Warehouse(spark)

    def stop(point):
        def hook(drop, at):
            if at == point:
                raise pipeline.LoadInterrupted()
        return hook
    with pytest.raises(pipeline.LoadInterrupted):
        pipeline.load_detail_layer(wh, lines(spark, FILES), stop("written"))
    assert wh.audit().count() == 0
    with pytest.raises(pipeline.LoadInterrupted):
        pipeline.load_detail_layer(wh, lines(spark, FILES), stop("published"))
    pipeline.load_detail_layer(wh, lines(spark, FILES))
    assert {(r.status, r.source_rows) for r in status_from_log(wh.audit()).collect()} == {("SUCCES", n) for n in (0, 1, 2)}


def test_an_unexpected_error_is_logged_and_a_header_only_drop_is_loaded(spark, monkeypatch):
    wh, header_only = Warehouse(spark), {"20180105/0001/ft_balance_f.csv": ["ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT"]}

    def broken(*_):
        raise OSError("disk full")
    with monkeypatch.context() as patch:
        patch.setattr(Warehouse, "write_detail_version", broken)
        with pytest.raises(OSError):
            pipeline.load_detail_layer(wh, lines(spark, header_only))
    assert {(r.status, r.message) for r in wh.audit().collect()} == {("FAILURE", "2018-01-05 disk full")}
    pipeline.load_detail_layer(wh, lines(spark, header_only))
    assert [(r.status, r.source_rows) for r in status_from_log(wh.audit()).collect()] == [("SUCCES", 0)] * 6


def test_odd_fields_headers_and_numbers(spark):
    path = "20180103/0001/ft_balance_f.csv"
    records = staged_records(lines(spark, {
        path: ["On_Date;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT;;Note;note;", '2018-01-01;9007199254740992;34;1.5;x;5" pipe;"a;""b""";',
               '2018-01-01;9007199254740993;34;1.5;x;5" pipe;"a;""b""";', '2018-01-01;9007199254740993.0;34;1.50;x;5" pipe;"a;""b""";',
               "2018-01-02;3;34;Infinity", "2018-01-02;4;34;12d", "2018-01-02;5;34;-1.2e3"]}))
    rows = {r.line_no: r.fields for r in records.collect()}
    assert sorted(rows) == [2, 3, 5, 6, 7]
    assert rows[2] == {"on_date": "2018-01-01", "account_rk": "9007199254740992", "currency_rk": "34", "balance_out": "1.5",
                       "unnamed: 4": "x", "note": '5" pipe', "note.6": 'a;"b"', "unnamed: 7": None}
    assert sorted((r.line_no, r.rule) for r in validate(records).collect()) == [(5, "bad_number"), (6, "bad_number")]


def test_files_are_read_by_block_and_decoded_whole(spark, tmp_path):
    folder = tmp_path / "20180103" / "0001"
    folder.mkdir(parents=True)
    names = [f"Счёт {n}" for n in range(3000)]
    (folder / "notes.csv").write_bytes("\n".join(["Имя;id", *(f"{name};{n}" for n, name in enumerate(names))]).encode())
    (folder / "old.csv").write_bytes("Größe;id\r\nklein;1\r\n".encode("cp1252"))
    before = spark.conf.get("spark.sql.files.maxPartitionBytes")
    spark.conf.set("spark.sql.files.maxPartitionBytes", "9000")
    try:
        read = read_extract_files(spark, str(tmp_path))
    finally:
        spark.conf.set("spark.sql.files.maxPartitionBytes", before)
    got = {(r.file_path, r.line_no): r.fields for r in staged_records(read).collect()}
    assert got.pop(("20180103/0001/old.csv", 2)) == {"größe": "klein", "id": "1"}
    assert got == {("20180103/0001/notes.csv", n + 2): {"имя": name, "id": str(n)} for n, name in enumerate(names)}


def test_a_file_that_arrives_in_two_parts_ends_up_complete(spark, tmp_path):
    stream, whole = ExtractStream(spark, str(tmp_path)), lines(spark, FILES)
    stream.handle(whole.where("line_no < 3"), 0)
    stream.finalize()
    stream.handle(whole.where("line_no >= 3"), 1)
    got = sorted((r.file_path, r.line_no) for r in stream.finalize().collect())
    assert got == sorted((path, n) for path, texts in FILES.items() for n in range(2, len(texts) + 1))


def test_the_hot_account_is_split_over_tasks(spark):
    settings = {"spark.sql.shuffle.partitions": "8", "spark.sql.adaptive.coalescePartitions.enabled": "false",
                "spark.sql.autoBroadcastJoinThreshold": "-1", "spark.sql.adaptive.autoBroadcastJoinThreshold": "-1",
                "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "20k",
                "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.5", "spark.sql.adaptive.advisoryPartitionSizeInBytes": "20k"}
    day = F.lit("2018-01-02").cast("date").alias("oper_date")
    amount = (F.col("id") + 1).cast("double")
    postings = spark.range(0, 60000, 1, 8).select(day, F.lit(1).cast("long").alias("credit_account_rk"), (F.col("id") + 2).alias("debet_account_rk"),
                                                  amount.alias("credit_amount"), amount.alias("debet_amount"))
    since, until = F.lit("2000-01-01").cast("date").alias("data_actual_date"), F.lit("2999-12-31").cast("date").alias("data_actual_end_date")
    accounts = spark.range(1, 60002).select(F.col("id").alias("account_rk"), F.date_sub(since, (F.col("id") % 3).cast("int")).alias("data_actual_date"), until, F.lit(34).cast("long").alias("currency_rk"))
    currencies = spark.range(34, 35).select(F.col("id").alias("currency_rk"), since, until)
    rates = currencies.withColumn("reduced_cource", F.lit(1.0))
    before = {key: spark.conf.get(key, None) for key in settings}
    for key, value in settings.items():
        spark.conf.set(key, value)
    try:
        # Stored tables: the optimizer would fold the constants of generated ones into the joins.
        rows = turnover(*(cut_lineage(frame) for frame in (postings, accounts, currencies, rates)))
        result = {r.account_rk: (r.credit_amount, r.debet_amount) for r in rows.collect()}
        plan = rows._jdf.queryExecution().executedPlan().toString()
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    assert "skew=true" in plan
    assert len(result) == 60001 and result[1] == (1800030000, 0) and result[7] == (0, 6)


def test_segments_take_the_latest_started_version_of_each_day(spark):
    day = dt.date(2018, 1, 30)
    spans = [(0, None, 1.0), (0, 9, 2.0), (3, 4, 3.0), (40, 41, 4.0), (70, 2000, 5.0), (71, 90, 6.0), (5, 4, 7.0)]
    versions = [(1, day + dt.timedelta(a), None if b is None else day + dt.timedelta(b), v) for a, b, v in spans[1:]]
    frame = spark.createDataFrame(versions, "currency_rk long, data_actual_date date, data_actual_end_date date, rate double")
    segments = latest_start_segments(frame, "currency_rk", ["rate"]).collect()
    for n in range(2100):
        at = day + dt.timedelta(n)
        holding = [(s, v) for _, s, e, v in versions if s <= at <= e]
        found = [r.rate for r in segments if r.seg_from <= at and (r.seg_to is None or at <= r.seg_to)]
        assert found == ([max(holding)[1]] if holding else [])


LATER = {
    "20180105/0001/ft_balance_f.csv": ["ON_DATE;ACCOUNT_RK;CURRENCY_RK;BALANCE_OUT", "2017-12-30;1;34;900"],
    "20180105/0001/ft_posting_f.csv": ["OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT", "2018-01-02;1;2;10;10"],
    "20180106/0001/ft_posting_f.csv": ["OPER_DATE;CREDIT_ACCOUNT_RK;DEBET_ACCOUNT_RK;CREDIT_AMOUNT;DEBET_AMOUNT", "2018-02-30;1;2;1;1"],
}


def test_one_run_per_drop_equals_one_run_over_all(spark, tmp_path):
    for path, texts in (FILES | LATER).items():
        (tmp_path / path).parent.mkdir(parents=True, exist_ok=True)
        (tmp_path / path).write_text("\n".join(texts) + "\n")
    together = pipeline.run_pipeline(Warehouse(spark), lines(spark, FILES | LATER), START, END, all_postings=True)
    single = pipeline.run_delivered_drops(Warehouse(spark), str(tmp_path), START, END)
    assert marts(single) == marts(together)
    assert {(str(r.on_date), r.balance_out) for r in single.read(ACCOUNT_BALANCE_F).collect() if r.account_rk == 1} == {
        ("2017-12-30", 900), ("2018-01-01", 900), ("2018-01-02", 880), ("2018-01-03", 884), ("2018-01-04", 884)}
    # The stage of the rejected drop is kept, that of loaded ones is gone.
    stages = [name for load in os.listdir(f"{single.root}/stage/loads") for name in os.listdir(f"{single.root}/stage/loads/{load}")]
    assert [name for name in stages if name.startswith("drop_date=")] == ["drop_date=2018-01-06"]
    published = single.manifest()
    assert marts(pipeline.run_delivered_drops(single, str(tmp_path), START, END)) == marts(together)
    assert single.manifest() == published
