"""Plan shape: no Python UDF or cartesian product; postings scanned once by the turnover backfill."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import functions as F

import golden as G
from ledgerline.plans import balances as B
from ledgerline.plans import turnover as T
from ledgerline.session import apply_recommended_conf


def plan_text(df) -> str:
    buf = io.StringIO()
    with redirect_stdout(buf):
        df.explain("formatted")
    return buf.getvalue()


def test_turnover_plan(spark, tmp_path):
    post, bal, acc, cur, rat = G.frames(spark)
    post.write.parquet(str(tmp_path / "p"))
    p = spark.read.parquet(str(tmp_path / "p"))
    text = plan_text(T.turnover_range(p, acc, cur, rat, G.START, G.END))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
    assert "CartesianProduct" not in text and "BroadcastNestedLoopJoin" not in text
    assert len(re.findall(r"^\(\d+\) Scan parquet", text, re.M)) == 1
    assert "PushedFilters: [IsNotNull(oper_date), GreaterThanOrEqual(oper_date,2018-01-01)" in text


def test_balance_plan_has_no_python_or_cartesian(spark):
    post, bal, acc, cur, rat = G.frames(spark)
    turn = T.turnover_range(post, acc, cur, rat, G.START, G.END)
    seed = B.opening_balances(bal, acc, cur, rat)
    text = plan_text(B.roll_forward(seed, turn, acc, cur, rat, G.START, G.END))
    assert "BatchEvalPython" not in text and "CartesianProduct" not in text
    assert "Window" in text


def test_a_task_gets_a_bounded_share_of_a_shuffle(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    spark.conf.set("spark.sql.shuffle.partitions", 64)
    try:
        apply_recommended_conf(spark)
        # 16 million random numbers of 8 bytes do not compress: 16 MB hold about 2 million of them.
        rows = spark.range(16_000_000).select(F.xxhash64("id").alias("n")).repartition("n")
        sizes = rows.groupBy(F.spark_partition_id()).count().collect()
        assert sum(r["count"] for r in sizes) == 16_000_000 and max(r["count"] for r in sizes) < 2_200_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)


def test_tasks_after_a_shuffle_stay_small_where_rows_compress_well(spark):
    before = spark.conf.get("spark.sql.shuffle.partitions")
    apply_recommended_conf(spark)
    spark.conf.set("spark.sql.shuffle.partitions", "64")
    try:
        rows = spark.range(12_000_000).repartition("id").groupBy(F.spark_partition_id()).count()
        assert rows.agg(F.max("count")).first()[0] < 1_500_000
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
