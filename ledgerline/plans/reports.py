"""Control, audit and analysis reports over the detail tables and the two marts.

Every report is a lazy DataFrame plan over whole tables. Conventions shared by many:
* "account version at a date": the version latest starting on or before the date, else
  the earliest (``version_at``); validity is not tested.
* period reports use the turnover and balance marts of the period as computed by
  ``plans.turnover`` and ``plans.balances``.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.functions.dates import as_date, date_spine
from ledgerline.functions.money import sign_of, to_money
from ledgerline.operators.legs import posting_legs
from ledgerline.operators.asof import latest_before
from ledgerline.operators.quality import duplicate_keys, null_counts, overlong_values
from ledgerline.operators.versions import latest_start_segments, lookup_segment, overlapping_pairs, valid_on, version_at
from ledgerline.plans.turnover import POSTING_COLS, counted_legs
from ledgerline.schemas import ACTIVE_CHAR_TYPE, DETAIL_TABLES, MD_ACCOUNT_D, MONEY

SUM38 = "decimal(38,8)"


def _spine_frame(spark, start, end) -> DataFrame:
    """One row per day of ``[start, end]``: the calendar a daily report is laid on."""
    return spark.range(1).select(F.explode(date_spine(start, end)).alias("on_date"))


def side_legs(postings: DataFrame) -> DataFrame:
    """Both legs of each posting, keeping the posting's own columns and the side."""
    legs = F.array(F.struct(F.lit("credit").alias("side"), F.col("credit_account_rk").alias("account_rk")),
                   F.struct(F.lit("debet").alias("side"), F.col("debet_account_rk").alias("account_rk")))
    return postings.select(*POSTING_COLS, F.inline(legs))


def with_version(rows: DataFrame, accounts: DataFrame, day: str, cols: list[str]) -> DataFrame:
    """Attach columns of the account version at ``day`` to rows keyed by ``account_rk``."""
    v = accounts.dropDuplicates().select("account_rk", "data_actual_date", *[c for c in cols])
    return version_at(rows, v, "account_rk", day, cols)


def ledger_of(account_number) -> F.Column:
    """The 5-digit ledger account that prefixes a (trimmed) account number."""
    return F.substring(F.trim(account_number), 1, 5).try_cast("int")


# ---- postings ----------------------------------------------------------------------------

def posting_daily_summary(postings: DataFrame) -> DataFrame:
    p = postings.select(*POSTING_COLS)
    all_rows = p.groupBy("oper_date").agg(F.count(F.lit(1)).alias("rows"))
    dist = p.dropDuplicates().groupBy("oper_date").agg(
        F.count(F.lit(1)).alias("distinct_rows"),
        F.count_if(F.col("credit_amount").isNull()).alias("null_credit"),
        F.count_if(F.col("debet_amount").isNull()).alias("null_debet"),
        F.coalesce(F.sum("credit_amount"), F.lit(0.0)).alias("credit_sum"),
        F.coalesce(F.sum("debet_amount"), F.lit(0.0)).alias("debet_sum"))
    return all_rows.join(dist, "oper_date").select(
        F.col("oper_date").alias("on_date"), "rows", "distinct_rows", F.col("null_credit").cast("bigint"),
        F.col("null_debet").cast("bigint"), "credit_sum", "debet_sum")


def largest_postings(postings: DataFrame, n: int = 100) -> DataFrame:
    """The ``n`` largest distinct postings by the greater of their two amounts (a top-k report)."""
    p = postings.select(*POSTING_COLS).dropDuplicates()
    p = p.withColumn("size", F.greatest("credit_amount", "debet_amount")).where(F.col("size").isNotNull())
    order = [F.col("size").desc(), *[F.col(c).asc_nulls_first() for c in POSTING_COLS]]
    top = p.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), *POSTING_COLS, "size")


def orphan_posting_accounts(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    legs = side_legs(postings.select(*POSTING_COLS).dropDuplicates())
    spans = legs.groupBy("account_rk").agg(
        F.count(F.lit(1)).alias("legs"), F.min("oper_date").alias("first_date"), F.max("oper_date").alias("last_date"))
    return spans.join(accounts.select("account_rk").distinct(), "account_rk", "left_anti")


def account_activity_span(postings: DataFrame) -> DataFrame:
    legs = side_legs(postings.select(*POSTING_COLS).dropDuplicates())
    g = legs.groupBy("account_rk").agg(
        F.min("oper_date").alias("first_date"), F.max("oper_date").alias("last_date"),
        F.count_if(F.col("side") == "credit").alias("credit_legs"),
        F.count_if(F.col("side") == "debet").alias("debet_legs"))
    return g.select("account_rk", "first_date", "last_date", F.col("credit_legs").cast("bigint"),
                    F.col("debet_legs").cast("bigint"), (F.col("credit_legs") + F.col("debet_legs")).cast("bigint").alias("legs"))


def dormant_accounts(postings: DataFrame, accounts: DataFrame, start, end) -> DataFrame:
    """Accounts in force on ``end`` with no posting leg in ``[start, end]``, and their last earlier posting date."""
    start, end = as_date(start), as_date(end)
    in_force = accounts.where(valid_on(F.lit(end), F.col("data_actual_date"), F.col("data_actual_end_date"))) \
        .select("account_rk").distinct()
    legs = side_legs(postings.select(*POSTING_COLS))
    active = legs.where(F.col("oper_date").between(F.lit(start), F.lit(end))).select("account_rk").distinct()
    before = legs.where(F.col("oper_date") < F.lit(start)).groupBy("account_rk") \
        .agg(F.max("oper_date").alias("last_oper_date"))
    return in_force.join(active, "account_rk", "left_anti").join(before, "account_rk", "left") \
        .select("account_rk", "last_oper_date")


def _side_currency(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    """Distinct postings with each side's account currency: the containing version with the latest start.

    Postings with a side lacking a containing version are left out. A posting stays one row, so no task has to
    gather its sides again.
    """
    versions = latest_start_segments(accounts.dropDuplicates(), "account_rk", ["currency_rk"])
    sides = postings.select(*POSTING_COLS).dropDuplicates()
    for side in ("credit", "debet"):
        sides = lookup_segment(sides, versions, f"{side}_account_rk", "account_rk", "oper_date", how="inner", prefix=f"{side}_")
    return sides


def cross_currency_postings(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    s = _side_currency(postings, accounts)
    return s.where(F.col("credit_currency_rk") != F.col("debet_currency_rk"))


def unbalanced_postings(postings: DataFrame, accounts: DataFrame) -> DataFrame:
    s = _side_currency(postings, accounts)
    c, d = F.col("credit_amount"), F.col("debet_amount")
    differ = (c.isNotNull() & d.isNotNull() & (c != d)) | (c.isNull() != d.isNull())
    return s.where((F.col("credit_currency_rk") == F.col("debet_currency_rk")) & differ) \
        .select(*POSTING_COLS, F.col("credit_currency_rk").alias("currency_rk"))


def approx_active_accounts(postings: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Per day, an HyperLogLog++ estimate of distinct accounts posting (relative s.d. ``rsd``)."""
    legs = side_legs(postings.select(*POSTING_COLS))
    return legs.groupBy(F.col("oper_date").alias("on_date")).agg(
        F.approx_count_distinct("account_rk", rsd).cast("bigint").alias("accounts_est"))


def approx_leg_amount_quantiles(postings: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Daily median and 99th percentile of leg amounts (Greenwald-Khanna, rank error 1/accuracy)."""
    p = postings.select(*POSTING_COLS).dropDuplicates()
    amounts = p.select("oper_date", F.explode(F.array("credit_amount", "debet_amount")).alias("amount")) \
        .where(F.col("amount").isNotNull())
    q = amounts.groupBy(F.col("oper_date").alias("on_date")).agg(
        F.percentile_approx("amount", [0.5, 0.99], accuracy).alias("_q"))
    return q.select("on_date", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p99"))


def heavy_accounts(postings: DataFrame, share: float = 0.01) -> DataFrame:
    """Accounts named in at least ``share`` of all legs, with their leg counts.

    Counts are exact: a partial/final aggregate per account costs one row per account
    per task, and the total is one scalar aggregate.
    """
    legs = side_legs(postings.select(*POSTING_COLS).dropDuplicates())
    counts = legs.groupBy("account_rk").agg(F.count(F.lit(1)).alias("legs_est"))
    total = legs.count()
    return counts.where(F.col("legs_est") >= F.lit(share * total))


def audit_sample(postings: DataFrame, fraction: float = 0.01, seed: int = 2018) -> DataFrame:
    """Each distinct posting kept independently with probability ``fraction``.

    The draw is a seeded hash of the row itself, so a seed repeats the sample whatever
    the partitioning or task retries.
    """
    p = postings.select(*POSTING_COLS).dropDuplicates()
    u = F.xxhash64(*POSTING_COLS, F.lit(seed)).bitwiseAND(F.lit((1 << 53) - 1)).cast("double") / F.lit(float(1 << 53))
    return p.where(u < F.lit(fraction))


# ---- dimensions ---------------------------------------------------------------------------

def accounts_in_force(accounts: DataFrame, start, end) -> DataFrame:
    start, end = as_date(start), as_date(end)
    v = accounts.dropDuplicates().where(
        (F.col("data_actual_date") <= F.lit(end)) & (F.col("data_actual_end_date") >= F.lit(start)))
    lo = F.greatest(F.col("data_actual_date"), F.lit(start))
    hi = F.least(F.col("data_actual_end_date"), F.lit(end))
    days = v.select("account_rk", "currency_rk", F.explode(F.sequence(lo, hi, F.expr("interval 1 day"))).alias("on_date"))
    return days.groupBy("on_date", "currency_rk").agg(F.countDistinct("account_rk").alias("accounts"))


def rate_calendar(currencies: DataFrame, rates: DataFrame, start, end) -> DataFrame:
    cur = currencies.dropDuplicates()
    rat = rates.dropDuplicates()
    cal = cur.select("currency_rk").distinct().select("currency_rk", F.explode(date_spine(start, end)).alias("on_date"))
    cv = cal.join(cur.select(F.col("currency_rk").alias("c_rk"), "data_actual_date", "data_actual_end_date"),
                  (cal["currency_rk"] == F.col("c_rk")) & valid_on(cal["on_date"], F.col("data_actual_date"), F.col("data_actual_end_date")),
                  "left").groupBy("currency_rk", "on_date").agg(F.count("c_rk").cast("int").alias("currency_versions"))
    rv = cal.join(rat.select(F.col("currency_rk").alias("r_rk"), F.col("data_actual_date").alias("r_from"),
                                               F.col("data_actual_end_date").alias("r_to"), "reduced_cource"),
                  (cal["currency_rk"] == F.col("r_rk")) & valid_on(cal["on_date"], F.col("r_from"), F.col("r_to")),
                  "left").groupBy("currency_rk", "on_date").agg(
        F.count("r_rk").cast("int").alias("rate_versions"), F.first("reduced_cource", ignorenulls=True).alias("_rate"))
    out = cv.join(rv, ["currency_rk", "on_date"])
    return out.select("currency_rk", "on_date", "currency_versions", "rate_versions",
                      F.when(F.col("rate_versions") == 1, F.col("_rate")).alias("reduced_cource"))


def rate_moves(rates: DataFrame, start, end) -> DataFrame:
    start, end = as_date(start), as_date(end)
    prev_start = start - dt.timedelta(days=1)
    rat = rates.select(F.col("currency_rk"), F.col("data_actual_date").alias("r_from"),
                       F.col("data_actual_end_date").alias("r_to"), "reduced_cource")
    cal = rat.select("currency_rk").distinct().select("currency_rk", F.explode(date_spine(prev_start, end)).alias("on_date"))
    r2 = rat.select(F.col("currency_rk").alias("r_rk"), "r_from", "r_to", "reduced_cource")
    j = cal.join(r2, (cal["currency_rk"] == F.col("r_rk")) & valid_on(cal["on_date"], F.col("r_from"), F.col("r_to")))
    per_day = j.groupBy("currency_rk", "on_date").agg(F.count(F.lit(1)).alias("n"), F.first("reduced_cource").alias("rate"))
    defined = per_day.where((F.col("n") == 1) & F.col("rate").isNotNull()).select("currency_rk", "on_date", "rate")
    prev = defined.select("currency_rk", F.date_add("on_date", 1).alias("on_date"), F.col("rate").alias("prev_rate"))
    out = defined.join(prev, ["currency_rk", "on_date"]).where(F.col("on_date") >= F.lit(start))
    return out.select("currency_rk", "on_date", F.col("rate").alias("reduced_cource"), "prev_rate",
                      (F.try_divide(F.col("rate"), F.col("prev_rate")) - 1).alias("change"))


def overlapping_versions(accounts, currencies, rates, ledger_accounts) -> DataFrame:
    """Pairs of versions of one key with different starts whose intervals (NULL end open) share a day."""
    specs = [("md_account_d", accounts, "account_rk", "data_actual_date", "data_actual_end_date"),
             ("md_currency_d", currencies, "currency_rk", "data_actual_date", "data_actual_end_date"),
             ("md_exchange_rate_d", rates, "currency_rk", "data_actual_date", "data_actual_end_date"),
             ("md_ledger_account_s", ledger_accounts, "ledger_account", "start_date", "end_date")]
    parts = []
    for name, df, key, s, e in specs:
        v = df.select(F.col(key).cast("bigint").alias("id"), F.col(s).alias("s"), F.col(e).alias("e"))
        p = overlapping_pairs(v, "id", "s", "e")
        parts.append(p.select(F.lit(name).alias("table_name"), "id", "start_a", "start_b",
                              F.col("start_b").alias("overlap_from"),
                              F.least("end_a", "end_b").alias("overlap_to")).distinct())
    return reduce(DataFrame.unionByName, parts)


# ---- checks on the typed extracts -----------------------------------------------------------

def check_not_null(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [null_counts(tables[spec.name], spec.name, spec.not_null) for spec in DETAIL_TABLES]
    return reduce(DataFrame.unionByName, parts)


def check_unique_keys(tables: dict[str, DataFrame]) -> DataFrame:
    parts = [duplicate_keys(tables[spec.name], spec.name, list(spec.key)) for spec in DETAIL_TABLES if spec.key]
    return reduce(DataFrame.unionByName, parts)


def check_string_lengths(tables: dict[str, DataFrame]) -> DataFrame:
    parts = []
    for spec in DETAIL_TABLES:
        widths = {c.name: c.width for c in spec.columns if c.width is not None}
        if widths:
            parts.append(overlong_values(tables[spec.name], spec.name, widths))
    return reduce(DataFrame.unionByName, parts)


# ---- turnover-based -------------------------------------------------------------------------

def _sum38(c: str) -> F.Column:
    return F.sum(F.col(c).cast(SUM38)).cast(SUM38).alias(c)


def account_month_turnover(turn: DataFrame) -> DataFrame:
    return turn.groupBy("account_rk").agg(
        F.count(F.lit(1)).alias("days"), *[_sum38(c) for c in
                                           ["credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"]])


def top_accounts_by_turnover(turn: DataFrame, n: int = 100) -> DataFrame:
    per = turn.groupBy("account_rk").agg(
        F.sum(F.coalesce(F.col("credit_amount_rub"), F.lit(0)) + F.coalesce(F.col("debet_amount_rub"), F.lit(0)))
        .cast(SUM38).alias("turnover_rub"))
    order = [F.col("turnover_rub").desc(), F.col("account_rk").asc()]
    top = per.orderBy(*order).limit(n)
    return top.select(F.row_number().over(Window.orderBy(*order)).cast("int").alias("rank"), "account_rk", "turnover_rub")


def signed_daily_movement(turn: DataFrame, accounts: DataFrame) -> DataFrame:
    t = with_version(turn, accounts, "on_date", ["char_type"])
    delta = F.coalesce(F.col("debet_amount"), F.lit(0)) - F.coalesce(F.col("credit_amount"), F.lit(0))
    return t.select("on_date", "account_rk", "char_type",
                    (sign_of("char_type") * delta).cast("decimal(24,8)").alias("movement"))


def branch_turnover(turn: DataFrame, accounts: DataFrame) -> DataFrame:
    t = with_version(turn, accounts, "on_date", ["account_number"])
    t = t.withColumn("branch", F.substring(F.trim(F.col("account_number")), 10, 4))
    return t.groupBy("on_date", "branch").agg(
        F.count(F.lit(1)).alias("accounts"), _sum38("credit_amount_rub"), _sum38("debet_amount_rub"))


def ledger_turnover(turn: DataFrame, accounts: DataFrame, ledger_accounts: DataFrame) -> DataFrame:
    t = with_version(turn, accounts, "on_date", ["account_number"]).withColumn("ledger_account", ledger_of(F.col("account_number")))
    g = t.groupBy("on_date", "ledger_account").agg(
        F.count(F.lit(1)).alias("accounts"),
        *[_sum38(c) for c in ["credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"]])
    la = ledger_accounts.select(F.col("ledger_account").alias("l_acc"), "start_date", "end_date", "ledger_account_name")
    cond = (g["ledger_account"] == la["l_acc"]) & valid_on(g["on_date"], la["start_date"], la["end_date"], open_ended=True)
    named = g.join(la, cond, "left").groupBy(*g.columns).agg(
        F.max_by("ledger_account_name", "start_date").alias("ledger_account_name"))
    return named.select("on_date", "ledger_account", "ledger_account_name", "accounts", "credit_amount",
                        "credit_amount_rub", "debet_amount", "debet_amount_rub")


def ledger_rollup_turnover(turn: DataFrame, accounts: DataFrame) -> DataFrame:
    t = with_version(turn, accounts, "on_date", ["account_number"])
    t = t.withColumn("ledger_account", ledger_of(F.col("account_number"))) \
        .withColumn("ledger1_account", F.substring(F.trim(F.col("account_number")), 1, 3).try_cast("int")) \
        .withColumn("section_number", F.substring(F.trim(F.col("account_number")), 1, 1).try_cast("int"))
    r = t.rollup("section_number", "ledger1_account", "ledger_account").agg(
        F.grouping_id().alias("_gid"), _sum38("credit_amount_rub"), _sum38("debet_amount_rub"))
    level = F.when(F.col("_gid") == 0, "ledger").when(F.col("_gid") == 1, "ledger1") \
        .when(F.col("_gid") == 3, "section").otherwise("total")
    return r.select(level.alias("level"), "section_number", "ledger1_account", "ledger_account",
                    "credit_amount_rub", "debet_amount_rub")


def accounts_without_snapshot(turn: DataFrame, balances: DataFrame, end) -> DataFrame:
    per = turn.groupBy("account_rk").agg(F.count(F.lit(1)).alias("turnover_days"))
    seeded = balances.where(F.col("on_date") <= F.lit(as_date(end))).select("account_rk").distinct()
    return per.join(seeded, "account_rk", "left_anti")


def turnover_reconciliation(spark, postings: DataFrame, turn: DataFrame, start, end) -> DataFrame:
    start, end = as_date(start), as_date(end)
    p = postings.select(*POSTING_COLS).where(F.col("oper_date").between(F.lit(start), F.lit(end))).dropDuplicates()
    posted = p.groupBy(F.col("oper_date").alias("on_date")).agg(
        F.sum("credit_amount").alias("posted_credit"), F.sum("debet_amount").alias("posted_debet"))
    mart = turn.groupBy("on_date").agg(F.sum(F.col("credit_amount").cast("double")).alias("turnover_credit"),
                                       F.sum(F.col("debet_amount").cast("double")).alias("turnover_debet"))
    days = _spine_frame(spark, start, end)
    out = days.join(posted, "on_date", "left").join(mart, "on_date", "left")
    return out.select("on_date", *[F.coalesce(F.col(c), F.lit(0.0)).alias(c)
                                   for c in ["posted_credit", "posted_debet", "turnover_credit", "turnover_debet"]])


def turnover_leg_coverage(postings: DataFrame, accounts: DataFrame, currencies: DataFrame, rates: DataFrame) -> DataFrame:
    """Per day, the legs that the turnover rule keeps, drops or multiplies.

    Versions depend on a leg's account and day only, so they are looked up once for all legs that share both.
    """
    legs = side_legs(postings.select(*POSTING_COLS).dropDuplicates()).groupBy("oper_date", "account_rk").agg(F.count("*").alias("legs"))
    acc = accounts.dropDuplicates().select(F.col("account_rk").alias("a_rk"), F.col("data_actual_date").alias("a_from"),
                                           F.col("data_actual_end_date").alias("a_to"), F.col("currency_rk").alias("a_cur"))
    d = F.col("oper_date")
    j = legs.join(acc, (legs["account_rk"] == acc["a_rk"]) & valid_on(d, acc["a_from"], acc["a_to"]), "left")
    cur = currencies.dropDuplicates().select(F.col("currency_rk").alias("c_rk"), F.col("data_actual_date").alias("c_from"),
                                                              F.col("data_actual_end_date").alias("c_to"))
    j = j.join(cur, (j["a_cur"] == cur["c_rk"]) & valid_on(d, cur["c_from"], cur["c_to"]), "left")
    rat = rates.dropDuplicates().select(F.col("currency_rk").alias("r_rk"), F.col("data_actual_date").alias("r_from"),
                                                         F.col("data_actual_end_date").alias("r_to"))
    j = j.join(rat, (j["c_rk"] == rat["r_rk"]) & valid_on(d, rat["r_from"], rat["r_to"]), "left")
    per_day = j.groupBy("oper_date", "account_rk", "legs").agg(F.count("a_rk").alias("acc_rows"), F.count("c_rk").alias("combos"))

    def legs_where(condition: F.Column) -> F.Column:
        return F.sum(F.when(condition, F.col("legs")).otherwise(0))
    acc_rows, combos = F.col("acc_rows"), F.col("combos")
    g = per_day.groupBy(F.col("oper_date").alias("on_date")).agg(
        F.sum("legs").alias("legs"), legs_where(acc_rows == 0).alias("no_account"),
        legs_where((acc_rows > 0) & (combos == 0)).alias("no_currency"),
        legs_where(combos > 0).alias("kept"), legs_where(combos > 1).alias("multiplied"))
    return g.select("on_date", *[F.col(c).cast("bigint") for c in ["legs", "no_account", "no_currency", "kept", "multiplied"]])


def currency_turnover_by_day(postings: DataFrame, accounts: DataFrame, currencies: DataFrame, rates: DataFrame) -> DataFrame:
    legs = posting_legs(postings.select(*POSTING_COLS).dropDuplicates())
    c = counted_legs(legs, accounts, currencies, rates)
    rate = F.col("rate")
    g = c.groupBy(F.col("oper_date").alias("on_date"), F.col("acc_currency_rk").alias("currency_rk")).agg(
        to_money(F.sum("credit_amount"), 38, 8).alias("credit_amount"),
        F.sum(to_money(F.col("credit_amount") * rate)).cast(SUM38).alias("credit_amount_rub"),
        to_money(F.sum("debet_amount"), 38, 8).alias("debet_amount"),
        F.sum(to_money(F.col("debet_amount") * rate)).cast(SUM38).alias("debet_amount_rub"))
    return g


# ---- balance-based --------------------------------------------------------------------------

def in_period(df: DataFrame, start, end, col: str = "on_date") -> DataFrame:
    return df.where(F.col(col).between(F.lit(as_date(start)), F.lit(as_date(end))))


def active_overdrafts(mart: DataFrame, accounts: DataFrame, start, end) -> DataFrame:
    b = with_version(in_period(mart, start, end), accounts, "on_date", ["char_type"])
    return b.where((F.col("char_type") == F.lit(ACTIVE_CHAR_TYPE)) & (F.col("balance_out") < 0)) \
        .select("on_date", "account_rk", "balance_out", "balance_out_rub")


def currency_exposure(mart: DataFrame, accounts: DataFrame, start, end) -> DataFrame:
    b = with_version(in_period(mart, start, end), accounts, "on_date", ["currency_rk"])
    return b.groupBy("on_date", "currency_rk").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("balance_out").alias("balance_out"),
        F.sum("balance_out_rub").alias("balance_out_rub"))


def ledger_balance_summary(mart: DataFrame, accounts: DataFrame, start, end) -> DataFrame:
    b = with_version(in_period(mart, start, end), accounts, "on_date", ["account_number"])
    b = b.withColumn("ledger_account", ledger_of(F.col("account_number")))
    return b.groupBy("on_date", "ledger_account").agg(
        F.count(F.lit(1)).alias("accounts"), F.sum("balance_out_rub").alias("balance_out_rub"))


def balance_chain_breaks(mart: DataFrame, accounts: DataFrame, start, end) -> DataFrame:
    last = in_period(mart, start, end).groupBy("account_rk").agg(F.max("on_date").alias("last_date"))
    last = last.where(F.col("last_date") < F.lit(as_date(end)))
    return with_version(last, accounts, "last_date", ["currency_rk"]).select("account_rk", "last_date", "currency_rk")


def balances_as_of(mart: DataFrame, day) -> DataFrame:
    r = latest_before(mart.select("account_rk", "on_date", "balance_out", "balance_out_rub"),
                      "account_rk", "on_date", as_date(day), inclusive=True)
    return r.select("account_rk", F.col("on_date").alias("as_of_date"), "balance_out", "balance_out_rub")


def snapshot_reconciliation(balances: DataFrame, mart: DataFrame, start, end) -> DataFrame:
    snap = in_period(balances.dropDuplicates(), start, end).select(
        "on_date", "account_rk", F.col("balance_out").alias("snapshot_balance"))
    m = mart.select("on_date", "account_rk", F.col("balance_out").alias("mart_balance"))
    j = snap.join(m, ["on_date", "account_rk"])
    return j.select("on_date", "account_rk", "snapshot_balance", "mart_balance",
                    (F.col("snapshot_balance") - F.col("mart_balance")).alias("difference"))


def account_statement(mart: DataFrame, turn: DataFrame, account_rk: int, start, end) -> DataFrame:
    m = mart.where(F.col("account_rk") == F.lit(account_rk)).select("on_date", "balance_out")
    w = Window.partitionBy(F.lit(account_rk)).orderBy("on_date")
    m = m.withColumn("balance_in", F.lag("balance_out").over(w))
    m = in_period(m, start, end)
    t = turn.where(F.col("account_rk") == F.lit(account_rk)).select(
        "on_date", F.col("debet_amount").alias("t_debet"), F.col("credit_amount").alias("t_credit"), F.lit(True).alias("_t"))
    j = m.join(t, "on_date", "left")
    zero = F.lit(0).cast(MONEY)
    return j.select("on_date", "balance_in",
                    F.when(F.col("_t").isNull(), zero).otherwise(F.col("t_debet")).cast(MONEY).alias("debet_amount"),
                    F.when(F.col("_t").isNull(), zero).otherwise(F.col("t_credit")).cast(MONEY).alias("credit_amount"),
                    "balance_out")


def turnover_mart_diff(fresh: DataFrame, stored: DataFrame) -> DataFrame:
    """Classify each key of the stored or the fresh turnover: new, stale, same or changed.

    'same' needs every stored copy to equal the fresh row in all four amounts (NULL equal
    to NULL; own-currency sums within one unit of their 15th significant digit).
    """
    amounts = ["credit_amount", "credit_amount_rub", "debet_amount", "debet_amount_rub"]
    f = fresh.select("on_date", "account_rk", *[F.col(c).alias("f_" + c) for c in amounts], F.lit(True).alias("_fresh"))
    s = stored.select("on_date", "account_rk", *[F.col(c).alias("s_" + c) for c in amounts], F.lit(1).alias("_stored"))
    j = s.join(f, ["on_date", "account_rk"], "full_outer")

    def equal(c: str) -> F.Column:
        a, b = F.col("s_" + c), F.col("f_" + c)
        if c in ("credit_amount", "debet_amount"):
            exponent = F.floor(F.log10(F.greatest(F.abs(a), F.abs(b)).cast("double")))
            unit = F.pow(F.lit(10.0), exponent - 14)
            # Half a unit of slack absorbs the rounding of the power itself.
            close = (a == b) | (F.abs(a - b).cast("double") < 1.5 * unit)
            return (a.isNull() & b.isNull()) | (a.isNotNull() & b.isNotNull() & close)
        return a.eqNullSafe(b)

    same_row = reduce(lambda x, y: x & y, [equal(c) for c in amounts])
    g = j.groupBy("on_date", "account_rk").agg(
        F.count("_stored").alias("n_stored"), F.max("_fresh").alias("_fresh"),
        F.bool_and(F.when(F.col("_stored").isNotNull(), same_row)).alias("_same"))
    status = (F.when(F.col("n_stored") == 0, "new").when(F.col("_fresh").isNull(), "stale")
              .when(F.col("_same"), "same").otherwise("changed"))
    return g.select("on_date", "account_rk", status.alias("status"), F.col("n_stored").cast("bigint"))


def form_101(mart: DataFrame, turn: DataFrame, accounts: DataFrame, ledger_accounts: DataFrame, start, end) -> DataFrame:
    """Trial balance per ledger account for ``[start, end]``, in the declared form-101 layout.

    Per account: opening balance = its latest mart row before ``start``, closing balance =
    its latest mart row on or before ``end`` (both in roubles), turnover = the period's
    rouble debit and credit totals. Accounts are grouped by the ledger account that
    prefixes their number (account version at ``end``). ``_rub`` columns hold rouble
    accounts (currency code 643), ``_val`` the rouble value of foreign-currency accounts,
    ``_total`` both; ``r_`` columns are the same amounts in thousands of roubles, rounded
    half up. The layout has no unrounded opening rouble column, as declared.
    """
    start, end = as_date(start), as_date(end)
    m = mart.select("account_rk", "on_date", "balance_out_rub")
    opening = latest_before(m, "account_rk", "on_date", start).select("account_rk", F.col("balance_out_rub").alias("bal_in"))
    closing = latest_before(m, "account_rk", "on_date", end, inclusive=True).select(
        "account_rk", F.col("balance_out_rub").alias("bal_out"))
    t = in_period(turn, start, end).groupBy("account_rk").agg(
        F.sum("debet_amount_rub").alias("deb"), F.sum("credit_amount_rub").alias("cre"))
    per = opening.join(closing, "account_rk", "full_outer").join(t, "account_rk", "full_outer")
    per = per.withColumn("_end", F.lit(end))
    per = with_version(per, accounts, "_end", ["account_number", "currency_code"])
    per = per.withColumn("ledger_account", F.substring(F.trim(F.col("account_number")), 1, 5)) \
        .withColumn("_rub", F.col("currency_code") == F.lit("643"))
    money = {"balance_in": "bal_in", "turn_deb": "deb", "turn_cre": "cre", "balance_out": "bal_out"}
    aggs = []
    for name, src in money.items():
        v = F.col(src).cast(SUM38)
        aggs += [F.sum(F.when(F.col("_rub"), v)).alias(f"{name}_rub"), F.sum(F.when(~F.col("_rub"), v)).alias(f"{name}_val"),
                 F.sum(v).alias(f"{name}_total")]
    g = per.groupBy("ledger_account").agg(*aggs)
    la = ledger_accounts.select(F.col("ledger_account").cast("string").alias("_la"), "start_date", "end_date",
                                "chapter", "characteristic")
    cond = (g["ledger_account"] == la["_la"]) & valid_on(F.lit(end), la["start_date"], la["end_date"], open_ended=True)
    g = g.join(la, cond, "left").groupBy(*g.columns).agg(
        F.max_by(F.struct("chapter", "characteristic"), "start_date").alias("_l"))
    cols = [F.lit(start).alias("from_date"), F.lit(end).alias("to_date"), F.col("_l.chapter").alias("chapter"),
            "ledger_account", F.col("_l.characteristic").alias("charasteristic")]
    from ledgerline.schemas import DM_F101_ROUND_F
    out = []
    for c in DM_F101_ROUND_F.names[5:]:
        base = c[2:] if c.startswith("r_") else c
        val = F.col(base)
        if c.startswith("r_"):
            val = F.round(val / F.lit(1000), 0)
        out.append(val.cast(MONEY).alias(c))
    return g.select(*cols, *out)


# ---- reference SQL (DuckDB) of some reports, over the tables registered under their names ----

# Distinct posting rows occurring more than once, with their copy counts.
REPEATED_POSTINGS_SQL = """
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, count(*) AS copies
FROM ft_posting_f GROUP BY ALL HAVING count(*) > 1"""

# Daily control totals of the posting extract.
POSTING_DAILY_SUMMARY_SQL = """
WITH d AS (SELECT DISTINCT * FROM ft_posting_f)
SELECT a.oper_date AS on_date, a.rows, b.distinct_rows, b.null_credit, b.null_debet, b.credit_sum, b.debet_sum
FROM (SELECT oper_date, count(*) AS rows FROM ft_posting_f GROUP BY 1) a
JOIN (SELECT oper_date, count(*) AS distinct_rows, count(*) FILTER (WHERE credit_amount IS NULL) AS null_credit,
             count(*) FILTER (WHERE debet_amount IS NULL) AS null_debet,
             coalesce(sum(credit_amount), 0.0) AS credit_sum, coalesce(sum(debet_amount), 0.0) AS debet_sum
      FROM d GROUP BY 1) b USING (oper_date)"""

# Accounts named by postings but absent from the account dimension.
ORPHAN_POSTING_ACCOUNTS_SQL = """
WITH p AS (SELECT DISTINCT * FROM ft_posting_f),
legs AS (SELECT oper_date, credit_account_rk AS account_rk FROM p UNION ALL SELECT oper_date, debet_account_rk FROM p)
SELECT account_rk, count(*) AS legs, min(oper_date) AS first_date, max(oper_date) AS last_date
FROM legs WHERE account_rk NOT IN (SELECT account_rk FROM md_account_d) GROUP BY 1"""

# First and last posting date and legs by side of every account named by a posting.
ACCOUNT_ACTIVITY_SPAN_SQL = """
WITH p AS (SELECT DISTINCT * FROM ft_posting_f),
legs AS (SELECT oper_date, credit_account_rk AS account_rk, 1 AS c, 0 AS d FROM p
         UNION ALL SELECT oper_date, debet_account_rk, 0, 1 FROM p)
SELECT account_rk, min(oper_date) AS first_date, max(oper_date) AS last_date,
       sum(c)::BIGINT AS credit_legs, sum(d)::BIGINT AS debet_legs, count(*) AS legs
FROM legs GROUP BY 1"""

# Accounts in force at 2018-01-31 without a January posting leg, with their last earlier posting date.
DORMANT_ACCOUNTS_SQL = """
WITH legs AS (SELECT oper_date, credit_account_rk AS account_rk FROM ft_posting_f
              UNION ALL SELECT oper_date, debet_account_rk FROM ft_posting_f),
inforce AS (SELECT DISTINCT account_rk FROM md_account_d
            WHERE DATE '2018-01-31' BETWEEN data_actual_date AND data_actual_end_date)
SELECT i.account_rk, (SELECT max(oper_date) FROM legs l WHERE l.account_rk = i.account_rk
                      AND l.oper_date < DATE '2018-01-01') AS last_oper_date
FROM inforce i
WHERE NOT EXISTS (SELECT 1 FROM legs l WHERE l.account_rk = i.account_rk
                  AND l.oper_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31')"""

# Distinct accounts in force per January day and currency.
ACCOUNTS_IN_FORCE_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2018-01-01', DATE '2018-01-31', INTERVAL 1 DAY)) AS DATE) AS on_date)
SELECT d.on_date, a.currency_rk, count(DISTINCT a.account_rk) AS accounts
FROM days d JOIN md_account_d a ON d.on_date BETWEEN a.data_actual_date AND a.data_actual_end_date
GROUP BY 1, 2"""

# The last snapshot of each account strictly before 2018-01-16.
LATEST_BALANCE_BEFORE_SQL = """
WITH s AS (SELECT DISTINCT * FROM ft_balance_f WHERE on_date < DATE '2018-01-16')
SELECT account_rk, on_date, currency_rk, balance_out FROM s
WHERE (account_rk, on_date) IN (SELECT account_rk, max(on_date) FROM s GROUP BY 1)"""

# NULL counts of every NOT NULL column of the six typed extracts.
CHECK_NOT_NULL_SQL = " UNION ALL ".join(
    f"SELECT '{spec.name}' AS table_name, '{c}' AS column_name, count(*) FILTER (WHERE {c} IS NULL) AS null_rows "
    f"FROM {spec.name}" for spec in DETAIL_TABLES for c in spec.not_null)

# Legs per day kept, dropped for a missing account or currency version, or multiplied by overlaps.
TURNOVER_LEG_COVERAGE_SQL = """
WITH p AS (SELECT DISTINCT * FROM ft_posting_f),
legs AS (SELECT p.*, 'c' AS side, credit_account_rk AS account_rk FROM p UNION ALL
         SELECT p.*, 'd', debet_account_rk FROM p),
acc AS (SELECT DISTINCT * FROM md_account_d), cur AS (SELECT DISTINCT * FROM md_currency_d),
rat AS (SELECT DISTINCT * FROM md_exchange_rate_d),
per_leg AS (
  SELECT l.oper_date, l.credit_account_rk, l.debet_account_rk, l.credit_amount, l.debet_amount, l.side,
         count(a.account_rk) AS acc_rows, count(c.currency_rk) AS combos
  FROM legs l
  LEFT JOIN acc a ON a.account_rk = l.account_rk AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
  LEFT JOIN cur c ON c.currency_rk = a.currency_rk AND l.oper_date BETWEEN c.data_actual_date AND c.data_actual_end_date
  LEFT JOIN rat r ON r.currency_rk = c.currency_rk AND l.oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date
  GROUP BY ALL)
SELECT oper_date AS on_date, count(*) AS legs, count(*) FILTER (WHERE acc_rows = 0) AS no_account,
       count(*) FILTER (WHERE acc_rows > 0 AND combos = 0) AS no_currency,
       count(*) FILTER (WHERE combos > 0) AS kept, count(*) FILTER (WHERE combos > 1) AS multiplied
FROM per_leg GROUP BY 1"""


# ---- interest basis and revaluation ---------------------------------------------------------

def average_daily_balance(mart: DataFrame, accounts: DataFrame, start, end) -> DataFrame:
    """Per account, its closing balances over the period's mart days: the basis of interest and fees.

    ``days`` counts the account's mart rows in ``[start, end]``; averages, minimum and
    maximum skip NULL balances. The currency is that of the account version at ``end``.
    One partial/final aggregate by account, so a busy account adds no skew.
    """
    b = in_period(mart, start, end)
    g = b.groupBy("account_rk").agg(
        F.count(F.lit(1)).alias("days"),
        F.avg("balance_out").alias("avg_balance_out"), F.avg("balance_out_rub").alias("avg_balance_out_rub"),
        F.min("balance_out").alias("min_balance_out"), F.max("balance_out").alias("max_balance_out"))
    g = g.withColumn("_end", F.lit(as_date(end)))
    g = with_version(g, accounts, "_end", ["currency_rk"])
    return g.select("account_rk", F.col("currency_rk").cast("bigint"), F.col("days").cast("bigint"),
                    "avg_balance_out", "avg_balance_out_rub", "min_balance_out", "max_balance_out")


def fx_revaluation(mart: DataFrame, accounts: DataFrame, rates: DataFrame, start, end) -> DataFrame:
    """Rouble revaluation of foreign-currency balances from one mart day to the next.

    For each mart row on day D in ``[start, end]`` whose account has an earlier mart row
    (on P, its latest date before D, possibly before the period): the balance carried
    from P, revalued from the rate of P to the rate of D, gives
    ``revaluation_rub = balance_out(P) * (rate(D) - rate(P))``. Rates are those of the
    account version's currency at D, the latest-starting rate version containing the day,
    else 1. Only accounts whose currency has a rate on D or on P are reported (rouble
    accounts never revalue). The lag runs over one account's rows of the period plus its
    latest row before it, so every window group stays a few dozen rows long.
    """
    from ledgerline.plans.balances import rate_segments

    m = mart.select("account_rk", "on_date", "balance_out")
    before = latest_before(m, "account_rk", "on_date", as_date(start)).select("account_rk", "on_date", "balance_out")
    rows = in_period(m, start, end).unionByName(before)
    w = Window.partitionBy("account_rk").orderBy("on_date")
    rows = rows.withColumn("prev_date", F.lag("on_date").over(w)).withColumn("balance_prev", F.lag("balance_out").over(w))
    rows = in_period(rows, start, end).where(F.col("prev_date").isNotNull())
    rows = with_version(rows, accounts, "on_date", ["currency_rk"])
    segs = rate_segments(rates)
    rows = lookup_segment(rows, segs, "currency_rk", "currency_rk", "on_date", how="left", prefix="d_")
    rows = lookup_segment(rows, segs, "currency_rk", "currency_rk", "prev_date", how="left", prefix="p_")
    rows = rows.where(F.col("d_reduced_cource").isNotNull() | F.col("p_reduced_cource").isNotNull())
    rate_d = F.coalesce(F.col("d_reduced_cource"), F.lit(1.0))
    rate_p = F.coalesce(F.col("p_reduced_cource"), F.lit(1.0))
    return rows.select("on_date", "account_rk", F.col("currency_rk").cast("bigint"), "prev_date", "balance_prev",
                       rate_p.alias("rate_prev"), rate_d.alias("rate_on_date"),
                       (F.col("balance_prev") * (rate_d - rate_p)).alias("revaluation_rub"))


# ---- more reference SQL (DuckDB) ------------------------------------------------------------

_POSTING_SIDES_SQL = """
p AS (SELECT DISTINCT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM ft_posting_f),
acc AS (SELECT DISTINCT * FROM md_account_d),
sides AS (
  SELECT p.*,
         (SELECT a.currency_rk FROM acc a WHERE a.account_rk = p.credit_account_rk
            AND p.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
          ORDER BY a.data_actual_date DESC LIMIT 1) AS credit_currency_rk,
         (SELECT a.currency_rk FROM acc a WHERE a.account_rk = p.debet_account_rk
            AND p.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
          ORDER BY a.data_actual_date DESC LIMIT 1) AS debet_currency_rk
  FROM p)"""

# The 100 largest distinct postings by the greater of their two amounts.
LARGEST_POSTINGS_SQL = """
WITH p AS (SELECT DISTINCT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM ft_posting_f),
s AS (SELECT *, CASE WHEN credit_amount IS NULL THEN debet_amount WHEN debet_amount IS NULL THEN credit_amount
                     ELSE greatest(credit_amount, debet_amount) END AS size FROM p),
r AS (SELECT CAST(row_number() OVER (ORDER BY size DESC, oper_date ASC NULLS FIRST, credit_account_rk ASC NULLS FIRST,
                                     debet_account_rk ASC NULLS FIRST, credit_amount ASC NULLS FIRST,
                                     debet_amount ASC NULLS FIRST) AS INTEGER) AS rank, *
      FROM s WHERE size IS NOT NULL)
SELECT * FROM r WHERE rank <= 100"""

# Distinct postings whose two sides' account versions are in different currencies.
CROSS_CURRENCY_POSTINGS_SQL = f"""
WITH {_POSTING_SIDES_SQL}
SELECT * FROM sides
WHERE credit_currency_rk IS NOT NULL AND debet_currency_rk IS NOT NULL AND credit_currency_rk <> debet_currency_rk"""

# Distinct same-currency postings whose credit and debit amounts differ.
UNBALANCED_POSTINGS_SQL = f"""
WITH {_POSTING_SIDES_SQL}
SELECT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount, credit_currency_rk AS currency_rk
FROM sides
WHERE credit_currency_rk = debet_currency_rk
  AND ((credit_amount IS NOT NULL AND debet_amount IS NOT NULL AND credit_amount <> debet_amount)
       OR ((credit_amount IS NULL) <> (debet_amount IS NULL)))"""


def _january_turnover_subquery() -> str:
    from ledgerline.plans.turnover import JANUARY_TURNOVER_SQL
    return f"({JANUARY_TURNOVER_SQL})"


# January turnover per account: days with a row and exact decimal sums of the four amounts.
ACCOUNT_MONTH_TURNOVER_SQL = f"""
SELECT account_rk, count(*) AS days,
       CAST(sum(credit_amount) AS DECIMAL(38,8)) AS credit_amount,
       CAST(sum(credit_amount_rub) AS DECIMAL(38,8)) AS credit_amount_rub,
       CAST(sum(debet_amount) AS DECIMAL(38,8)) AS debet_amount,
       CAST(sum(debet_amount_rub) AS DECIMAL(38,8)) AS debet_amount_rub
FROM {_january_turnover_subquery()} t GROUP BY account_rk"""

# The 100 accounts with the largest January rouble turnover, ties to the smaller account key.
TOP_ACCOUNTS_BY_TURNOVER_SQL = f"""
WITH per AS (SELECT account_rk,
                    CAST(sum(coalesce(credit_amount_rub, 0) + coalesce(debet_amount_rub, 0)) AS DECIMAL(38,8)) AS turnover_rub
             FROM {_january_turnover_subquery()} t GROUP BY account_rk),
r AS (SELECT CAST(row_number() OVER (ORDER BY turnover_rub DESC, account_rk ASC) AS INTEGER) AS rank, * FROM per)
SELECT rank, account_rk, turnover_rub FROM r WHERE rank <= 100"""

# Primary keys of the keyed extract tables, in key order.
PRIMARY_KEYS = {
    "ft_balance_f": ["on_date", "account_rk"],
    "md_account_d": ["data_actual_date", "account_rk"],
    "md_currency_d": ["currency_rk", "data_actual_date"],
    "md_exchange_rate_d": ["data_actual_date", "currency_rk"],
    "md_ledger_account_s": ["ledger_account", "start_date"],
}


def _unique_keys_sql(table: str, keys: list[str]) -> str:
    k = ", ".join(keys)
    text = ", ".join(f"CAST({c} AS VARCHAR)" for c in keys)
    return f"""
SELECT '{table}' AS table_name, concat_ws('|', {text}) AS key_text, n.n_rows, d.n_distinct
FROM (SELECT {k}, count(*) AS n_rows FROM {table} GROUP BY ALL HAVING count(*) > 1) n
JOIN (SELECT {k}, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM {table}) GROUP BY ALL) d USING ({k})"""


# Key values held by more than one row, with row and distinct-row counts.
CHECK_UNIQUE_KEYS_SQL = " UNION ALL ".join(_unique_keys_sql(t, k) for t, k in PRIMARY_KEYS.items())

# Declared widths (characters) of the string columns of the typed extract tables.
STRING_WIDTHS = {
    "md_account_d": {"account_number": 20, "char_type": 1, "currency_code": 3},
    "md_currency_d": {"currency_code": 3, "code_iso_char": 3},
    "md_exchange_rate_d": {"code_iso_num": 3},
    "md_ledger_account_s": {
        "chapter": 1, "chapter_name": 16, "section_name": 22, "subsection_name": 21, "ledger1_account_name": 47,
        "ledger_account_name": 153, "characteristic": 1, "pair_account": 5, "mit_term": 1, "min_term_measure": 1,
        "max_term": 1, "max_term_measure": 1, "ledger_acc_ful_name_tarnsit": 1, "is_revaluation": 1, "is_correct": 1,
    },
}

# Distinct string values longer than their declared width, with their row counts.
CHECK_STRING_LENGTHS_SQL = " UNION ALL ".join(
    f"SELECT '{t}' AS table_name, '{c}' AS column_name, {c} AS value, CAST(length({c}) AS INTEGER) AS length, "
    f"count(*) AS n_rows FROM {t} WHERE length({c}) > {n} GROUP BY {c}"
    for t, widths in STRING_WIDTHS.items() for c, n in widths.items())

# Day-over-day January rate changes where exactly one non-NULL rate row holds on both days.
RATE_MOVES_SQL = """
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2017-12-31', DATE '2018-01-31', INTERVAL 1 DAY)) AS DATE) AS d),
per AS (SELECT r.currency_rk, d.d, count(*) AS n, max(r.reduced_cource) AS rate
        FROM days d JOIN md_exchange_rate_d r ON d.d BETWEEN r.data_actual_date AND r.data_actual_end_date
        GROUP BY 1, 2),
def AS (SELECT currency_rk, d, rate FROM per WHERE n = 1 AND rate IS NOT NULL)
SELECT a.currency_rk, a.d AS on_date, a.rate AS reduced_cource, b.rate AS prev_rate,
       CASE WHEN b.rate = 0 THEN NULL ELSE a.rate / b.rate - 1 END AS change
FROM def a JOIN def b ON a.currency_rk = b.currency_rk AND b.d = a.d - 1
WHERE a.d >= DATE '2018-01-01'"""


def _versioned_sql(rows: str, day: str, cols: list[str]) -> str:
    """``rows`` (keyed by account and ``day``) with columns of the account version at ``day``:
    the latest starting on or before it, else the earliest."""
    picked = ", ".join(f"a.{c}" for c in cols)
    return f"""(
  SELECT * EXCLUDE (_rn) FROM (
    SELECT r.*, {picked},
           row_number() OVER (PARTITION BY r.account_rk, r.{day}
                              ORDER BY (a.data_actual_date <= r.{day}) DESC,
                                       CASE WHEN a.data_actual_date <= r.{day} THEN a.data_actual_date END DESC,
                                       a.data_actual_date ASC) AS _rn
    FROM {rows} r JOIN (SELECT DISTINCT * FROM md_account_d) a ON a.account_rk = r.account_rk)
  WHERE _rn = 1)"""


def _january_mart_subquery(in_period_only: bool = True) -> str:
    from ledgerline.plans.balances import JANUARY_BALANCES_SQL
    where = " WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'" if in_period_only else ""
    return f"(SELECT * FROM ({JANUARY_BALANCES_SQL}){where})"


# January mart rows of active accounts (Cyrillic А) with a negative balance.
ACTIVE_OVERDRAFTS_SQL = f"""
SELECT on_date, account_rk, balance_out, balance_out_rub
FROM {_versioned_sql(_january_mart_subquery(), "on_date", ["char_type"])} v
WHERE char_type = 'А' AND balance_out < 0"""

# January mart totals per day and account currency.
CURRENCY_EXPOSURE_SQL = f"""
SELECT on_date, CAST(currency_rk AS BIGINT) AS currency_rk, count(*) AS accounts,
       sum(balance_out) AS balance_out, sum(balance_out_rub) AS balance_out_rub
FROM {_versioned_sql(_january_mart_subquery(), "on_date", ["currency_rk"])} v GROUP BY 1, 2"""

# Each account's latest mart row on or before 2018-01-20, seed rows included.
BALANCES_AS_OF_SQL = f"""
SELECT account_rk, on_date AS as_of_date, balance_out, balance_out_rub
FROM {_january_mart_subquery(in_period_only=False)} m WHERE on_date <= DATE '2018-01-20'
QUALIFY row_number() OVER (PARTITION BY account_rk ORDER BY on_date DESC) = 1"""

# Accounts whose January mart rows stop before month end, with the currency at their last day.
BALANCE_CHAIN_BREAKS_SQL = f"""
SELECT account_rk, last_date, CAST(currency_rk AS BIGINT) AS currency_rk
FROM {_versioned_sql(f"(SELECT account_rk, max(on_date) AS last_date FROM {_january_mart_subquery()} GROUP BY 1 "
                     f"HAVING max(on_date) < DATE '2018-01-31')", "last_date", ["currency_rk"])} v"""

# January snapshots against the mart row of the same day and account.
SNAPSHOT_RECONCILIATION_SQL = f"""
SELECT s.on_date, s.account_rk, s.balance_out AS snapshot_balance, m.balance_out AS mart_balance,
       s.balance_out - m.balance_out AS difference
FROM (SELECT DISTINCT * FROM ft_balance_f WHERE on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31') s
JOIN {_january_mart_subquery(in_period_only=False)} m ON m.on_date = s.on_date AND m.account_rk = s.account_rk"""

# January rouble balances per day and ledger account (the first five digits of the account number).
LEDGER_BALANCE_SUMMARY_SQL = f"""
SELECT on_date, TRY_CAST(substr(trim(account_number), 1, 5) AS INTEGER) AS ledger_account, count(*) AS accounts,
       sum(balance_out_rub) AS balance_out_rub
FROM {_versioned_sql(_january_mart_subquery(), "on_date", ["account_number"])} v GROUP BY 1, 2"""

# Each January turnover row as a signed own-currency movement by account type.
SIGNED_DAILY_MOVEMENT_SQL = f"""
SELECT on_date, account_rk, char_type,
       CAST((CASE WHEN char_type = 'А' THEN 1 ELSE -1 END)
            * (coalesce(debet_amount, 0) - coalesce(credit_amount, 0)) AS DECIMAL(24,8)) AS movement
FROM {_versioned_sql(_january_turnover_subquery(), "on_date", ["char_type"])} v"""

# January rouble turnover per day and branch (characters 10-13 of the account number).
BRANCH_TURNOVER_SQL = f"""
SELECT on_date, substr(trim(account_number), 10, 4) AS branch, count(*) AS accounts,
       CAST(sum(credit_amount_rub) AS DECIMAL(38,8)) AS credit_amount_rub,
       CAST(sum(debet_amount_rub) AS DECIMAL(38,8)) AS debet_amount_rub
FROM {_versioned_sql(_january_turnover_subquery(), "on_date", ["account_number"])} v GROUP BY 1, 2"""

# Accounts with January turnover but no snapshot on or before month end.
ACCOUNTS_WITHOUT_SNAPSHOT_SQL = f"""
SELECT account_rk, count(*) AS turnover_days FROM {_january_turnover_subquery()} t
WHERE account_rk NOT IN (SELECT account_rk FROM ft_balance_f WHERE on_date <= DATE '2018-01-31')
GROUP BY 1"""

# January turnover per day and ledger account, with the name of the ledger version in force.
LEDGER_TURNOVER_SQL = f"""
WITH t AS (SELECT *, TRY_CAST(substr(trim(account_number), 1, 5) AS INTEGER) AS ledger_account
           FROM {_versioned_sql(_january_turnover_subquery(), "on_date", ["account_number"])} v),
g AS (SELECT on_date, ledger_account, count(*) AS accounts,
             CAST(sum(credit_amount) AS DECIMAL(38,8)) AS credit_amount,
             CAST(sum(credit_amount_rub) AS DECIMAL(38,8)) AS credit_amount_rub,
             CAST(sum(debet_amount) AS DECIMAL(38,8)) AS debet_amount,
             CAST(sum(debet_amount_rub) AS DECIMAL(38,8)) AS debet_amount_rub
      FROM t GROUP BY 1, 2),
names AS (SELECT DISTINCT ledger_account, start_date, end_date, ledger_account_name FROM md_ledger_account_s)
SELECT g.on_date, g.ledger_account,
       (SELECT n.ledger_account_name FROM names n
        WHERE n.ledger_account = g.ledger_account AND n.start_date <= g.on_date
          AND (n.end_date IS NULL OR n.end_date >= g.on_date)
        ORDER BY n.start_date DESC LIMIT 1) AS ledger_account_name,
       g.accounts, g.credit_amount, g.credit_amount_rub, g.debet_amount, g.debet_amount_rub
FROM g"""

# January rouble turnover rolled up: ledger account, first-order account, section, total.
LEDGER_ROLLUP_TURNOVER_SQL = f"""
WITH x AS (SELECT TRY_CAST(substr(trim(account_number), 1, 1) AS INTEGER) AS section_number,
                  TRY_CAST(substr(trim(account_number), 1, 3) AS INTEGER) AS ledger1_account,
                  TRY_CAST(substr(trim(account_number), 1, 5) AS INTEGER) AS ledger_account,
                  credit_amount_rub, debet_amount_rub
           FROM {_versioned_sql(_january_turnover_subquery(), "on_date", ["account_number"])} v)
SELECT 'ledger' AS level, section_number, ledger1_account, ledger_account,
       CAST(sum(credit_amount_rub) AS DECIMAL(38,8)) AS credit_amount_rub, CAST(sum(debet_amount_rub) AS DECIMAL(38,8)) AS debet_amount_rub
FROM x GROUP BY 2, 3, 4
UNION ALL
SELECT 'ledger1', section_number, ledger1_account, NULL,
       CAST(sum(credit_amount_rub) AS DECIMAL(38,8)), CAST(sum(debet_amount_rub) AS DECIMAL(38,8))
FROM x GROUP BY 2, 3
UNION ALL
SELECT 'section', section_number, NULL, NULL,
       CAST(sum(credit_amount_rub) AS DECIMAL(38,8)), CAST(sum(debet_amount_rub) AS DECIMAL(38,8))
FROM x GROUP BY 2
UNION ALL
SELECT 'total', NULL, NULL, NULL, CAST(sum(credit_amount_rub) AS DECIMAL(38,8)), CAST(sum(debet_amount_rub) AS DECIMAL(38,8))
FROM x"""

# Turnover per posting date and account currency over all dates, legs counted per version combination.
CURRENCY_TURNOVER_BY_DAY_SQL = """
WITH p AS (SELECT DISTINCT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM ft_posting_f),
legs AS (SELECT oper_date, credit_account_rk AS account_rk, credit_amount, 0.0::DOUBLE AS debet_amount FROM p
         UNION ALL
         SELECT oper_date, debet_account_rk, 0.0::DOUBLE, debet_amount FROM p),
acc AS (SELECT DISTINCT * FROM md_account_d), cur AS (SELECT DISTINCT * FROM md_currency_d),
rat AS (SELECT DISTINCT * FROM md_exchange_rate_d)
SELECT l.oper_date AS on_date, CAST(a.currency_rk AS BIGINT) AS currency_rk,
       CAST(sum(l.credit_amount) AS DECIMAL(38,8)) AS credit_amount,
       CAST(sum(CAST(l.credit_amount * coalesce(r.reduced_cource, 1) AS DECIMAL(23,8))) AS DECIMAL(38,8)) AS credit_amount_rub,
       CAST(sum(l.debet_amount) AS DECIMAL(38,8)) AS debet_amount,
       CAST(sum(CAST(l.debet_amount * coalesce(r.reduced_cource, 1) AS DECIMAL(23,8))) AS DECIMAL(38,8)) AS debet_amount_rub
FROM legs l
JOIN acc a ON l.account_rk = a.account_rk AND l.oper_date BETWEEN a.data_actual_date AND a.data_actual_end_date
JOIN cur c ON a.currency_rk = c.currency_rk AND l.oper_date BETWEEN c.data_actual_date AND c.data_actual_end_date
LEFT JOIN rat r ON r.currency_rk = c.currency_rk AND l.oper_date BETWEEN r.data_actual_date AND r.data_actual_end_date
GROUP BY 1, 2"""

# The January daily statement of the correspondent account 36275.
ACCOUNT_STATEMENT_SQL = f"""
WITH m AS (SELECT on_date, balance_out FROM {_january_mart_subquery(in_period_only=False)} x WHERE account_rk = 36275),
t AS (SELECT on_date, debet_amount, credit_amount FROM {_january_turnover_subquery()} y WHERE account_rk = 36275)
SELECT m.on_date,
       (SELECT m2.balance_out FROM m m2 WHERE m2.on_date < m.on_date ORDER BY m2.on_date DESC LIMIT 1) AS balance_in,
       CAST(CASE WHEN t.on_date IS NULL THEN 0 ELSE t.debet_amount END AS DECIMAL(23,8)) AS debet_amount,
       CAST(CASE WHEN t.on_date IS NULL THEN 0 ELSE t.credit_amount END AS DECIMAL(23,8)) AS credit_amount,
       m.balance_out
FROM m LEFT JOIN t ON t.on_date = m.on_date
WHERE m.on_date BETWEEN DATE '2018-01-01' AND DATE '2018-01-31'"""

# Posted against mart totals per January day.
TURNOVER_RECONCILIATION_SQL = f"""
WITH days AS (SELECT CAST(unnest(generate_series(DATE '2018-01-01', DATE '2018-01-31', INTERVAL 1 DAY)) AS DATE) AS on_date),
p AS (SELECT DISTINCT oper_date, credit_account_rk, debet_account_rk, credit_amount, debet_amount FROM ft_posting_f),
posted AS (SELECT oper_date AS on_date, sum(credit_amount) AS pc, sum(debet_amount) AS pd FROM p GROUP BY 1),
mart AS (SELECT on_date, sum(CAST(credit_amount AS DOUBLE)) AS tc, sum(CAST(debet_amount AS DOUBLE)) AS td
         FROM {_january_turnover_subquery()} t GROUP BY 1)
SELECT d.on_date, coalesce(pc, 0) AS posted_credit, coalesce(pd, 0) AS posted_debet,
       coalesce(tc, 0) AS turnover_credit, coalesce(td, 0) AS turnover_debet
FROM days d LEFT JOIN posted USING (on_date) LEFT JOIN mart USING (on_date)"""

# Per currency and January day: containing currency and rate versions, and the rate when exactly one holds.
RATE_CALENDAR_SQL = """
WITH cur AS (SELECT DISTINCT * FROM md_currency_d), rat AS (SELECT DISTINCT * FROM md_exchange_rate_d),
days AS (SELECT CAST(unnest(generate_series(DATE '2018-01-01', DATE '2018-01-31', INTERVAL 1 DAY)) AS DATE) AS on_date),
cal AS (SELECT i.currency_rk, d.on_date FROM (SELECT DISTINCT currency_rk FROM cur) i, days d),
counted AS (
  SELECT cal.currency_rk, cal.on_date,
         (SELECT count(*) FROM cur c WHERE c.currency_rk = cal.currency_rk
            AND cal.on_date BETWEEN c.data_actual_date AND c.data_actual_end_date) AS cv,
         (SELECT count(*) FROM rat r WHERE r.currency_rk = cal.currency_rk
            AND cal.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date) AS rv,
         (SELECT max(r.reduced_cource) FROM rat r WHERE r.currency_rk = cal.currency_rk
            AND cal.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date) AS rate
  FROM cal)
SELECT CAST(currency_rk AS BIGINT) AS currency_rk, on_date, CAST(cv AS INTEGER) AS currency_versions,
       CAST(rv AS INTEGER) AS rate_versions, CASE WHEN rv = 1 THEN rate END AS reduced_cource
FROM counted"""

# Pairs of versions of one key with different starts sharing a day, NULL ends open, checked pairwise.
OVERLAPPING_VERSIONS_SQL = """
WITH v AS (
  SELECT DISTINCT 'md_account_d' AS table_name, CAST(account_rk AS BIGINT) AS id, data_actual_date AS s,
                  data_actual_end_date AS e FROM md_account_d
  UNION ALL SELECT DISTINCT 'md_currency_d', CAST(currency_rk AS BIGINT), data_actual_date, data_actual_end_date FROM md_currency_d
  UNION ALL SELECT DISTINCT 'md_exchange_rate_d', CAST(currency_rk AS BIGINT), data_actual_date, data_actual_end_date FROM md_exchange_rate_d
  UNION ALL SELECT DISTINCT 'md_ledger_account_s', CAST(ledger_account AS BIGINT), start_date, end_date FROM md_ledger_account_s)
SELECT DISTINCT a.table_name, a.id, a.s AS start_a, b.s AS start_b, b.s AS overlap_from,
       CASE WHEN a.e IS NULL THEN b.e WHEN b.e IS NULL THEN a.e ELSE least(a.e, b.e) END AS overlap_to
FROM v a JOIN v b ON a.table_name = b.table_name AND a.id = b.id AND b.s > a.s AND (a.e IS NULL OR b.s <= a.e)"""


def _turnover_mart_diff_sql() -> str:
    from ledgerline.plans.turnover import _turnover_sql
    fresh = _turnover_sql("oper_date BETWEEN DATE '2017-12-28' AND DATE '2018-01-05'").strip()[len("WITH "):]

    def own(c: str) -> str:
        a, b = f"s.{c}", f"f.{c}"
        return (f"(({a} IS NULL AND {b} IS NULL) OR ({a} IS NOT NULL AND {b} IS NOT NULL AND "
                f"(CAST({a} AS DOUBLE) = CAST({b} AS DOUBLE) OR abs(CAST({a} AS DOUBLE) - CAST({b} AS DOUBLE)) "
                f"<= greatest(abs(CAST({a} AS DOUBLE)), abs(CAST({b} AS DOUBLE))) * 1e-14)))")

    def exact(c: str) -> str:
        return f"(s.{c} IS NOT DISTINCT FROM f.{c})"

    same = " AND ".join([own("credit_amount"), exact("credit_amount_rub"), own("debet_amount"), exact("debet_amount_rub")])
    return f"""
WITH fresh AS (SELECT * FROM (WITH {fresh})),
st AS (SELECT * FROM stored_turnover WHERE on_date BETWEEN DATE '2017-12-28' AND DATE '2018-01-05'),
keys AS (SELECT on_date, account_rk FROM fresh UNION SELECT on_date, account_rk FROM st),
per AS (SELECT s.on_date, s.account_rk, count(*) AS n_stored, bool_and(f.account_rk IS NOT NULL AND {same}) AS same
        FROM st s LEFT JOIN fresh f ON f.on_date = s.on_date AND f.account_rk = s.account_rk GROUP BY 1, 2)
SELECT k.on_date, k.account_rk,
       CASE WHEN p.n_stored IS NULL THEN 'new'
            WHEN NOT EXISTS (SELECT 1 FROM fresh f WHERE f.on_date = k.on_date AND f.account_rk = k.account_rk) THEN 'stale'
            WHEN p.same THEN 'same' ELSE 'changed' END AS status,
       CAST(coalesce(p.n_stored, 0) AS BIGINT) AS n_stored
FROM keys k LEFT JOIN per p ON p.on_date = k.on_date AND p.account_rk = k.account_rk"""


# Stored turnover keys of 2017-12-28 to 2018-01-05 against a fresh computation: new, stale, same, changed.
TURNOVER_MART_DIFF_SQL = _turnover_mart_diff_sql()
