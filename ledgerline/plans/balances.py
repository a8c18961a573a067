"""Daily account balances: opening seed, the one-day step and the period roll-forward.

Rules. The seed takes every snapshot whose account exists and whose account version's
currency has a version containing the snapshot date; it is valued at the latest-starting
rate version containing that date (else 1). For a day D, P is the account's latest mart
date before D; the account version is the latest starting on or before P (else the
earliest); there is no row when that version's currency has no version containing P;
``balance(D) = b(P) + s * (debit(D) - credit(D))`` with s = +1 for an active account and
-1 otherwise, missing turnover 0; ``balance_rub(D) = balance(D) * rate(P)``.

The period roll-forward is one plan, not a loop over days. Per account, a spine holds the
latest mart date before the period and every day of the period. A chain of computed
rows starts after an anchor (the first row in a segment that holds a stored balance)
and runs until a day whose currency is not covered; segments are cut after such days.
Each computed balance is the anchor's plus the running sum of signed turnover since the
anchor. Everything about one account sits in one window partition of at most a few
dozen rows, so busy accounts cause no skew, and the whole computation shuffles the
inputs once, by ``account_rk``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.dates import as_date, date_spine
from ledgerline.functions.money import sign_of
from ledgerline.operators.asof import latest_before
from ledgerline.operators.quality import has_rows
from ledgerline.operators.versions import latest_start_segments, lookup_segment, merged_coverage, version_at
from ledgerline.schemas import MONEY

BALANCE_COLS = ["on_date", "account_rk", "balance_out", "balance_out_rub"]
_VER = T.StructType([T.StructField("vstart", T.DateType()), T.StructField("char_type", T.StringType()),
                     T.StructField("currency_rk", T.LongType())])
_SEED = T.StructType([T.StructField("b", T.DoubleType())])


class DuplicateKeyError(ValueError):
    """A table that must be keyed holds a key twice."""


def assert_unique_keys(df: DataFrame, keys: list[str], table_name: str) -> None:
    """Fail when ``df`` holds a key value twice (the balance mart must be keyed)."""
    dup = df.groupBy(*keys).count().where(F.col("count") > 1)
    if has_rows(dup):
        sample = [r.asDict() for r in dup.limit(5).collect()]
        raise DuplicateKeyError(f"{table_name} holds repeated keys {keys}: {sample}")


def currency_coverage(currencies: DataFrame, open_ended: bool = False) -> DataFrame:
    return merged_coverage(currencies.dropDuplicates(), "currency_rk", open_ended=open_ended)


def rate_segments(rates: DataFrame, open_ended: bool = False) -> DataFrame:
    return latest_start_segments(rates.dropDuplicates(), "currency_rk", ["reduced_cource"], open_ended=open_ended)


def account_versions(accounts: DataFrame) -> DataFrame:
    return accounts.dropDuplicates().select("account_rk", "data_actual_date", "char_type", "currency_rk")


def opening_balances(balances: DataFrame, accounts: DataFrame, currencies: DataFrame, rates: DataFrame) -> DataFrame:
    """Seed rows of the balance mart, one per surviving snapshot of any date."""
    snap = balances.select("on_date", "account_rk", "balance_out").dropDuplicates()
    v = version_at(snap, account_versions(accounts), "account_rk", "on_date", ["currency_rk"])
    v = lookup_segment(v, currency_coverage(currencies), "currency_rk", "currency_rk", "on_date", how="inner")
    v = lookup_segment(v, rate_segments(rates), "currency_rk", "currency_rk", "on_date", how="left", prefix="r_")
    rate = F.coalesce(F.col("r_reduced_cource"), F.lit(1.0))
    return v.select("on_date", "account_rk", "balance_out", (F.col("balance_out") * rate).alias("balance_out_rub"))


def daily_balance(mart: DataFrame, turnover: DataFrame, accounts: DataFrame, currencies: DataFrame,
                  rates: DataFrame, day, rate_date: str = "prior") -> DataFrame:
    """The one-day step for ``day`` from the mart as it stands (rows dated before ``day``)."""
    day = as_date(day)
    prior = latest_before(mart.select("account_rk", "on_date", "balance_out"), "account_rk", "on_date", day)
    v = version_at(prior, account_versions(accounts), "account_rk", "on_date", ["char_type", "currency_rk"])
    v = lookup_segment(v, currency_coverage(currencies), "currency_rk", "currency_rk", "on_date", how="inner")
    rate_day = "on_date" if rate_date == "prior" else "_day"
    v = v.withColumn("_day", F.lit(day))
    v = lookup_segment(v, rate_segments(rates), "currency_rk", "currency_rk", rate_day, how="left", prefix="r_")
    t = turnover.where(F.col("on_date") == F.lit(day)).select(
        F.col("account_rk").alias("t_rk"), F.col("debet_amount").alias("t_debet"), F.col("credit_amount").alias("t_credit"))
    v = v.join(t, v["account_rk"] == t["t_rk"], "left")
    delta = F.coalesce(F.col("t_debet"), F.lit(0)) - F.coalesce(F.col("t_credit"), F.lit(0))
    bal = F.col("balance_out") + (sign_of("char_type") * delta).cast("double")
    rate = F.coalesce(F.col("r_reduced_cource"), F.lit(1.0))
    return v.select(F.lit(day).alias("on_date"), "account_rk", bal.alias("balance_out"),
                    (bal * rate).alias("balance_out_rub"))


def roll_forward(mart: DataFrame, turnover: DataFrame, accounts: DataFrame, currencies: DataFrame,
                 rates: DataFrame, start, end, rate_date: str = "prior") -> DataFrame:
    """Computed balance rows for every day of ``[start, end]``, as the day-by-day rule would write them.

    ``mart`` is the balance mart before the period (seed rows or a stored mart); the
    result holds only the computed rows. A column ``first_day`` of ``mart`` gives an account a later
    start of its own: its days before that are taken as they are. ``rate_date='current'`` values each
    computed row at its own day's rate instead of the prior balance date's.
    """
    return rolled(roll_points(mart, turnover, accounts, currencies, rates, start, end, rate_date))


def with_movements(points: DataFrame, turnover: DataFrame) -> DataFrame:
    """Roll-forward ``points`` with the movements of ``turnover`` instead of their own."""
    moved = turnover.select("on_date", "account_rk", net_debit("debet_amount", "credit_amount").alias("delta"))
    return points.drop("delta").join(moved, ["on_date", "account_rk"], "left")


def net_debit(debet: str, credit: str) -> Column:
    """Debit less credit as exact money, missing amounts 0."""
    return F.coalesce(F.col(debet).cast(MONEY), F.lit(0)) - F.coalesce(F.col(credit).cast(MONEY), F.lit(0))


def rolled(points: DataFrame) -> DataFrame:
    """Balance rows from ``roll_points``: the anchor's balance plus all signed movements since."""
    since = Window.partitionBy("account_rk", "seg").orderBy("on_date").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    moved = F.coalesce(F.sum(F.col("sign") * F.col("delta")).over(since), F.lit(0))
    rows = points.withColumn("balance_out", F.col("anchor") + moved.cast("double"))
    return rows.select("on_date", "account_rk", "balance_out", (F.col("balance_out") * F.col("rate")).alias("balance_out_rub"))


def roll_points(mart: DataFrame, turnover: DataFrame, accounts: DataFrame, currencies: DataFrame,
                rates: DataFrame, start, end, rate_date: str = "prior") -> DataFrame:
    """The days that ``roll_forward`` computes, each with its anchor's balance, sign, rate and own movement ``delta``.

    Only ``delta`` depends on the turnover, so the points can be kept while postings come in.
    """
    start, end = as_date(start), as_date(end)
    first_day = F.greatest("first_day", F.lit(start)) if "first_day" in mart.columns else F.lit(start)
    m = mart.select("account_rk", "on_date", "balance_out", first_day.alias("first_day")).where(F.col("on_date") <= F.lit(end))
    earlier = m.where(F.col("on_date") < F.col("first_day")).groupBy("account_rk").agg(
        F.max_by(F.struct("on_date", "balance_out", "first_day"), "on_date").alias("last")).select("account_rk", "last.*")
    m = earlier.withColumn("before", F.lit(True)).unionByName(
        m.where(F.col("on_date") >= F.col("first_day")), allowMissingColumns=True)
    null = {
        "has_seed": F.lit(None).cast("boolean"), "seed": F.lit(None).cast(_SEED),
        "is_before": F.lit(None).cast("boolean"), "is_spine": F.lit(None).cast("boolean"), "debet": F.lit(None).cast(MONEY),
        "credit": F.lit(None).cast(MONEY), "ver": F.lit(None).cast(_VER),
    }

    def frame(df: DataFrame, key, day, **cols) -> DataFrame:
        spec = dict(null)
        spec.update(cols)
        return df.select(F.col(key).cast("bigint").alias("account_rk"), F.col(day).alias("d"),
                         *[v.alias(k) for k, v in spec.items()])

    seeds = frame(m, "account_rk", "on_date", has_seed=F.lit(True), is_before=F.col("before"),
                  seed=F.struct(F.col("balance_out").alias("b")))
    spine = m.select("account_rk", "first_day").distinct().withColumn("on_date", F.explode(date_spine(start, end)))
    spine = frame(spine.where(F.col("on_date") >= F.col("first_day")), "account_rk", "on_date", is_spine=F.lit(True))
    turn = turnover.where(F.col("on_date").between(F.lit(start), F.lit(end)))
    turn = frame(turn, "account_rk", "on_date", debet=F.col("debet_amount").cast(MONEY),
                 credit=F.col("credit_amount").cast(MONEY))
    vers = account_versions(accounts)
    vers = frame(vers, "account_rk", "data_actual_date",
                 ver=F.struct(F.col("data_actual_date").alias("vstart"), F.col("char_type"),
                              F.col("currency_rk").cast("bigint").alias("currency_rk")))

    events = seeds.unionByName(spine).unionByName(turn).unionByName(vers).repartition("account_rk")
    g = events.groupBy("account_rk", "d").agg(*[F.max(c).alias(c) for c in null])

    w = Window.partitionBy("account_rk").orderBy("d")
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    g = g.withColumn("ver_at", F.coalesce(F.last("ver", ignorenulls=True).over(upto),
                                          F.first("ver", ignorenulls=True).over(whole)))
    pts = g.where(F.col("is_spine") | F.col("is_before")).withColumn("vcur", F.col("ver_at.currency_rk"))

    pts = lookup_segment(pts, currency_coverage(currencies), "vcur", "currency_rk", "d", how="left", marker="covered")
    pts = lookup_segment(pts, rate_segments(rates), "vcur", "currency_rk", "d", how="left", prefix="r_")
    pts = pts.withColumn("rate_at", F.coalesce(F.col("r_reduced_cource"), F.lit(1.0)))

    pts = (pts.withColumn("prev_ver", F.lag("ver_at").over(w))
              .withColumn("prev_rate", F.lag("rate_at").over(w))
              .withColumn("seg", F.coalesce(F.sum(F.when(~F.col("covered"), 1).otherwise(0))
                                            .over(w.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))))
    ws = Window.partitionBy("account_rk", "seg").orderBy("d")
    ws_whole = ws.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pts = pts.withColumn("anchor_d", F.min(F.when(F.col("has_seed"), F.col("d"))).over(ws_whole))
    pts = pts.withColumn("anchor", F.first(F.when(F.col("has_seed"), F.col("seed")), ignorenulls=True).over(ws_whole))
    out = pts.where((F.col("d") > F.col("anchor_d")) & F.col("is_spine") & F.col("prev_ver").isNotNull())
    rate = F.col("prev_rate")
    if rate_date != "prior":
        out = out.withColumn("pcur", F.col("prev_ver.currency_rk"))
        out = lookup_segment(out, rate_segments(rates), "pcur", "currency_rk", "d", how="left", prefix="c_")
        rate = F.coalesce(F.col("c_reduced_cource"), F.lit(1.0))
    return out.select(F.col("d").alias("on_date"), "account_rk", "seg", F.col("anchor.b").alias("anchor"),
                      sign_of("prev_ver.char_type").alias("sign"), rate.alias("rate"), net_debit("debet", "credit").alias("delta"))


def upsert_rows(target: DataFrame, source: DataFrame, keys: list[str]) -> DataFrame:
    """Rows of ``target`` whose key ``source`` does not hold, plus every ``source`` row."""
    kept = target.join(source.select(*keys), keys, "left_anti")
    return kept.unionByName(source.select(*target.columns))


def balance_range(mart: DataFrame, turnover: DataFrame, accounts: DataFrame, currencies: DataFrame,
                  rates: DataFrame, start, end, rate_date: str = "prior", check_keys: bool = True) -> DataFrame:
    """The whole mart after rolling ``[start, end]`` forward from ``mart``: kept rows plus computed ones."""
    if check_keys:
        assert_unique_keys(mart, ["on_date", "account_rk"], "account_balance_f")
    computed = roll_forward(mart, turnover, accounts, currencies, rates, start, end, rate_date)
    return upsert_rows(mart.select(*BALANCE_COLS), computed, ["on_date", "account_rk"])


_DIMENSIONS_SQL = """
acc AS (SELECT DISTINCT * FROM md_account_d),
cur AS (SELECT DISTINCT * FROM md_currency_d),
rat AS (SELECT DISTINCT * FROM md_exchange_rate_d)"""

_SEED_SQL = """
snap AS (SELECT DISTINCT on_date, account_rk, currency_rk, balance_out FROM ft_balance_f),
ranked AS (
  SELECT s.on_date, s.account_rk, s.balance_out, a.currency_rk,
         row_number() OVER (PARTITION BY s.on_date, s.account_rk
                            ORDER BY (a.data_actual_date <= s.on_date) DESC,
                                     CASE WHEN a.data_actual_date <= s.on_date THEN a.data_actual_date END DESC,
                                     a.data_actual_date ASC) AS rn
  FROM snap s JOIN acc a ON a.account_rk = s.account_rk),
seed AS (
  SELECT v.on_date, v.account_rk, v.balance_out,
         v.balance_out * coalesce((SELECT r.reduced_cource FROM rat r
                                   WHERE r.currency_rk = v.currency_rk
                                     AND v.on_date BETWEEN r.data_actual_date AND r.data_actual_end_date
                                   ORDER BY r.data_actual_date DESC LIMIT 1), 1) AS balance_out_rub
  FROM ranked v
  WHERE v.rn = 1 AND EXISTS (SELECT 1 FROM cur c WHERE c.currency_rk = v.currency_rk
                             AND v.on_date BETWEEN c.data_actual_date AND c.data_actual_end_date))"""

# The balance mart seed: every surviving snapshot valued at its own date's rate (DuckDB).
OPENING_BALANCES_SQL = f"WITH {_DIMENSIONS_SQL},{_SEED_SQL}\nSELECT * FROM seed"


def _january_balances_sql(rate_date: str = "prior") -> str:
    """``rate_date='current'`` values each computed day at its own day's rate instead of the prior date's."""
    from ledgerline.plans.turnover import JANUARY_TURNOVER_SQL
    turn = JANUARY_TURNOVER_SQL.strip()
    turn_body = turn[len("WITH "):] if turn.startswith("WITH ") else turn
    rub_rate = "pi.rate" if rate_date == "prior" else "coalesce(dr.rate, 1)"
    return f"""
WITH RECURSIVE {_DIMENSIONS_SQL},{_SEED_SQL},
turn AS (SELECT * FROM (WITH {turn_body})),
days AS (SELECT CAST(unnest(generate_series(DATE '2018-01-01', DATE '2018-01-31', INTERVAL 1 DAY)) AS DATE) AS p),
accounts AS (SELECT DISTINCT account_rk FROM seed WHERE on_date <= DATE '2018-01-31'),
cand AS (SELECT account_rk, on_date AS p FROM seed UNION SELECT a.account_rk, d.p FROM accounts a, days d),
cand_ver AS (
  SELECT c.account_rk, c.p, a.char_type, a.currency_rk,
         row_number() OVER (PARTITION BY c.account_rk, c.p
                            ORDER BY (a.data_actual_date <= c.p) DESC,
                                     CASE WHEN a.data_actual_date <= c.p THEN a.data_actual_date END DESC,
                                     a.data_actual_date ASC) AS rn
  FROM cand c JOIN acc a ON a.account_rk = c.account_rk),
pinfo AS (
  SELECT v.account_rk, v.p, v.char_type, v.currency_rk,
         EXISTS (SELECT 1 FROM cur c WHERE c.currency_rk = v.currency_rk AND v.p BETWEEN c.data_actual_date AND c.data_actual_end_date) AS covered,
         coalesce((SELECT r.reduced_cource FROM rat r WHERE r.currency_rk = v.currency_rk
                   AND v.p BETWEEN r.data_actual_date AND r.data_actual_end_date
                   ORDER BY r.data_actual_date DESC LIMIT 1), 1) AS rate
  FROM cand_ver v WHERE v.rn = 1),
drate AS (
  SELECT c.currency_rk, d.p AS day,
         coalesce((SELECT r.reduced_cource FROM rat r WHERE r.currency_rk = c.currency_rk
                   AND d.p BETWEEN r.data_actual_date AND r.data_actual_end_date
                   ORDER BY r.data_actual_date DESC LIMIT 1), 1) AS rate
  FROM (SELECT DISTINCT currency_rk FROM acc) c, days d),
start_state AS (
  SELECT a.account_rk, DATE '2017-12-31' AS d, s.on_date AS p, s.balance_out AS b
  FROM accounts a
  LEFT JOIN (SELECT account_rk, max(on_date) AS on_date FROM seed WHERE on_date < DATE '2018-01-01' GROUP BY 1) m
         ON m.account_rk = a.account_rk
  LEFT JOIN seed s ON s.account_rk = m.account_rk AND s.on_date = m.on_date),
state(account_rk, d, p, b, is_comp, rub) AS (
  SELECT account_rk, d, p, b, false, CAST(NULL AS DOUBLE) FROM start_state
  UNION ALL
  SELECT st.account_rk, CAST(st.d + 1 AS DATE),
         CASE WHEN st.p IS NOT NULL AND coalesce(pi.covered, false) THEN CAST(st.d + 1 AS DATE)
              WHEN sn.account_rk IS NOT NULL THEN CAST(st.d + 1 AS DATE) ELSE st.p END,
         CASE WHEN st.p IS NOT NULL AND coalesce(pi.covered, false)
                   THEN st.b + (CASE WHEN pi.char_type = 'А' THEN 1 ELSE -1 END)
                              * CAST(coalesce(t.debet_amount, 0) - coalesce(t.credit_amount, 0) AS DOUBLE)
              WHEN sn.account_rk IS NOT NULL THEN sn.balance_out ELSE st.b END,
         st.p IS NOT NULL AND coalesce(pi.covered, false),
         CASE WHEN st.p IS NOT NULL AND coalesce(pi.covered, false)
                   THEN (st.b + (CASE WHEN pi.char_type = 'А' THEN 1 ELSE -1 END)
                              * CAST(coalesce(t.debet_amount, 0) - coalesce(t.credit_amount, 0) AS DOUBLE)) * {rub_rate} END
  FROM state st
  LEFT JOIN pinfo pi ON pi.account_rk = st.account_rk AND pi.p = st.p
  LEFT JOIN drate dr ON dr.currency_rk = pi.currency_rk AND dr.day = CAST(st.d + 1 AS DATE)
  LEFT JOIN turn t ON t.account_rk = st.account_rk AND t.on_date = st.d + 1
  LEFT JOIN seed sn ON sn.account_rk = st.account_rk AND sn.on_date = st.d + 1
  WHERE st.d < DATE '2018-01-31'),
computed AS (SELECT d AS on_date, account_rk, b AS balance_out, rub AS balance_out_rub FROM state WHERE is_comp)
SELECT * FROM computed
UNION ALL
SELECT s.on_date, s.account_rk, s.balance_out, s.balance_out_rub FROM seed s
WHERE NOT EXISTS (SELECT 1 FROM computed c WHERE c.on_date = s.on_date AND c.account_rk = s.account_rk)
"""


# The whole balance mart after the January 2018 backfill, as a recursion over days (DuckDB).
JANUARY_BALANCES_SQL = _january_balances_sql()
# The same backfill valuing each computed day at that day's rate (DuckDB).
JANUARY_BALANCES_CURRENT_RATE_SQL = _january_balances_sql("current")


def _daily_balance_sql() -> str:
    from ledgerline.plans.turnover import TURNOVER_OF_JAN_10_SQL
    turn = TURNOVER_OF_JAN_10_SQL.strip()[len("WITH "):]
    return f"""
WITH {_DIMENSIONS_SQL},{_SEED_SQL},
turn AS (SELECT * FROM (WITH {turn})),
prior AS (SELECT account_rk, max(on_date) AS p FROM seed WHERE on_date < DATE '2018-01-10' GROUP BY 1),
pv AS (
  SELECT pr.account_rk, pr.p, s.balance_out AS b, a.char_type, a.currency_rk,
         row_number() OVER (PARTITION BY pr.account_rk
                            ORDER BY (a.data_actual_date <= pr.p) DESC,
                                     CASE WHEN a.data_actual_date <= pr.p THEN a.data_actual_date END DESC,
                                     a.data_actual_date ASC) AS rn
  FROM prior pr JOIN seed s ON s.account_rk = pr.account_rk AND s.on_date = pr.p
  JOIN acc a ON a.account_rk = pr.account_rk),
stepped AS (
  SELECT v.account_rk, v.p, v.currency_rk,
         v.b + (CASE WHEN v.char_type = 'А' THEN 1 ELSE -1 END)
               * CAST(coalesce(t.debet_amount, 0) - coalesce(t.credit_amount, 0) AS DOUBLE) AS balance_out
  FROM pv v LEFT JOIN turn t ON t.account_rk = v.account_rk
  WHERE v.rn = 1 AND EXISTS (SELECT 1 FROM cur c WHERE c.currency_rk = v.currency_rk
                             AND v.p BETWEEN c.data_actual_date AND c.data_actual_end_date))
SELECT DATE '2018-01-10' AS on_date, account_rk, balance_out,
       balance_out * coalesce((SELECT r.reduced_cource FROM rat r WHERE r.currency_rk = stepped.currency_rk
                                 AND stepped.p BETWEEN r.data_actual_date AND r.data_actual_end_date
                               ORDER BY r.data_actual_date DESC LIMIT 1), 1) AS balance_out_rub
FROM stepped"""


# The one-day balance step for 2018-01-10 from the seed rows (DuckDB).
DAILY_BALANCE_SQL = _daily_balance_sql()
