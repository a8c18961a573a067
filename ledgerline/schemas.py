"""Table specifications of the warehouse: Spark types, keys, NOT NULL columns and widths.

Stored table and column names keep the source system's spelling (``debet``,
``reduced_cource``, ``charasteristic``, ``tarnsit``) so delivered extracts load unchanged.
"""

from __future__ import annotations

from dataclasses import dataclass, field

from pyspark.sql import types as T

MONEY = T.DecimalType(23, 8)

# Layers of the warehouse.
STAGE, DS, DM, LOGS = "stage", "ds", "dm", "logs"

# Marker of an active (asset) account: the Cyrillic capital letter A, U+0410. The
# Latin letter A looks the same and counts as passive, like every other value.
ACTIVE_CHAR_TYPE = "А"
PASSIVE_CHAR_TYPE = "П"

# Audit statuses, spelled as the log has always stored them.
STATUS_SUCCESS = "SUCCES"
STATUS_FAILURE = "FAILURE"


@dataclass(frozen=True)
class Col:
    name: str
    dtype: T.DataType
    not_null: bool = False
    width: int | None = None       # column width in characters, enforced (overlong fails)
    cut: int | None = None         # cast width: longer text is cut silently on load


@dataclass(frozen=True)
class TableSpec:
    name: str
    schema_name: str
    columns: tuple[Col, ...]
    key: tuple[str, ...] = ()
    loaded: tuple[str, ...] | None = None     # columns a load writes; None means all
    partition_by: tuple[str, ...] = ()
    extra: dict = field(default_factory=dict)

    @property
    def struct(self) -> T.StructType:
        return T.StructType([T.StructField(c.name, c.dtype, not c.not_null) for c in self.columns])

    @property
    def names(self) -> list[str]:
        return [c.name for c in self.columns]

    def col(self, name: str) -> Col:
        for c in self.columns:
            if c.name == name:
                return c
        raise KeyError(name)

    @property
    def not_null(self) -> list[str]:
        return [c.name for c in self.columns if c.not_null]

    @property
    def loaded_columns(self) -> list[str]:
        return list(self.loaded) if self.loaded is not None else self.names

    @property
    def numeric_columns(self) -> list[str]:
        return [c.name for c in self.columns
                if isinstance(c.dtype, (T.LongType, T.IntegerType, T.DoubleType))]


S, D, L, I, F64 = T.StringType(), T.DateType(), T.LongType(), T.IntegerType(), T.DoubleType()

FT_BALANCE_F = TableSpec("ft_balance_f", DS, (
    Col("on_date", D, True), Col("account_rk", L, True), Col("currency_rk", I), Col("balance_out", F64),
), key=("on_date", "account_rk"))

FT_POSTING_F = TableSpec("ft_posting_f", DS, (
    Col("oper_date", D, True), Col("credit_account_rk", L, True), Col("debet_account_rk", L, True),
    Col("credit_amount", F64), Col("debet_amount", F64),
))

MD_ACCOUNT_D = TableSpec("md_account_d", DS, (
    Col("data_actual_date", D, True), Col("data_actual_end_date", D, True), Col("account_rk", L, True),
    Col("account_number", S, True, 20, 20), Col("char_type", S, True, 1, 1), Col("currency_rk", L, True),
    Col("currency_code", S, True, 3, 3),
), key=("data_actual_date", "account_rk"))

MD_CURRENCY_D = TableSpec("md_currency_d", DS, (
    Col("currency_rk", L, True), Col("data_actual_date", D, True), Col("data_actual_end_date", D),
    Col("currency_code", S, False, 3, 3), Col("code_iso_char", S, False, 3, 3),
), key=("currency_rk", "data_actual_date"))

MD_EXCHANGE_RATE_D = TableSpec("md_exchange_rate_d", DS, (
    Col("data_actual_date", D, True), Col("data_actual_end_date", D), Col("currency_rk", L, True),
    Col("reduced_cource", F64), Col("code_iso_num", S, False, 3, 3),
), key=("data_actual_date", "currency_rk"))

# The chart of accounts: 28 columns, of which the load writes 11. ledger_account_name is
# cut at 154 characters on load but its column holds 153, so a longer name fails the load.
MD_LEDGER_ACCOUNT_S = TableSpec("md_ledger_account_s", DS, (
    Col("chapter", S, False, 1), Col("chapter_name", S, False, 16, 16), Col("section_number", I),
    Col("section_name", S, False, 22, 22), Col("subsection_name", S, False, 21, 21),
    Col("ledger1_account", I), Col("ledger1_account_name", S, False, 47, 47),
    Col("ledger_account", I, True), Col("ledger_account_name", S, False, 153, 154),
    Col("characteristic", S, False, 1, 1), Col("is_resident", I), Col("is_reserve", I),
    Col("is_reserved", I), Col("is_loan", I), Col("id_reserved_assets", I), Col("id_overdue", I),
    Col("is_interest", I), Col("pair_account", S, False, 5), Col("start_date", D, True),
    Col("end_date", D), Col("is_rub_only", I), Col("mit_term", S, False, 1),
    Col("min_term_measure", S, False, 1), Col("max_term", S, False, 1),
    Col("max_term_measure", S, False, 1), Col("ledger_acc_ful_name_tarnsit", S, False, 1),
    Col("is_revaluation", S, False, 1), Col("is_correct", S, False, 1),
), key=("ledger_account", "start_date"), loaded=(
    "chapter_name", "section_number", "section_name", "subsection_name", "ledger1_account",
    "ledger1_account_name", "ledger_account", "ledger_account_name", "characteristic",
    "start_date", "end_date",
))

ACCOUNT_TURNOVER_F = TableSpec("account_turnover_f", DM, (
    Col("on_date", D), Col("account_rk", L), Col("credit_amount", MONEY), Col("credit_amount_rub", MONEY),
    Col("debet_amount", MONEY), Col("debet_amount_rub", MONEY),
), key=("on_date", "account_rk"), partition_by=("on_date",))

ACCOUNT_BALANCE_F = TableSpec("account_balance_f", DM, (
    Col("on_date", D), Col("account_rk", L), Col("balance_out", F64), Col("balance_out_rub", F64),
), key=("on_date", "account_rk"), partition_by=("on_date",))

_FORM_101_MONEY = [
    "r_balance_in_rub", "balance_in_val", "r_balance_in_val", "balance_in_total", "r_balance_in_total",
    "turn_deb_rub", "r_turn_deb_rub", "turn_deb_val", "r_turn_deb_val", "turn_deb_total",
    "r_turn_deb_total", "turn_cre_rub", "r_turn_cre_rub", "turn_cre_val", "r_turn_cre_val",
    "turn_cre_total", "r_turn_cre_total", "balance_out_rub", "r_balance_out_rub", "balance_out_val",
    "r_balance_out_val", "balance_out_total", "r_balance_out_total",
]
DM_F101_ROUND_F = TableSpec("dm_f101_round_f", DM, tuple(
    [Col("from_date", D), Col("to_date", D), Col("chapter", S, False, 1), Col("ledger_account", S, False, 5),
     Col("charasteristic", S, False, 1)] + [Col(n, MONEY) for n in _FORM_101_MONEY]
))

LOG_STG = TableSpec("log_stg", LOGS, (
    Col("start_etl", T.TimestampType(), True), Col("table_name", S, False, 100),
    Col("schema_name", S, False, 100), Col("status", S, False, 25), Col("message", S, False, 255),
    Col("end_etl", T.TimestampType(), True),
))

# The six delivered extracts, in load order.
DETAIL_TABLES = (FT_BALANCE_F, FT_POSTING_F, MD_ACCOUNT_D, MD_CURRENCY_D, MD_EXCHANGE_RATE_D,
                 MD_LEDGER_ACCOUNT_S)
DETAIL_BY_NAME = {t.name: t for t in DETAIL_TABLES}
ALL_TABLES = DETAIL_TABLES + (ACCOUNT_TURNOVER_F, ACCOUNT_BALANCE_F, DM_F101_ROUND_F, LOG_STG)
