"""Typed loads of staged extract records into the detail layer.

A drop (the first segment of the delivered paths) is loaded whole or not at all: any
fault found by ``validate`` rejects it and changes no detail table. Loaded drops are
applied in date order: postings are replaced by the drop's postings, the other five
tables are upserted on their keys (a stored row takes the record's values, NULL
included; nothing is deleted; the chart of accounts writes only 11 of its 28 columns).

Because every upsert replaces all written columns, applying drops in order equals
taking, per key, the record of the latest loaded drop holding it. ``load_table`` uses
that set form; ``load_detail_layer`` runs drop by drop with audit rows and an atomic
publish per drop.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.functions.parsing import bad_date, bad_number, parse_date, to_double, to_integer, truncate_string
from ledgerline.schemas import DETAIL_TABLES, DS, FT_POSTING_F, TableSpec

FAULT_COLS = ["drop_date", "file_path", "line_no", "column_name", "rule"]


def _kind(dtype: T.DataType) -> str:
    if isinstance(dtype, T.DateType):
        return "date"
    if isinstance(dtype, T.LongType):
        return "bigint"
    if isinstance(dtype, T.IntegerType):
        return "int"
    if isinstance(dtype, T.DoubleType):
        return "double"
    return "string"


def typed_value(field: Column, spec: TableSpec, name: str) -> Column:
    """A staged field typed for column ``name`` of ``spec`` (text cut to its cast width)."""
    col = spec.col(name)
    kind = _kind(col.dtype)
    if kind == "date":
        return parse_date(field)
    if kind in ("bigint", "int"):
        return to_integer(field, kind)
    if kind == "double":
        return to_double(field)
    return truncate_string(field, col.cut) if col.cut else field


def typed_table(records: DataFrame, spec: TableSpec, keep: tuple[str, ...] = ()) -> DataFrame:
    """Records of ``spec``'s table as typed rows; columns the load does not write are NULL."""
    loaded = set(spec.loaded_columns)
    cols = [(typed_value(F.col("fields")[c], spec, c) if c in loaded else F.lit(None)).cast(spec.col(c).dtype).alias(c)
            for c in spec.names]
    return records.where(F.col("table_name") == spec.name).select(*keep, *cols)


def _faults(spec: TableSpec) -> Column:
    """Array of the faults ``(column_name, rule)`` in one staged record of ``spec``'s table."""
    checks = []
    for c in spec.loaded_columns:
        col, v = spec.col(c), F.col("fields")[c]
        kind = _kind(col.dtype)
        rules = []
        if col.not_null:
            rules.append((v.isNull(), "not_null"))
        if kind == "date":
            rules.append((bad_date(v), "bad_date"))
        elif kind in ("bigint", "int", "double"):
            rules.append((bad_number(v, kind), "bad_number"))
        elif col.width is not None and col.cut is not None and col.cut > col.width:
            rules.append((F.char_length(v) > col.width, "too_long"))
        checks += [F.when(broken, F.struct(F.lit(c).alias("column_name"), F.lit(rule).alias("rule"))) for broken, rule in rules]
    return F.filter(F.array(*checks), lambda fault: fault.isNotNull())


def _key(spec: TableSpec) -> Column:
    """The typed primary key of a staged record as text; NULL if the table has none or a part is missing."""
    parts = [typed_value(F.col("fields")[k], spec, k).cast("string") for k in spec.key]
    return F.when(reduce(Column.__and__, [p.isNotNull() for p in parts]), F.concat_ws("|", *parts))


def validate(records: DataFrame) -> DataFrame:
    """Every fault that makes a drop's load fail: one row per record, column and rule.

    One scan checks the records of all tables. Only keyed and faulty records go on to be grouped by key, so the
    postings, most of all records, never leave their task.
    """
    def of_table(make) -> Column:
        return reduce(lambda rest, spec: F.when(F.col("table_name") == spec.name, make(spec)).otherwise(rest), DETAIL_TABLES, F.lit(None))

    checked = records.select("drop_date", "file_path", "line_no", "table_name", of_table(_faults).alias("faults"),
                             of_table(lambda spec: _key(spec) if spec.key else F.lit(None).cast("string")).alias("key"))
    checked = checked.where(F.col("key").isNotNull() | (F.size("faults") > 0))
    # A record without a key is a group of its own.
    group = Window.partitionBy("drop_date", "table_name", F.coalesce("key", F.concat_ws(":", "file_path", "line_no")))
    repeated = F.when(F.col("key").isNotNull() & (F.count("*").over(group) > 1),
                      F.array(F.struct(F.lit(None).cast("string").alias("column_name"), F.lit("repeated_key").alias("rule"))))
    found = checked.withColumn("repeated", repeated).withColumn("found", F.concat("faults", F.coalesce("repeated", F.slice("faults", 1, 0))))
    return found.select("drop_date", "file_path", "line_no", F.inline("found")).select(*FAULT_COLS)


def loaded_records(records: DataFrame, faults: DataFrame) -> DataFrame:
    """Records of the drops that pass validation."""
    bad = faults.select("drop_date").distinct()
    return records.join(bad, "drop_date", "left_anti")


def load_table(records: DataFrame, faults: DataFrame, spec: TableSpec) -> DataFrame:
    """The detail table after loading every passing drop in date order into an empty table."""
    ok = loaded_records(records, faults)
    typed = typed_table(ok, spec, keep=("drop_date",))
    if spec.name == FT_POSTING_F.name:
        last = ok.groupBy().agg(F.max("drop_date").alias("drop_date"))
        return typed.join(last, "drop_date", "left_semi").select(*spec.names)
    others = [c for c in spec.names if c not in spec.key]
    picked = typed.groupBy(*spec.key).agg(F.max_by(F.struct(*others), F.col("drop_date")).alias("_r"))
    return picked.select(*[F.col(c) if c in spec.key else F.col("_r." + c).alias(c) for c in spec.names])


def status_message(drop: dt.date, source_rows: int) -> str:
    return f"drop_date={drop.isoformat()};source_rows={source_rows}"


def status_from_log(log: DataFrame) -> DataFrame:
    """Per-drop load status rows read back from the audit log."""
    loads = log.where((F.col("schema_name") == DS) & F.col("message").startswith("drop_date="))
    return loads.select(
        F.to_date(F.regexp_extract("message", r"drop_date=([0-9-]+)", 1)).alias("drop_date"), "table_name", "schema_name",
        "status", F.regexp_extract("message", r"source_rows=([0-9]+)", 1).cast("bigint").alias("source_rows"))

