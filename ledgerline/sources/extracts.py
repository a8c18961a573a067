"""Delivered extract files: decoding, CSV field splitting, staging and in-file deduplication.

Input: one row per line of a delivered file, ``(file_path, line_no, raw)``, with
``file_path`` of the form ``YYYYMMDD/BRANCH/<table>.csv``. Rules:

* A file decodes as UTF-8 when every one of its lines is valid UTF-8; otherwise every
  line of it is decoded as cp1252 (the whole file falls back, never single lines). A
  final carriage return is dropped.
* Fields split on ';' outside double quotes; enclosing quotes are removed and a doubled
  quote inside is one quote. A quote opens only at the start of a field, so a stray one
  is plain text. Line 1 is the header, its names lower-cased; an empty name becomes
  ``unnamed: N`` and a repeated one ``name.N``, N being its place from 0. An empty field
  or an NA-like token is NULL; missing trailing fields are NULL. Blank lines are skipped.
* Within one file, records equal in every field are repeats; fields of numeric target
  columns compare as numbers (1.5 equals 1.50), all others as exact text. The lowest
  line number of each group stays.

Per-file facts (encoding, header) are aggregated per file and joined back, so a very
large file never has to sit in one task.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.streaming import DataStreamReader

from ledgerline.functions.parsing import NULL_TOKENS, to_double
from ledgerline.schemas import DETAIL_BY_NAME
from ledgerline.session import cut_lineage

# Bytes 0x80-0x9F are where cp1252 differs from ISO-8859-1. Both strings below are
# derived from Python's codec: the ISO-8859-1 character of each such byte, and its
# cp1252 character (bytes cp1252 leaves undefined keep their ISO-8859-1 character).
_HIGH = bytes(range(0x80, 0xA0))
LATIN1_CHARS = _HIGH.decode("latin-1")
CP1252_CHARS = "".join(bytes([b]).decode("cp1252", errors="ignore") or chr(b) for b in _HIGH)

# One field after its separator: quoted text with whatever follows it, or plain text.
FIELD = ';("(?:[^"]++|"")*+"[^;]*|[^;]*)'


LINE_COLUMNS = ["file_path", "line_no", "raw"]


def text_lines(reader: DataFrameReader | DataStreamReader, folder: str, names: str = "*.csv") -> DataFrame:
    """The raw lines of the matching files under ``folder``, with the block of the file each lies in."""
    text = reader.option("recursiveFileLookup", "true").option("pathGlobFilter", names).option("lineSep", "\n").text(folder)
    return text.select(F.regexp_extract("_metadata.file_path", "([^/]+/[^/]+/[^/]+)$", 1).alias("file_path"),
                       F.col("_metadata.file_block_start").alias("block"), F.col("value").cast("binary").alias("raw"))


def numbered_lines(text: DataFrame) -> DataFrame:
    """Lines of ``text_lines`` as ``(file_path, line_no, raw)``.

    Large files are read in blocks by several tasks. A line's number is the count of lines in
    the file's earlier blocks plus its place in its own, so no task has to hold a whole file.
    """
    text = cut_lineage(text.withColumn("id", F.monotonically_increasing_id()), "extract-lines")
    blocks = text.groupBy("file_path", "block").agg(F.min("id").alias("first"), F.count("*").alias("lines"))
    earlier = Window.partitionBy("file_path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    blocks = blocks.withColumn("before", F.coalesce(F.sum("lines").over(earlier), F.lit(0)))
    return text.join(blocks, ["file_path", "block"]).select(
        "file_path", (F.col("before") + F.col("id") - F.col("first") + 1).alias("line_no"), "raw")


def read_extract_files(spark: SparkSession, folder: str) -> DataFrame:
    """The lines of every ``YYYYMMDD/BRANCH/<table>.csv`` under ``folder``: ``(file_path, line_no, raw)``."""
    return numbered_lines(text_lines(spark.read, folder))


def table_of(path: Column) -> Column:
    """File name without ``.csv``: the target table."""
    return F.regexp_extract(path, r"([^/]+)\.csv$", 1)


def drop_of(path: Column) -> Column:
    """First path segment as a date: the drop."""
    return F.to_date(F.split(path, "/").getItem(0), "yyyyMMdd")


def valid_utf8(raw: Column) -> Column:
    return F.is_valid_utf8(raw.cast("string"))


def decode_cp1252(raw: Column) -> Column:
    return F.translate(F.decode(raw, "ISO-8859-1"), LATIN1_CHARS, CP1252_CHARS)


def file_report(lines: DataFrame) -> DataFrame:
    """Per file: encoding ('utf-8' or 'cp1252'), lines, bytes and lines that are not valid UTF-8."""
    g = lines.groupBy("file_path").agg(
        F.count(F.lit(1)).alias("lines"), F.sum(F.length("raw")).alias("bytes"),
        F.count_if(~valid_utf8(F.col("raw"))).alias("bad_lines"))
    return g.select("file_path", F.when(F.col("bad_lines") == 0, "utf-8").otherwise("cp1252").alias("encoding"),
                    F.col("lines").cast("bigint"), F.col("bytes").cast("bigint"), F.col("bad_lines").cast("bigint"))


def decoded_lines(lines: DataFrame) -> DataFrame:
    """``(file_path, line_no, text)`` decoded per file, final carriage return dropped."""
    enc = file_report(lines).select(F.col("file_path").alias("_fp"), "encoding")
    j = lines.join(enc, lines["file_path"] == enc["_fp"])
    text = F.when(F.col("encoding") == "utf-8", F.col("raw").cast("string")).otherwise(decode_cp1252(F.col("raw")))
    return j.select("file_path", "line_no", F.regexp_replace(text, "\r$", "").alias("text"))


def split_fields(text: Column) -> Column:
    """Array of field texts: split outside quotes, unquote, NA-like tokens to NULL."""
    parts = F.regexp_extract_all(F.concat(F.lit(";"), text), F.lit(FIELD), F.lit(1))
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])

    def clean(f: Column) -> Column:
        inner = F.regexp_replace(F.regexp_extract(f, '^"(.*)"$', 1), '""', '"')
        value = F.when(F.length(f) >= 2, F.when(F.regexp_like(f, F.lit('^".*"$')), inner).otherwise(f)).otherwise(f)
        return F.when((value == "") | F.array_contains(tokens, value), F.lit(None).cast("string")).otherwise(value)

    return F.transform(parts, clean)


def _numeric_columns() -> Column:
    """Map of table name to the columns typed bigint, int or double in that table."""
    pairs = []
    for name, spec in DETAIL_BY_NAME.items():
        pairs += [F.lit(name), F.array(*[F.lit(c) for c in spec.numeric_columns])]
    return F.create_map(*pairs)


def header_names(values: Column) -> Column:
    """Lower-cased header cells, made unique and never NULL."""
    lowered = F.transform(values, lambda v: F.lower(v))

    def name(v: Column, i: Column) -> Column:
        return (F.when(v.isNull(), F.concat(F.lit("unnamed: "), i.cast("string")))
                .when(F.array_position(lowered, v) <= i, F.concat(v, F.lit("."), i.cast("string"))).otherwise(v))

    return F.transform(lowered, name)


def number_text(field: Column) -> Column:
    """One text for every spelling of a number, NULL for other text. Whole numbers keep all their digits."""
    exact, rounded = field.try_cast("decimal(38,15)"), to_double(field)
    return F.when(exact.cast("double") == rounded, exact.cast("string")).otherwise(rounded.cast("string"))


def staged_records(lines: DataFrame) -> DataFrame:
    """Every kept record of every file: ``(file_path, line_no, drop_date, table_name, fields)``.

    ``fields`` maps each header name to its field text; text is kept exactly as
    delivered, leading zeros included.
    """
    dec = decoded_lines(lines).withColumn("values", split_fields(F.col("text")))
    header = dec.where(F.col("line_no") == 1).select(
        F.col("file_path").alias("_hp"), header_names(F.col("values")).alias("header"))
    body = dec.where((F.col("line_no") > 1) & (F.col("text") != ""))
    j = body.join(header, body["file_path"] == F.col("_hp"))
    j = j.withColumn("table_name", table_of(F.col("file_path")))
    idx = F.sequence(F.lit(1), F.size("header"))
    j = j.withColumn("row", F.transform(idx, lambda i: F.try_element_at(F.col("values"), i)))
    numeric = F.coalesce(F.element_at(_numeric_columns(), F.col("table_name")), F.array().cast("array<string>"))

    def norm(v: Column, i: Column) -> Column:
        name = F.element_at(F.col("header"), i + 1)
        as_number = number_text(v)
        return F.when(F.array_contains(numeric, name) & as_number.isNotNull(), F.concat(F.lit("n:"), as_number)) \
            .otherwise(F.concat(F.lit("s:"), v))

    j = j.withColumn("_norm", F.transform(F.col("row"), norm))
    kept = j.groupBy("file_path", "_norm").agg(
        F.min_by(F.struct("line_no", "header", "row", "table_name"), F.col("line_no")).alias("_r"))
    return kept.select(
        "file_path", F.col("_r.line_no").alias("line_no"), drop_of(F.col("file_path")).alias("drop_date"),
        F.col("_r.table_name").alias("table_name"),
        F.map_from_arrays(F.col("_r.header"), F.col("_r.row")).alias("fields"))


def header_columns(lines: DataFrame) -> DataFrame:
    """Every header column of every file: ``(file_path, position, column_name, table_name, loaded)``."""
    dec = decoded_lines(lines).where(F.col("line_no") == 1)
    h = dec.select("file_path", F.posexplode(split_fields(F.col("text"))).alias("pos", "name"))
    loaded_pairs = []
    for name, spec in DETAIL_BY_NAME.items():
        loaded_pairs += [F.lit(name), F.array(*[F.lit(c) for c in spec.loaded_columns])]
    loaded = F.coalesce(F.element_at(F.create_map(*loaded_pairs), table_of(F.col("file_path"))),
                        F.array().cast("array<string>"))
    return h.select("file_path", (F.col("pos") + 1).cast("int").alias("position"),
                    F.lower("name").alias("column_name"), table_of(F.col("file_path")).alias("table_name"),
                    F.coalesce(F.array_contains(loaded, F.lower("name")), F.lit(False)).alias("loaded"))


STAGED_SCHEMA = T.StructType([
    T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
    T.StructField("drop_date", T.DateType()), T.StructField("table_name", T.StringType()),
    T.StructField("fields", T.MapType(T.StringType(), T.StringType())),
])
