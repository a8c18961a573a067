"""The layered Parquet warehouse: stage, ds (detail), dm (marts) and logs.

Storage rules:
* ``stage`` tables are all-string Parquet datasets appended file by file.
* ``ds`` tables are written as new versions in fresh folders. A versioned manifest names
  the version of each table; writing the next manifest publishes several tables at once,
  so a load changes all its tables or none (readers only ever follow a complete manifest).
  Keyed tables lie in buckets by the month of their key's date. A drop brings mostly recent
  dates, so an upsert rewrites a few buckets and the manifest goes on naming the others.
* ``dm`` marts are partitioned by ``on_date``; an upsert rewrites only the touched date
  partitions (dynamic partition overwrite) from a checkpointed merge.
* ``reset`` starts a new generation of empty tables under the same root and deletes nothing.
* ``logs.log_stg`` is append-only; each step appends its row when it ends, with the
  driver clock read before and after the step's action.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.schemas import (
    ALL_TABLES, DETAIL_TABLES, DS, LOG_STG, STAGE, STATUS_FAILURE, STATUS_SUCCESS, TableSpec,
)
from ledgerline.session import cut_lineage, fresh_folder
from ledgerline.sources import fs


# Months are dealt over this many buckets of a keyed detail table.
KEY_BUCKETS = 16


class TableExistsError(RuntimeError):
    """create-table-as target already exists."""


def merge_rows(target: DataFrame, source: DataFrame, keys: list[str], columns: list[str] | None = None) -> DataFrame:
    """MERGE semantics: every target row whose key the source holds takes the source's ``columns``
    (NULL included); other target rows stay; source rows with new keys are inserted with
    the other target columns NULL. Nothing is deleted. A key stored twice keeps both rows.
    """
    cols = target.columns
    columns = columns if columns is not None else [c for c in cols if c not in keys]
    src = source.select(*keys, *columns, F.lit(True).alias("_hit"))
    s = src.select(*[F.col(c).alias("_s_" + c) for c in src.columns])
    cond = None
    for k in keys:
        c = target[k].eqNullSafe(s["_s_" + k])
        cond = c if cond is None else cond & c
    j = target.join(s, cond, "left")
    updated = j.select(*[
        (F.when(F.col("_s__hit"), F.col("_s_" + c)).otherwise(F.col(c)) if c in columns else F.col(c)).alias(c)
        for c in cols])
    inserted = source.join(target.select(*keys), keys, "left_anti")
    inserted = inserted.select(*[
        (F.col(c) if c in keys or c in columns else F.lit(None)).cast(target.schema[c].dataType).alias(c)
        for c in cols])
    return updated.unionByName(inserted)


def bucket_of(spec: TableSpec) -> Column:
    """The bucket of a row of a keyed detail table."""
    day = next(c for c in spec.key if isinstance(spec.col(c).dtype, T.DateType))
    return F.pmod(12 * F.year(day) + F.month(day), F.lit(KEY_BUCKETS))


class Warehouse:
    """One warehouse rooted at a shared folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or fresh_folder(spark, "warehouse")).rstrip("/")
        self.generation = self.manifest()["generation"]

    # ---- paths and the detail-layer manifest ----
    def path(self, spec: TableSpec | str, schema_name: str | None = None) -> str:
        base = f"{self.root}/generation-{self.generation}" if self.generation else self.root
        if isinstance(spec, TableSpec):
            return f"{base}/{spec.schema_name}/{spec.name}"
        return f"{base}/{schema_name}/{spec}"

    def _manifest_dir(self) -> str:
        return f"{self.root}/{DS}/_manifest"

    def manifest(self) -> dict:
        names = [n for n in fs.list_names(self.spark, self._manifest_dir()) if n.endswith(".json")]
        if not names:
            return {"seq": 0, "generation": 0, "tables": {}, "published": []}
        return json.loads(fs.read_text(self.spark, f"{self._manifest_dir()}/{names[-1]}"))

    def manifests(self) -> list[dict]:
        """Every state of the detail layer since it was last empty, oldest first."""
        names = [n for n in fs.list_names(self.spark, self._manifest_dir()) if n.endswith(".json")]
        states = [json.loads(fs.read_text(self.spark, f"{self._manifest_dir()}/{name}")) for name in names]
        return [state for state in states if state["generation"] == self.generation]

    def publish(self, versions: dict, published: list | None = None) -> dict:
        """Atomically switch the named detail tables to new versions (one manifest file)."""
        m = self.manifest()
        return self._write_manifest({**m, "tables": {**m["tables"], **versions},
                                     "published": m["published"] + list(published or [])})

    def _write_manifest(self, m: dict) -> dict:
        m = {**m, "seq": m["seq"] + 1}
        fs.write_text_atomic(self.spark, f"{self._manifest_dir()}/{m['seq']:08d}.json", json.dumps(m))
        return m

    def reset(self) -> None:
        """Empty every table, the audit log and the list of loaded drops."""
        m = self.manifest()
        self.generation = m["generation"] + 1
        self._write_manifest({**m, "generation": self.generation, "tables": {}, "published": []})
        self.init()

    # ---- create / read ----
    def init(self) -> None:
        """Create every declared table empty (the form-101 table included) if not present."""
        for spec in ALL_TABLES:
            if spec.schema_name == DS:
                continue
            if not fs.exists(self.spark, self.path(spec)):
                self._empty(spec).write.mode("errorifexists").partitionBy(*spec.partition_by).parquet(self.path(spec))
        if not self.manifest()["tables"]:
            self.publish({spec.name: {} for spec in DETAIL_TABLES})

    def _empty(self, spec: TableSpec) -> DataFrame:
        return self.spark.createDataFrame([], spec.struct)

    def _new_version(self, spec: TableSpec) -> str:
        return f"{self.path(spec)}/v-{dt.datetime.now():%Y%m%d%H%M%S}-{uuid.uuid4().hex[:8]}"

    def read(self, spec: TableSpec, manifest: dict | None = None) -> DataFrame:
        """Read a stored table with its declared schema, a detail table also as an earlier ``manifest`` names it."""
        if spec.schema_name == DS:
            return self._read_detail((manifest or self.manifest())["tables"].get(spec.name), spec)
        p = self.path(spec)
        if not fs.exists(self.spark, p):
            return self._empty(spec)
        reader = self.spark.read.schema(spec.struct)
        if spec is LOG_STG:
            reader = reader.option("recursiveFileLookup", "true")
        return reader.parquet(p).select(*spec.names)

    # ---- sinks ----
    def stage_append(self, df: DataFrame, table: str) -> None:
        df.write.mode("append").parquet(self.path(table, STAGE))

    def _read_detail(self, version: str | dict | None, spec: TableSpec) -> DataFrame:
        """Rows of one folder, or of a keyed table's folders by bucket."""
        folders = sorted(version.values()) if isinstance(version, dict) else [version] if version else []
        if not folders:
            return self._empty(spec)
        return self.spark.read.schema(spec.struct).parquet(*folders).select(*spec.names)

    def write_detail_version(self, df: DataFrame, spec: TableSpec) -> str | dict[str, str]:
        """Write rows of a detail table to a fresh folder, keyed ones by bucket; invisible until published."""
        v = self._new_version(spec)
        df = df.select(*spec.names)
        if not spec.key:
            df.write.mode("errorifexists").parquet(v)
            return v
        df.withColumn("bucket", bucket_of(spec)).hint("rebalance", "bucket") \
            .write.mode("errorifexists").partitionBy("bucket").parquet(v)
        return {name: f"{v}/{name}" for name in fs.list_names(self.spark, v) if name.startswith("bucket=")}

    def upsert_detail(self, source: DataFrame, spec: TableSpec, columns: list[str]) -> dict[str, str]:
        """Merge ``source`` into a keyed detail table, writing only the buckets it touches; invisible until published."""
        current = self.manifest()["tables"].get(spec.name) or {}
        touched = {f"bucket={r[0]}" for r in source.select(bucket_of(spec)).distinct().collect()}
        old = self._read_detail({name: folder for name, folder in current.items() if name in touched}, spec)
        return {**current, **self.write_detail_version(merge_rows(old, source, list(spec.key), columns), spec)}

    def truncate_reload(self, df: DataFrame, spec: TableSpec) -> None:
        self.publish({spec.name: self.write_detail_version(df, spec)})

    def holds_data(self, spec: TableSpec) -> bool:
        return any(not name.startswith(("_", ".")) for name in fs.list_names(self.spark, self.path(spec)))

    def create_table_as(self, df: DataFrame, spec: TableSpec) -> None:
        """Store a query result as a new table; fails if the table already holds data."""
        p = self.path(spec)
        if self.holds_data(spec):
            raise TableExistsError(f"{spec.schema_name}.{spec.name} already exists")
        df.select(*spec.names).write.mode("overwrite").partitionBy(*spec.partition_by).parquet(p)

    def upsert_mart(self, source: DataFrame, spec: TableSpec, keys: list[str]) -> None:
        """Merge ``source`` into a date-partitioned mart, rewriting only the touched dates."""
        if not self.holds_data(spec):
            source.select(*spec.names).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
                .partitionBy(*spec.partition_by).parquet(self.path(spec))
            return
        src = cut_lineage(source.select(*spec.names))
        target = self.read(spec)
        touched = target.join(src.select("on_date").distinct(), "on_date", "left_semi")
        merged = cut_lineage(merge_rows(touched, src, keys))
        merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
            .partitionBy(*spec.partition_by).parquet(self.path(spec))

    def overwrite_mart(self, df: DataFrame, spec: TableSpec) -> None:
        """Replace a mart's whole content (the result is materialized first)."""
        out = cut_lineage(df.select(*spec.names))
        out.write.mode("overwrite").option("partitionOverwriteMode", "static") \
            .partitionBy(*spec.partition_by).parquet(self.path(spec))

    def replace_changed_days(self, df: DataFrame, spec: TableSpec) -> None:
        """Make a date-partitioned mart equal to ``df``, writing only the days whose rows differ."""
        new = cut_lineage(df.select(*spec.names))

        def digests(rows: DataFrame, name: str) -> DataFrame:
            total = F.sum(F.xxhash64(*spec.names).cast("decimal(38,0)"))
            return rows.groupBy("on_date").agg(F.struct(F.count("*"), total).alias(name))
        pairs = digests(self.read(spec), "old").join(digests(new, "new"), "on_date", "full")
        changed = pairs.where(~F.col("old").eqNullSafe(F.col("new"))).select("on_date", F.isnull("new").alias("gone")).collect()
        if any(day["gone"] for day in changed):
            new.write.mode("overwrite").option("partitionOverwriteMode", "static").partitionBy(*spec.partition_by).parquet(self.path(spec))
        elif changed:
            new.where(F.col("on_date").isin([day["on_date"] for day in changed])).write.mode("overwrite") \
                .option("partitionOverwriteMode", "dynamic").partitionBy(*spec.partition_by).parquet(self.path(spec))

    # ---- audit ----
    def log(self, start: dt.datetime, end: dt.datetime, table_name: str | None, schema_name: str | None,
            status: str, message: str | None = None) -> None:
        msg = None if message is None else str(message)[:255]
        row = [(start, table_name, schema_name, status, msg, end)]
        self.spark.createDataFrame(row, LOG_STG.struct).write.mode("append").parquet(self.path(LOG_STG))

    def log_rows(self, rows: list[tuple]) -> None:
        """Append audit rows given as ``(start, end, table_name, schema_name, status, message)``."""
        if rows:
            fixed = [(start, table, schema, status, None if msg is None else str(msg)[:255], end)
                     for start, end, table, schema, status, msg in rows]
            self.spark.createDataFrame(fixed, LOG_STG.struct).write.mode("append").parquet(self.path(LOG_STG))

    def log_rows_as(self, rows: list[tuple], name: str) -> None:
        """Write a batch of audit rows under a fixed name, replacing an earlier attempt's batch."""
        fixed = [(start, table, schema, status, None if msg is None else str(msg)[:255], end)
                 for start, end, table, schema, status, msg in rows]
        self.spark.createDataFrame(fixed, LOG_STG.struct).coalesce(1).write.mode("overwrite") \
            .parquet(f"{self.path(LOG_STG)}/{name}")

    def audit(self) -> DataFrame:
        return self.read(LOG_STG)

    @contextmanager
    def step(self, table_name: str, schema_name: str, message: str | None = None):
        """Run a step; append SUCCES with its times when it ends, or FAILURE and re-raise."""
        start = dt.datetime.now()
        try:
            yield
        except Exception as exc:
            self.log(start, dt.datetime.now(), table_name, schema_name, STATUS_FAILURE, f"{message or ''} {exc}".strip())
            raise
        self.log(start, dt.datetime.now(), table_name, schema_name, STATUS_SUCCESS, message)
