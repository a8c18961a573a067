"""Continuous ingest of delivered extract lines.

Lines arrive in any order and batches. A file can only be decoded once all its lines
are known (one invalid line turns the whole file to cp1252), so each micro-batch is
first stored under its batch id (a replay overwrites the same folder). When the stream
is drained, every stored file not yet staged is decoded, split and deduplicated by the
batch rules and appended to the stage table in one committed write. Each staged record
carries the number of lines its file had by then. A file whose further lines arrive later
is staged anew with all its lines, and readers see only its most complete staging.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ledgerline.session import cut_lineage
from ledgerline.sources import fs
from ledgerline.sources.extracts import STAGED_SCHEMA, staged_records

LINES_SCHEMA = T.StructType([T.StructField("file_path", T.StringType()), T.StructField("line_no", T.LongType()),
                             T.StructField("raw", T.BinaryType())])
FILE_LINES = T.StructField("file_lines", T.LongType())


class ExtractStream:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.lines = f"{root}/stream/lines"
        self.staged = f"{root}/stage/records"

    def handle(self, batch: DataFrame, batch_id: int) -> None:
        batch.select("file_path", "line_no", "raw").write.mode("overwrite").parquet(f"{self.lines}/batch_id={batch_id}")

    def staged_records(self) -> DataFrame:
        if not fs.exists(self.spark, self.staged):
            return self.spark.createDataFrame([], T.StructType([*STAGED_SCHEMA, FILE_LINES]))
        staged = self.spark.read.schema(T.StructType([*STAGED_SCHEMA, FILE_LINES])).parquet(self.staged)
        newest = staged.groupBy("file_path").agg(F.max("file_lines").alias("file_lines"))
        return staged.join(newest, ["file_path", "file_lines"], "left_semi")

    def finalize(self) -> DataFrame:
        """Stage every stored file that is new or has grown; returns all staged records."""
        if fs.exists(self.spark, self.lines):
            lines = self.spark.read.parquet(self.lines).select("file_path", "line_no", "raw") \
                .dropDuplicates(["file_path", "line_no"])
            done = self.staged_records().select("file_path", "file_lines").distinct()
            sizes = lines.groupBy("file_path").agg(F.count("*").alias("file_lines"))
            grown = cut_lineage(sizes.join(done, ["file_path", "file_lines"], "left_anti"), "grown-files")
            fresh = lines.join(grown, "file_path", "left_semi")
            staged_records(fresh).join(grown, "file_path").write.mode("append").partitionBy("table_name").parquet(self.staged)
        return self.staged_records().select("file_path", "line_no", "drop_date", "table_name", "fields")


def run_extract_stream(spark: SparkSession, source_dir: str, state: ExtractStream, checkpoint: str,
                       max_files_per_trigger: int = 1, max_batches: int | None = None) -> bool:
    """Consume the line files under ``source_dir``; True when the stream was drained."""
    from ledgerline.streaming.marts import StopStream
    stream = spark.readStream.schema(LINES_SCHEMA).option("maxFilesPerTrigger", max_files_per_trigger).parquet(source_dir)
    seen = {"n": 0}

    def handler(batch: DataFrame, batch_id: int) -> None:
        if max_batches is not None and seen["n"] >= max_batches:
            raise StopStream()
        state.handle(batch, batch_id)
        seen["n"] += 1

    query = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint) \
        .trigger(availableNow=True).start()
    try:
        query.awaitTermination()
    except Exception as exc:
        if "StopStream" in str(exc):
            return False
        raise
    return True
