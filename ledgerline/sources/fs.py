"""File-system helpers over the Hadoop FileSystem API, so the same code runs on local disk,
HDFS or an object store."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p, jvm


def exists(spark: SparkSession, path: str) -> bool:
    fs, p, _ = _fs(spark, path)
    return bool(fs.exists(p))


def list_names(spark: SparkSession, path: str) -> list[str]:
    """Names of the entries directly under ``path`` (empty when it does not exist)."""
    fs, p, _ = _fs(spark, path)
    if not fs.exists(p):
        return []
    return sorted(str(s.getPath().getName()) for s in fs.listStatus(p))


def write_text_atomic(spark: SparkSession, path: str, text: str) -> None:
    """Write a small text file under a temporary name, then rename it into place.

    The final name must be new, so a reader sees either no file or the whole file.
    """
    fs, p, jvm = _fs(spark, path)
    tmp = jvm.org.apache.hadoop.fs.Path(f"{path}.tmp-{uuid.uuid4().hex}")
    out = fs.create(tmp, False)
    out.write(bytearray(text.encode("utf-8")))
    out.close()
    if not fs.rename(tmp, p):
        fs.delete(tmp, False)
        raise IOError(f"could not publish {path}")


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file, creating the folders above ``target``; an existing target is an error."""
    fs, p, jvm = _fs(spark, target)
    fs.mkdirs(p.getParent())
    if fs.exists(p) or not fs.rename(jvm.org.apache.hadoop.fs.Path(source), p):
        raise IOError(f"could not move {source} to {target}")


def read_text(spark: SparkSession, path: str) -> str:
    fs, p, jvm = _fs(spark, path)
    stream = fs.open(p)
    try:
        reader = jvm.java.io.BufferedReader(jvm.java.io.InputStreamReader(stream, "UTF-8"))
        lines = []
        line = reader.readLine()
        while line is not None:
            lines.append(line)
            line = reader.readLine()
        return "\n".join(lines)
    finally:
        stream.close()


def delete_own(spark: SparkSession, path: str) -> None:
    """Remove a folder this run created itself (never a path from the caller or the data)."""
    fs, p, _ = _fs(spark, path)
    if fs.exists(p):
        fs.delete(p, True)
