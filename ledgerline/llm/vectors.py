"""Embedding vectors as whole numbers, and sums over them that every task computes for its own rows."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Within this bound squared distances of thousands of components are exact in 64-bit integers.
LARGEST = 1 << 26


def scaled_vectors(table: DataFrame, scale: int, size: int | None = None, id_column: str = "vec_id",
                   vector: str = "embedding") -> DataFrame:
    """``(vec_id, x)`` with every component turned into ``floor(scale * component)``.

    Rows whose vector is null, or holds a null, an infinite or a NaN component, are left out, and with ``size``
    also those of another length. Repeated rows and null ids are kept.
    """
    usable = F.forall(vector, lambda c: F.abs(c) < float("inf"))
    if size is not None:
        usable = usable & (F.size(vector) == size)
    whole = F.transform(vector, lambda c: F.floor(c.cast("double") * scale).cast("int"))
    return table.where(usable).select(F.col(id_column).alias("vec_id"), whole.alias("x"))


def matrix(column: pa.Array, size: int) -> np.ndarray:
    """The vectors of an Arrow list column as rows of 64-bit integers."""
    points = column.flatten().to_numpy(zero_copy_only=False).astype(np.int64).reshape(len(column), size)
    if points.size and max(-int(points.min()), int(points.max())) > LARGEST:
        raise ValueError(f"scaled components beyond {LARGEST} cannot be compared exactly")
    return points


def summed(partials: DataFrame, keys: list[str], values: str) -> DataFrame:
    """Add up the arrays that tasks report in ``values``, element by element: ``(*keys, pos, total)``."""
    return (partials.select(*keys, F.posexplode(values).alias("pos", "value"))
            .groupBy(*keys, "pos").agg(F.sum("value").alias("total")))


def component_sums(vectors: DataFrame, size: int) -> list[int]:
    """The exact sum of every component of column ``x``, followed by the number of rows."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(size + 1, np.int64)
        for batch in batches:
            points = matrix(batch.column(0), size)
            total += [*points.sum(0), len(points)]
        yield pa.RecordBatch.from_arrays([pa.array([total.tolist()])], ["sums"])

    rows = summed(vectors.select("x").mapInArrow(run, "sums array<long>"), [], "sums").collect()
    return [row["total"] for row in sorted(rows, key=lambda row: row["pos"])]
