"""Exact copies found by composable polynomial fingerprints and confirmed chunk by chunk.

A text is cut into chunks. The fingerprint of bytes b0, b1, ... is the sum of bi * base**i modulo a prime, so a
chunk's own fingerprint times base**offset is its share of the text's: chunks are hashed side by side and added up,
however long the text is. Texts of one length and fingerprint are then compared chunk by chunk. Spark combines equal
chunks before the shuffle, so a text copied a billion times costs one row per task. Should two different texts share
a fingerprint, the search starts again with other bases; results never rest on the fingerprint alone.
"""

from __future__ import annotations

import random
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.operators.quality import has_rows
from ledgerline.session import cut_lineage

PRIME = (1 << 31) - 1
CHUNK = 1 << 16
# Bytes hashed at once: bounds the memory that a very long text takes.
BLOCK = 1 << 18
KEY = ["fingerprint", "n_bytes"]
# Slots of the bitmap that tells likely copies from other texts: 8 MB, in rows of 32,768 bits.
SLOTS = 1 << 26
# A group holding more than this share of all rows is joined from a broadcast table of at most 10,000 rows.
HOT_SHARE = 10_000


def bases_of(attempt: int) -> tuple[int, int]:
    """Two bases for the given attempt, the same on every run."""
    draw = random.Random(attempt)
    return draw.randrange(1 << 20, PRIME), draw.randrange(1 << 20, PRIME)


def powers(base: int, exponents: np.ndarray) -> np.ndarray:
    """``base ** exponents`` modulo the prime, by repeated squaring of all at once."""
    result, exponents = np.ones(len(exponents), np.uint64), exponents.astype(np.uint64)
    while exponents.any():
        result = np.where(exponents & np.uint64(1), result * np.uint64(base) % np.uint64(PRIME), result)
        base, exponents = base * base % PRIME, exponents >> np.uint64(1)
    return result


class Fingerprints:
    """Hashes many texts that lie one after another in a buffer."""

    def __init__(self, bases: tuple[int, int]):
        self.bases = bases
        self.tables = [powers(base, np.arange(BLOCK)) for base in bases]

    def chunk_hashes(self, data: np.ndarray, starts: np.ndarray, table: np.ndarray, base: int) -> np.ndarray:
        """The polynomial of each chunk of ``data``; ``starts`` are the places where chunks begin."""
        sums = np.add.reduceat(data * table[:len(data)], starts) % np.uint64(PRIME)
        return sums * powers(pow(base, -1, PRIME), starts) % np.uint64(PRIME)

    def of_texts(self, data: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """One 62-bit fingerprint per text; text ``i`` lies in ``data`` from ``ends[i]`` to ``ends[i + 1]``."""
        starts, owner, offsets = chunks(ends)
        edges = np.append(starts, ends[-1])
        result = np.zeros(len(ends) - 1, np.uint64)
        hashes = np.empty((len(self.bases), len(starts)), np.uint64)
        low = 0
        while low < len(starts):
            high = max(low + 1, int(np.searchsorted(edges, edges[low] + BLOCK, "right")) - 1)
            block = data[edges[low]:edges[high]].astype(np.uint64)
            for row, base, table in zip(hashes, self.bases, self.tables):
                row[low:high] = self.chunk_hashes(block, starts[low:high] - edges[low], table, base)
            low = high
        for row, base in zip(hashes, self.bases):
            total = np.zeros(len(result), np.uint64)
            np.add.at(total, owner, row * powers(base, offsets) % np.uint64(PRIME))
            result = (result << np.uint64(31)) | total % np.uint64(PRIME)
        return result.astype(np.int64)


def chunks(ends: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Where the chunks of neighbouring texts start, the text of each and its offset there. An empty text has none."""
    counts = -(-np.diff(ends) // CHUNK)
    owner = np.repeat(np.arange(len(counts)), counts)
    offsets = (np.arange(len(owner)) - (np.cumsum(counts) - counts)[owner]) * CHUNK
    return ends[:-1][owner] + offsets, owner, offsets


def _buffer(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a text column and the places where its texts begin and end."""
    column = column.cast(pa.large_binary()).fill_null(b"")
    _, places, data = column.buffers()
    ends = np.frombuffer(places, np.int64)[column.offset:column.offset + len(column) + 1] if len(column) else np.zeros(1, np.int64)
    return (np.frombuffer(data, np.uint8) if data else np.empty(0, np.uint8)), ends


def fingerprinted(docs: DataFrame, carried: list[str], bases: tuple[int, int]) -> DataFrame:
    """The ``carried`` columns of every row with its text's ``fingerprint`` and ``n_bytes``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprints(bases)
        for batch in batches:
            data, ends = _buffer(batch.column(0))
            columns = [*batch.columns[1:], pa.array(prints.of_texts(data, ends)), pa.array(np.diff(ends))]
            yield pa.RecordBatch.from_arrays(columns, [*carried, *KEY])

    kept = docs.select("text", *carried)
    fields = "".join(f"`{f.name}` {f.dataType.simpleString()}, " for f in kept.schema.fields[1:])
    return kept.mapInArrow(run, f"{fields}fingerprint long, n_bytes long")


def repeated_slots(groups: DataFrame) -> np.ndarray:
    """A bitmap of fixed size whose bit ``fingerprint % SLOTS`` is set for every group of two or more texts."""
    slot = F.col("fingerprint") % SLOTS + 1
    rows = (groups.where((F.col("group_size") > 1) & (F.col("n_bytes") > 0))
            .groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    bitmap = np.zeros((SLOTS >> 15, 1 << 12), np.uint8)
    for row in rows:
        bitmap[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    return bitmap.ravel()


def text_chunks(docs: DataFrame, bases: tuple[int, int], wanted: np.ndarray) -> DataFrame:
    """The chunks ``(fingerprint, n_bytes, place, chunk)`` of every text whose slot is set in ``wanted``."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        prints = Fingerprints(bases)
        for batch in batches:
            data, ends = _buffer(batch.column(0))
            starts, owner, offsets = chunks(ends)
            places = pa.py_buffer(np.append(starts, ends[-1]).astype(np.int64))
            pieces = pa.Array.from_buffers(pa.large_binary(), len(starts), [None, places, pa.py_buffer(data)])
            found = prints.of_texts(data, ends)[owner]
            columns = [pa.array(found), pa.array(np.diff(ends)[owner]), pa.array(offsets), pieces]
            slot = found % SLOTS
            rows = pa.RecordBatch.from_arrays(columns, [*KEY, "place", "chunk"]).filter(pa.array((wanted[slot >> 3] >> (slot & 7) & 1) > 0))
            yield rows.set_column(3, "chunk", rows.column(3).cast(pa.binary()))

    return docs.select("text").mapInArrow(run, "fingerprint long, n_bytes long, place long, chunk binary")


def differ(docs: DataFrame, groups: DataFrame, bases: tuple[int, int]) -> bool:
    """Whether any of the ``groups`` (fingerprint and length) holds texts that are not equal byte for byte.

    Only texts that seem to have a copy leave their task, and equal chunks are combined before they do.
    """
    contents = text_chunks(docs, bases, repeated_slots(groups)).groupBy(*KEY, "place", "chunk").count()
    return has_rows(contents.groupBy(*KEY, "place").agg(F.count("*").alias("contents")).where(F.col("contents") > 1))


def copy_groups(docs: DataFrame, carried: list[str] | None = None) -> DataFrame:
    """Every row of ``docs`` with the group of equal texts it belongs to.

    Returns ``doc_id``, the ``carried`` columns, ``keep_id`` (the largest doc_id of the group), ``group_size`` (its
    rows) and ``kept``, true for the row that stays. A null text counts as empty. Repeated rows of the largest id
    all stay, as they are one document; a group without ids has a null ``keep_id`` and keeps all its rows.
    """
    carried = ["doc_id", *(carried or [])]
    attempt, confirmed = 0, False
    while not confirmed:
        bases = bases_of(attempt)
        prints = cut_lineage(fingerprinted(docs, carried, bases), "text-fingerprints")
        groups = cut_lineage(prints.groupBy(*KEY).agg(F.max("doc_id").alias("keep_id"), F.count("*").alias("group_size")),
                             "text-groups")
        confirmed = not differ(docs, groups, bases)
        attempt += 1
    hot = groups.where(F.col("group_size") > prints.count() / HOT_SHARE)
    others = groups.join(F.broadcast(hot.select(*KEY)), KEY, "left_anti")
    in_hot = prints.join(F.broadcast(hot), KEY)
    in_others = prints.join(F.broadcast(hot.select(*KEY)), KEY, "left_anti").join(others, KEY)
    return in_hot.unionByName(in_others).select(
        *carried, "keep_id", "group_size", F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"))
