"""Removal of byte strings that an earlier document has, by a depth-limited radix sort of suffixes.

Suffixes are sorted only through the first ``LENGTH`` bytes, most significant digit first, and groups that
hold one document leave after each pass. The first digit is read at an anchor: the 24-byte string with the
smallest hash in the window. Equal windows have equal anchors, so neighbouring windows with one anchor travel
as one row. The second digit is the whole stretch of such a row, which settles long repeats; only windows of
the stretches that still differ are sorted one by one, and travel together under their anchor. The groups that are equal at full depth are exactly the
repeated windows. Digits are 64-bit hashes of the bytes.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage

LENGTH = 50
ANCHOR = 24
GRAMS = LENGTH - ANCHOR + 1
# Bytes sorted at once by one task. Longer texts are taken in overlapping parts, which changes no result.
BLOCK = 1 << 20
MIX = np.uint64(0x9E3779B97F4A7C15)
ODD = 0xD6E8FEB86659FD93
# Ids from here on stand for rows without one.
LAST_ID = (1 << 63) - 1 - (1 << 40)


def _mixed(words: np.ndarray) -> np.ndarray:
    words = (words ^ (words >> np.uint64(29))) * MIX
    return words ^ (words >> np.uint64(32))


def _powers(base: int) -> np.ndarray:
    powers = np.full(BLOCK + LENGTH, base, np.uint64)
    powers[0] = 1
    return np.cumprod(powers)


class _Hashes:
    """Hashes of any stretch of a text from running sums over its 8-byte words."""

    up, down = _powers(ODD), _powers(pow(ODD, -1, 1 << 64))

    def __init__(self, data: bytes) -> None:
        words = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        self.words = _mixed(words)
        self.sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(self.words * self.up[:len(words)])))

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        whole = (self.sums[ends - 7] - self.sums[starts]) * self.down[starts]
        return _mixed(whole ^ (ends - starts).astype(np.uint64)).view(np.int64)


def _blocks(data: bytes) -> Iterator[tuple[int, bytes]]:
    for at in range(0, len(data) - LENGTH + 1, BLOCK):
        yield at, data[at:at + BLOCK + LENGTH - 1]


def _stretches(data: bytes) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]]:
    """``(anchor hash, stretch hash, first window, windows)`` of each run of windows with one anchor."""
    for at, block in _blocks(data):
        hashes = _Hashes(block)
        grams = _mixed(hashes.words[:-16] + hashes.words[8:-8] * np.uint64(3) + hashes.words[16:] * np.uint64(5))
        least = (grams & np.uint64(0xFFFFFFFF00000000)) | np.arange(len(grams), dtype=np.uint64)
        width = 1
        while 2 * width <= GRAMS:
            least, width = np.minimum(least[:-width], least[width:]), 2 * width
        least = np.minimum(least[:len(least) - (GRAMS - width)], least[GRAMS - width:])
        anchors = (least & np.uint64(0xFFFFFFFF)).astype(np.int64)
        starts = np.concatenate(([0], np.flatnonzero(np.diff(anchors)) + 1))
        sizes = np.diff(np.append(starts, len(anchors)))
        yield grams[anchors[starts]].view(np.int64), hashes.of(starts, starts + sizes + LENGTH - 1), at + starts, sizes


def _keyed(docs: DataFrame) -> DataFrame:
    """Documents with an id and a key that tells rows of one id apart.

    Any number of rows may lack an id: theirs starts at ``LAST_ID`` and holds the upper part of the text's hash.
    """
    digest = F.xxhash64("text")
    return docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID) + F.shiftrightunsigned(digest, 24)).alias("doc"),
                       digest.bitwiseAND(F.lit((1 << 24) - 1)).alias("key"), "text")


def _rank(doc: str = "doc") -> Column:
    """What documents are compared by: all rows without an id are equal and come last."""
    return F.least(doc, F.lit(LAST_ID))


def _packed(key: int, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Row key, first window and number of windows (up to 64) in one integer."""
    return (key << 38) | (starts << 6) | (sizes - 1)


def _rows(names: list[str], parts: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([pa.array(np.concatenate(c) if c else [], pa.int64()) for c in list(zip(*parts)) or [[]] * len(names)], names)


def _find_stretches(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts = []
        for doc, key, text in zip(*batch.columns):
            for anchors, stretches, starts, sizes in _stretches((text.as_py() or "").encode()):
                parts.append((anchors, stretches, np.full(len(starts), doc.as_py()), _packed(key.as_py(), starts, sizes)))
        yield _rows(["anchor", "stretch", "doc", "place"], parts)


def _find_windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        parts, hashes, counts = [], [np.empty(0, np.int64)], [np.zeros(1, np.int64)]
        for doc, text, open_ in zip(*batch.columns):
            data = text.as_py().encode()
            places, first = np.unique(open_.values.field("place").to_numpy(), return_index=True)
            anchors = open_.values.field("anchor").to_numpy()[first]
            starts, sizes = (places >> 6) & 0xFFFFFFFF, (places & 63) + 1
            for at, block in _blocks(data):
                own = (starts >= at) & (starts < at + BLOCK)
                if own.any():
                    count = sizes[own]
                    windows = np.repeat(starts[own] - at - np.cumsum(count) + count, count) + np.arange(count.sum())
                    hashes.append(_Hashes(block).of(windows, windows + LENGTH))
                    counts.append(count)
                    parts.append((anchors[own], np.full(len(count), doc.as_py()), places[own]))
        rows = _rows(["anchor", "doc", "place"], parts)
        ends = np.cumsum(np.concatenate(counts)).astype(np.int32)
        yield rows.append_column("windows", pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(hashes))))


def repeated_places(docs: DataFrame) -> DataFrame:
    """``(doc, key, places)``: for each document, the packed runs of windows that an earlier document has too."""
    texts = _keyed(docs)
    by_anchor, by_stretch = Window.partitionBy("anchor"), Window.partitionBy("anchor", "stretch")
    stretches = texts.mapInArrow(_find_stretches, "anchor long, stretch long, doc long, place long")
    shared = (stretches.withColumn("several", F.min(_rank()).over(by_anchor) < F.max(_rank()).over(by_anchor))
              .withColumn("differ", F.min("stretch").over(by_anchor) < F.max("stretch").over(by_anchor)).where("several")
              .withColumn("repeated", F.min(_rank()).over(by_stretch) < _rank()).where("repeated OR differ"))
    shared = cut_lineage(shared.select("anchor", "doc", "place", "repeated"), "stretches")
    key = F.shiftrightunsigned("place", 38).alias("key")
    open_ = shared.where("NOT repeated").groupBy("doc", key).agg(F.collect_list(F.struct("anchor", "place")).alias("open"))
    # Equal windows have equal anchors, so they meet before each gets a row of its own.
    windows = (texts.join(open_, ["doc", "key"]).select("doc", "text", "open")
               .mapInArrow(_find_windows, "anchor long, doc long, place long, windows array<long>").repartition("anchor")
               .select("anchor", "doc", "place", F.posexplode("windows").alias("nth", "window")))
    later = windows.withColumn("first", F.min(_rank()).over(Window.partitionBy("anchor", "window"))).where(F.col("first") < _rank())
    one = F.expr("(place & -64L) + shiftleft(cast(nth AS long), 6)").alias("place")
    found = shared.where("repeated").select("doc", "place").unionByName(later.select("doc", one))
    return found.groupBy("doc", key).agg(F.collect_list("place").alias("places"))


def remove_repeated(docs: DataFrame) -> DataFrame:
    """Every row's ``doc_id``, ``n_bytes``, ``n_removed``, ``n_spans`` and the bytes it ``kept``.

    A byte goes if a 50-byte string that covers it also starts in a document with a smaller doc_id. Texts are
    taken as UTF-8, a null text is empty, and a null doc_id counts as larger than any other. Rows that share a
    doc_id never shorten each other. What is kept may cut a character in two, so it is binary.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, places in zip(batch.column(1), batch.column(2)):
                data = (text.as_py() or "").encode()
                if not places.is_valid:
                    rows.append((len(data), 0, 0, data))
                    continue
                packed = places.values.to_numpy()
                starts = (packed >> 6) & 0xFFFFFFFF
                steps = np.zeros(len(data) + 1, np.int64)
                np.add.at(steps, starts, 1)
                np.add.at(steps, starts + (packed & 63) + LENGTH, -1)
                gone = np.cumsum(steps[:-1]) > 0
                spans = int(gone[0]) + int(np.count_nonzero(gone[1:] & ~gone[:-1]))
                rows.append((len(data), int(gone.sum()), spans, np.frombuffer(data, np.uint8)[~gone].tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array(c, k) for c, k in zip(list(zip(*rows)) or [[]] * 4, kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    rows = _keyed(docs).join(repeated_places(docs), ["doc", "key"], "left")
    named = rows.select(F.when(F.col("doc") < LAST_ID, F.col("doc")).alias("doc_id"), "text", "places")
    return named.mapInArrow(run, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
