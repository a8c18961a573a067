"""SimHash near-duplicate groups found with deletion-variant signatures.

Two 64-bit fingerprints that differ in at most four bits, cut into three segments, agree on at least one
segment up to a single bit. Each fingerprint is therefore indexed under every segment with one bit left out:
64 keys in all, 20 or 21 bits each. An equality join on the keys meets every linked pair, and the join
condition verifies the whole distance, so only true links leave the join.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.llm.components import connected_components
from ledgerline.session import cut_lineage

SHINGLE_WORDS = 4
MAX_BITS = 4
SEED = 42
SEGMENTS = ((0, 21), (21, 42), (42, 64))
# Shingles hashed at once: bounds the memory one very long text takes.
BLOCK = 1 << 18


def simhash(text: bytes, size: int = SHINGLE_WORDS) -> int:
    """The 64-bit SimHash of a UTF-8 text over its lower-cased word shingles; 0 without words.

    Words are runs of bytes other than ASCII white space, and only A-Z are lowered. A text of fewer than
    ``size`` words is one shingle. A bit is set if it is set in over half of the shingle hashes.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = ends - lengths
    size = min(size, len(words))
    starts, ends = starts[:len(words) - size + 1].tolist(), ends[size - 1:].tolist()
    digest, ones = xxhash.xxh64_intdigest, np.zeros(64, np.int64)
    for at in range(0, len(starts), BLOCK):
        spans = zip(starts[at:at + BLOCK], ends[at:at + BLOCK])
        hashes = np.array([digest(joined[a:b], SEED) for a, b in spans], np.uint64)
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(starts), bitorder="little").view(np.uint64)[0])


def fingerprinted(docs: DataFrame, size: int = SHINGLE_WORDS) -> DataFrame:
    """``doc_id``, ``text_key`` (a hash of the text) and ``fp``, the SimHash as a signed 64-bit integer.

    A null text counts as empty.
    """
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column(2).cast(pa.binary())
            prints = np.fromiter((simhash(t.as_py() or b"", size) for t in texts), np.uint64, len(texts))
            columns = [batch.column(0), batch.column(1), pa.array(prints.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "text_key", "fp"])

    rows = docs.select(F.col("doc_id").cast("long"), F.xxhash64("text").alias("text_key"), "text")
    return rows.mapInArrow(run, "doc_id long, text_key long, fp long")


def links(prints: DataFrame, max_bits: int = MAX_BITS) -> DataFrame:
    """Pairs ``(a, b)`` of distinct fingerprints in column ``fp`` that differ in at most ``max_bits`` bits.

    Three segments serve distances up to five bits: beyond that no segment need agree up to one bit. The index
    holds 64 rows per fingerprint, which Spark's size estimate does not see, so the join is told to shuffle it.
    """
    if not 0 <= max_bits <= 5:
        raise ValueError("three segments cover a distance of at most 5 bits")
    keys = []
    for low, high in SEGMENTS:
        segment = (1 << high) - (1 << low)
        for bit in range(low, high):
            mask = segment & ~(1 << bit)
            mask -= (mask >> 63) << 64
            kept = F.shiftrightunsigned(F.col("fp").bitwiseAND(F.lit(mask).cast("long")), low)
            keys.append(kept.bitwiseOR(F.lit(bit << 32).cast("long")))
    index = prints.select("fp", F.explode(F.array(*keys)).alias("key"))
    a, b = index.alias("a").hint("merge"), index.alias("b")
    apart = F.col("a.fp").bitwiseXOR(F.col("b.fp"))
    # A segment that agrees in full is met under each of its bits; it counts under the first one only.
    once = F.expr("(shiftrightunsigned(a.fp ^ b.fp, cast(a.key >> 32 as int)) & 1L) = 1L"
                  f" OR (a.key >> 32) IN ({', '.join(str(low) for low, _ in SEGMENTS)})")
    met = (F.col("a.key") == F.col("b.key")) & (F.col("a.fp") < F.col("b.fp")) & (F.bit_count(apart) <= max_bits) & once
    return a.join(b, met).select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b"))


def near_duplicate_groups(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``fp``, ``component_id``, ``text_key`` and ``root``.

    ``component_id`` is the smallest doc_id of the group and ``root`` its smallest fingerprint. Documents with
    equal fingerprints are one node, so copies add no pairs however many there are. Texts without words
    (empty, null or blank) share fingerprint 0 and are linked like any other. Repeated rows are kept; a group
    whose ids are all null has a null ``component_id``. All tables joined here grow with the documents, so they are
    shuffled: as files they look small enough to pass through the driver, but are several times larger in memory.
    """
    prints = cut_lineage(fingerprinted(docs, size), "fingerprints")
    nodes = prints.groupBy("fp").agg(F.min("doc_id").alias("first"))
    roots = connected_components(links(nodes.select("fp"), max_bits))
    placed = (nodes.join(roots.withColumnRenamed("node", "fp").hint("merge"), "fp", "left")
              .select("fp", "first", F.coalesce("root", "fp").alias("root")))
    lowest = placed.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = placed.join(lowest.hint("merge"), "root").select("fp", "component_id", "root")
    return prints.join(groups.hint("merge"), "fp").select("doc_id", "fp", "component_id", "text_key", "root")


def one_per_group(docs: DataFrame, size: int = SHINGLE_WORDS, max_bits: int = MAX_BITS) -> DataFrame:
    """``docs`` with one row of every near-duplicate group: that of its smallest doc_id, null ids last."""
    groups = near_duplicate_groups(docs, size, max_bits)
    first = F.min(F.struct(F.isnull("doc_id").alias("unnamed"), "doc_id", "text_key")).alias("first")
    keep = groups.groupBy("root").agg(first).select("first.doc_id", "first.text_key")
    # A name that no column of the documents has.
    key = "text_key" + "_" * max(map(len, docs.columns))
    keyed = docs.withColumn(key, F.xxhash64("text"))
    same = keyed["doc_id"].cast("long").eqNullSafe(keep["doc_id"]) & (keyed[key] == keep["text_key"])
    return keyed.join(keep, same, "left_semi").dropDuplicates(["doc_id", key]).drop(key)
