"""Toxicity scores learned from confirmed toxic documents and unlabelled text.

Documents without a toxic label are not proof of clean text, so the classifier minimises the non-negative
positive-unlabelled risk (Kiryo et al., 2017): the unlabelled loss, less the share that toxic documents are
known to add to it, never below zero. Only the toxic share of the labelled documents is taken as known.

Words are counted in all documents, whatever their number. The classifier itself is fitted to a bounded sample: it
learns what a word's counts are worth, which also gives weight to words that the sample lacks, and adjusts the
words that it has.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import cut_lineage

WORD = re.compile(r"\w+")
STEM = 4
# Words and stems are told apart by this many hash values, so counts and weights have a fixed size.
BUCKETS = 1 << 20
# Bounds of the sample that the classifier is fitted to.
TOXIC_SAMPLE = 5_000
UNLABELLED_SAMPLE = 20_000
# A word is telling if it occurs in this many toxic texts, and surely more often there by this power of e.
LEAST_DOCUMENTS = 5
LEAST_EVIDENCE = 0.7
# Slots of the bitmap that tells which documents may have a wanted id: 8 MB, in rows of 32,768 bits.
ID_SLOTS = 1 << 26
# Words remembered by one Python worker before it starts afresh.
KNOWN_WORDS = 300_000


class Features(dict):
    """The hash values of words and of their first letters, as far as they are ``wanted``; remembers the words it met."""

    def __init__(self, wanted: np.ndarray | None = None) -> None:
        super().__init__()
        self.wanted = wanted

    def __missing__(self, word: str) -> tuple[int, ...]:
        both = (xxhash.xxh64_intdigest(feature.encode()) % BUCKETS for feature in (word, word[:STEM] + "*"))
        self[word] = found = tuple(value for value in both if self.wanted is None or self.wanted[value])
        return found

    def of(self, text: str) -> list[int]:
        """The sorted features of a text, each once."""
        if len(self) > KNOWN_WORDS:
            self.clear()
        return sorted(set().union(*map(self.__getitem__, set(WORD.findall(text.lower())))))


@dataclass(frozen=True)
class ToxicityModel:
    """A linear score over the presence of words and word stems, with a weight for each hash value."""
    weights: np.ndarray
    bias: float

    def score(self, text: str, features: Features | None = None) -> float:
        # Features that have met no word yet are empty, and thus false.
        present = (Features(self.weights != 0) if features is None else features).of(text)
        return float(1 / (1 + np.exp(-np.clip(self.bias + self.weights[present].sum(), -50, 50))))


def fit_non_negative(toxic: list[list[int]], unlabelled: list[list[int]], evidence: np.ndarray, prior: float,
                     steps: int = 600, rate: float = 0.05, decay: float = 1e-4) -> ToxicityModel:
    """A linear classifier under the non-negative positive-unlabelled risk with sigmoid loss.

    Documents are lists of features. A feature weighs its ``evidence`` times a factor that all features share, and
    those of the given documents each have a correction.
    """
    n, m = len(toxic), len(unlabelled)
    both = toxic + unlabelled
    rows = np.repeat(np.arange(n + m), [len(found) for found in both])
    seen, columns = np.unique(np.array([f for found in both for f in found], np.int64), return_inverse=True)
    own = evidence[seen]
    # Corrections, the shared factor and the bias.
    learned = np.zeros(len(seen) + 2)
    pull = decay * np.append(np.ones(len(seen)), [0, 10])
    mean, square = np.zeros_like(learned), np.zeros_like(learned)

    def margins() -> np.ndarray:
        return np.bincount(rows, (learned[:-2] + learned[-2] * own)[columns], n + m)

    for step in range(1, steps + 1):
        chance = 1 / (1 + np.exp(-np.clip(margins() + learned[-1], -50, 50)))
        bend = chance * (1 - chance)
        excess = chance[n:].mean() - prior * chance[:n].mean()
        # Slope of the loss by margin. Below zero the clean part has been overfitted: step back on it alone.
        clean = np.concatenate([-prior * bend[:n] / n, bend[n:] / m])
        slope = -clean if excess < 0 else clean - np.concatenate([prior * bend[:n] / n, np.zeros(m)])
        by_feature = np.bincount(columns, slope[rows], len(seen))
        gradient = np.concatenate([by_feature, [by_feature @ own, slope.sum()]]) + pull * learned
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient ** 2
        learned -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    weights = learned[-2] * evidence
    weights[seen] += learned[:-2]
    final = margins()
    return ToxicityModel(weights, float(-_threshold(np.sort(final[:n]), np.sort(final[n:]), prior)))


def _threshold(toxic: np.ndarray, unlabelled: np.ndarray, prior: float) -> float:
    """The cut between sorted margins with the least estimated error, in the middle of the widest such gap."""
    margins = np.unique(np.concatenate([toxic, unlabelled]))
    if len(margins) < 2:
        return float(margins[0]) + 1
    cuts, gaps = (margins[1:] + margins[:-1]) / 2, np.diff(margins)
    missed = prior * np.searchsorted(toxic, cuts) / len(toxic)
    flagged = 1 - np.searchsorted(unlabelled, cuts) / len(unlabelled)
    error = missed + np.maximum(0, flagged - (prior - missed))
    # Errors closer than the standard error of the toxic share are not told apart by a sample.
    alike = np.sqrt(prior * (1 - prior) / len(unlabelled))
    return float(cuts[np.argmax(np.where(error <= error.min() + alike, gaps, 0))])


def _document_counts(texts: DataFrame) -> DataFrame:
    """``feature`` and ``n``, the number of rows of column ``text`` that have it; feature -1 counts all rows."""
    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features, counts, rows = Features(), np.zeros(BUCKETS, np.int64), 0
        for batch in batches:
            rows += batch.num_rows
            for text in batch.column(0):
                counts[features.of(text.as_py() or "")] += 1
        seen = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(np.append(seen, -1)), pa.array(np.append(counts[seen], rows))], ["feature", "n"])

    return texts.select("text").mapInArrow(run, "feature long, n long").groupBy("feature").agg(F.sum("n").alias("n"))


def likely_named(docs: DataFrame, ids: DataFrame) -> DataFrame:
    """``doc_id`` and ``text`` of the documents whose id is in ``ids``, and of few others.

    A bitmap of hashed ids, of fixed size, is held against every document, so that a join with ``ids`` afterwards
    moves few texts that it then drops.
    """
    slot = F.pmod(F.xxhash64("doc_id"), F.lit(ID_SLOTS)) + 1
    rows = (ids.groupBy(F.bitmap_bucket_number(slot).alias("bucket"))
            .agg(F.bitmap_construct_agg(F.bitmap_bit_position(slot)).alias("bits")).collect())
    bitmap = np.zeros((ID_SLOTS >> 15, 1 << 12), np.uint8)
    for row in rows:
        bitmap[row["bucket"] - 1] = np.frombuffer(row["bits"], np.uint8)
    shared = docs.sparkSession.sparkContext.broadcast(bitmap.ravel())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            slots = batch.column(2).to_numpy()
            yield batch.select(["doc_id", "text"]).filter(pa.array((shared.value[slots >> 3] >> (slots & 7) & 1) > 0))

    return docs.select("doc_id", "text", (slot - 1).alias("slot")).mapInArrow(run, docs.select("doc_id", "text").schema)


def feature_evidence(docs: DataFrame, toxic_ids: DataFrame) -> np.ndarray:
    """For each hash value, how much more frequent its words are in toxic texts than in all; 0 where that is not sure.

    This is the logarithm of the ratio, which must stay large less three times its standard error. Toxic texts that are copies of each other count once,
    so that the ordinary words of a much copied one are not taken for insults.
    """
    toxic_texts = likely_named(docs, toxic_ids).join(toxic_ids, "doc_id", "left_semi").select("text").distinct()
    toxic = _document_counts(toxic_texts).withColumnRenamed("n", "toxic")
    counts = toxic.where(F.col("toxic") >= LEAST_DOCUMENTS).join(_document_counts(docs), "feature").toPandas()
    total = counts[counts["feature"] == -1]
    evidence = np.zeros(BUCKETS)
    if len(total):
        counts = counts[counts["feature"] >= 0]
        of_toxic, of_all = counts["toxic"].to_numpy() + 0.5, counts["n"].to_numpy() + 0.5
        ratio = np.log(of_toxic / total["toxic"].item() * total["n"].item() / of_all)
        sure = ratio - 3 * np.sqrt(1 / of_toxic + 1 / of_all)
        evidence[counts["feature"].to_numpy()] = np.where(sure > LEAST_EVIDENCE, ratio, 0)
    return evidence


def train(docs: DataFrame, labels: DataFrame) -> ToxicityModel:
    """Fit a model to documents labelled toxic in ``labels`` (``doc_id``, ``toxic``) and to all documents.

    Words are counted in every document. The samples for the classifier are bounded and picked by a hash of the id, so
    they do not depend on the order of the rows; of rows with equal ids they hold one. Without toxic or without
    unlabelled documents the model scores every text with the labelled toxic share.
    """
    known = labels.where("doc_id IS NOT NULL AND toxic IS NOT NULL").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    prior = known.agg(F.avg("toxic")).first()[0] or 0.0
    toxic = known.where("toxic = 1").select("doc_id")
    evidence = feature_evidence(docs, toxic)
    by_hash = F.xxhash64("doc_id"), F.col("doc_id")
    # Drawn from all documents, the toxic ones among them, so that it holds the toxic share taken as known.
    others = docs.where("doc_id IS NOT NULL").select("doc_id").distinct().orderBy(*by_hash).limit(UNLABELLED_SAMPLE)
    picked = toxic.orderBy(*by_hash).limit(TOXIC_SAMPLE).withColumn("toxic", F.lit(True)).unionByName(others.withColumn("toxic", F.lit(False)))
    telling = docs.sparkSession.sparkContext.broadcast(evidence > 0)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(telling.value)
        for batch in batches:
            found = [features.of(text.as_py() or "") for text in batch.column(2)]
            yield pa.RecordBatch.from_arrays([*batch.columns[:2], pa.array(found, pa.list_(pa.int64()))], ["doc_id", "toxic", "found"])

    texts = docs.select("doc_id", "text").join(F.broadcast(cut_lineage(picked, "sample")), "doc_id").select("doc_id", "toxic", "text")
    sample = (texts.mapInArrow(run, "doc_id long, toxic boolean, found array<long>")
              .groupBy("toxic", "doc_id").agg(F.max("found").alias("found")).orderBy("toxic", "doc_id").collect())
    sides = [[row["found"] for row in sample if row["toxic"] == side] for side in (True, False)]
    if not all(sides) or not evidence.any():
        return ToxicityModel(np.zeros(BUCKETS), float(np.log((prior + 1e-6) / (1 - prior + 1e-6))))
    return fit_non_negative(*sides, evidence, prior)


def score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id`` and ``score`` (0 to 1, higher is likelier toxic) for every row; a null text counts as empty."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        features = Features(shared.value.weights != 0)
        for batch in batches:
            scores = [shared.value.score(text.as_py() or "", features) for text in batch.column(1)]
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(scores, pa.float64())], ["doc_id", "score"])

    return docs.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, "doc_id long, score double")
