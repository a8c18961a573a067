"""One entry point per training-data job, taking ``(spark, data_dir)``."""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import (byte_shards, centroids, exact_copies, fingerprints, host_extraction, personal_data,
                            repeated_bytes, repetition, sentence_pieces, template_leaks, toxicity, vectors, web_archive, whitening)
from ledgerline.session import fresh_folder
from ledgerline.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"


def near_duplicate_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's SimHash in hexadecimal and the near-duplicate group it belongs to."""
    groups = fingerprints.near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.select("doc_id", F.lpad(F.lower(F.hex("fp")), 16, "0").alias("fingerprint"), "component_id")


def document_repetition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's word, symbol, line and repetition counts, and whether the quality rules keep it."""
    return repetition.repetition_report(read_table(spark, data_dir, "documents"))


def document_shards(spark: SparkSession, data_dir: str, shards: int = 16) -> DataFrame:
    """Every document's place in contiguous shards of nearly equal bytes, ordered by doc_id."""
    text = F.coalesce("text", F.lit(""))
    sizes = read_table(spark, data_dir, "documents").select(
        F.col("doc_id").cast("long"), (F.octet_length(text) + F.lit(1).cast("long")).alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"))
    placed = byte_shards.balanced_shards(sizes, shards, ["doc_id", "text_crc32", "size"])
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard",
                         "slot", F.lit(None).cast("int").alias("grown_shard"))


def document_pieces(spark: SparkSession, data_dir: str, model_path: str | None = None) -> DataFrame:
    """Every document's SentencePiece ids, with the checks that they decode to the text."""
    path = model_path or os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL)
    return sentence_pieces.encode(read_table(spark, data_dir, "documents"), path)


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that contain a benchmark item, also with other numbers, names or units."""
    return template_leaks.benchmark_leaks(read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "benchmark"))


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's toxicity score. A fifth of the ids, picked by checksum, is never trained on."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    docs, labels = read_table(spark, data_dir, "documents"), read_table(spark, data_dir, "labels")
    model = toxicity.train(docs.where(~held_out), labels.where(~held_out))
    return toxicity.score(docs, model).select(
        "doc_id", F.coalesce(held_out, F.lit(False)).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def _of_kind(kind: str) -> Callable[[Column], Column]:
    return lambda span: span["kind"] == kind


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's personal data: counts and checksum of the fixed forms, and all spans found."""
    docs = read_table(spark, data_dir, "documents")
    found = personal_data.personal_spans(docs, personal_data.train_span_classifier(docs))

    def joined(spans: str) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
    counts = [F.size(F.filter("fixed", _of_kind(kind))).cast("long").alias(f"n_{kind}")
              for kind in ("email", "ip", "card", "phone")]
    return found.select("doc_id", *counts, F.sha2(joined("fixed"), 256).alias("base_sha256"), joined("spans").alias("spans"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every page's main text, extracted from the containers that the pages of its host agree on."""
    return host_extraction.extract_main_text(read_table(spark, data_dir, "pages"))


def page_archive(spark: SparkSession, data_dir: str, folder: str | None = None) -> DataFrame:
    """Write all pages to WARC files in a new folder and list the records read back from them."""
    folder = folder or fresh_folder(spark, "archive")
    manifest = web_archive.write_archive(read_table(spark, data_dir, "pages"), folder)
    return web_archive.read_archive(manifest, folder).drop("payload")


def documents_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once the 50-byte strings of earlier documents are removed."""
    kept = repeated_bytes.remove_repeated(read_table(spark, data_dir, "documents"))
    return kept.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def embedding_clusters(spark: SparkSession, data_dir: str, size: int = 64) -> DataFrame:
    """The cluster of every embedding of ``size`` components, in steps of 1/64, after three rounds over 16 centroids."""
    return centroids.cluster_vectors(vectors.scaled_vectors(read_table(spark, data_dir, "embeddings"), 64, size))


def document_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of equal texts it belongs to; the largest doc_id of a group stays."""
    digest = F.sha2(F.coalesce("text", F.lit("")), 256)
    docs = read_table(spark, data_dir, "documents").withColumn("text_sha256", digest)
    return exact_copies.copy_groups(docs, ["text_sha256"])


def whitened_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The four leading whitened components of every embedding, in steps of 1/256.

    ``deviation`` is null where it exceeds 64 bits; ``exact_deviation`` always holds it.
    """
    scaled = vectors.scaled_vectors(read_table(spark, data_dir, "embeddings"), 256)
    rows = whitening.whiten(scaled, whitening.fit_whitening(scaled)).withColumnRenamed("deviation", "exact_deviation")
    return rows.select("vec_id", "component", "n", F.col("exact_deviation").try_cast("long").alias("deviation"), "whitened",
                       "explained", "identity_error", "exact_deviation")
