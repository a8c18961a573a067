"""From raw documents to token ids: the stages of the training corpus, each stored before the next one reads it."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerline.llm import fingerprints, personal_data, repetition, sentence_pieces, template_leaks
from ledgerline.llm.jobs import PIECE_MODEL
from ledgerline.session import cut_lineage
from ledgerline.sources.tables import read_table


def keep_varied(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return repetition.only_kept(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every near-duplicate group."""
    return fingerprints.one_per_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark item."""
    return template_leaks.without_leaks(docs, read_table(spark, sf_dir, "benchmark"))


def hide_personal_data(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace personal data by its kind and count the characters anew."""
    clean = personal_data.redacted(docs, personal_data.train_span_classifier(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long"))


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Encode what is left as SentencePiece ids."""
    return sentence_pieces.encode(docs, os.path.join(os.environ["TOKENIZER_DIR"], PIECE_MODEL))


STAGES = [
    ("quality rules", keep_varied),
    ("near duplicates", drop_near_duplicates),
    ("benchmark decontamination", drop_benchmark_leaks),
    ("personal data", hide_personal_data),
    ("token ids", encode_pieces),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir`` and return the last one's table."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = cut_lineage(stage(spark, docs, sf_dir), name.replace(" ", "-"))
    return docs
