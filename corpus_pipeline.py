"""Prepare a text corpus for training: identify, deduplicate, mix and pack its documents.

``STAGES`` lists the stages in order. Each takes ``(spark, docs, data_dir)`` and returns a
DataFrame that becomes the next stage's documents. ``run`` applies them to the ``documents``
table, with every result stored as Parquet in between.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from tollgauge.llm import exact_dedup, languages, mixing, ngram_join, packing
from tollgauge.llm.storage import Workspace, table


def identify_language(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop documents whose language cannot be told."""
    return languages.keep_identified(spark, docs)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return exact_dedup.drop_copies(spark, docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one of each group of texts that share most five-word sequences."""
    return ngram_join.drop_near_copies(spark, docs)


def mix_sources(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Draw documents so that sources reach their target weights."""
    return mixing.mixed_documents(spark, docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize the documents and pack their ids into training sequences."""
    return packing.pack(spark, docs)


STAGES = [
    ("language identification", identify_language),
    ("exact deduplication", drop_exact_copies),
    ("near-duplicate removal", drop_near_copies),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents; returns the packed pieces with their token ids."""
    space = Workspace(spark, "corpus_pipeline")
    docs = table(spark, data_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = space.save(stage(spark, docs, data_dir), f"stage_{number}")
        if number:
            space.drop(f"stage_{number - 1}")
    return docs
