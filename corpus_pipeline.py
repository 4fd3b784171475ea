"""Prepare a folder's documents for training: filter, deduplicate, decontaminate and pack.

Each stage takes (spark, docs, folder) and returns what stays of ``docs``, with the same
columns; the last one returns the pieces of the packed sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.llm.byte_context_language import drop_unknown_language
from waybill.llm.chunk_recipes import drop_exact_duplicates
from waybill.llm.histogram_packing import pack_documents
from waybill.llm.prob_minhash import drop_near_duplicates
from waybill.llm.semantic_decontamination import drop_contaminated
from waybill.llm.tables import read, stored


def known_language(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop texts in which no language can be recognised."""
    return drop_unknown_language(docs)


def without_exact_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each group of equal texts."""
    return drop_exact_duplicates(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one of each class of near-duplicates."""
    return drop_near_duplicates(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that contain an item of the folder's benchmark."""
    return drop_contaminated(docs, read(spark, folder, "benchmark"))


def packed(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Place every document's tokens in sequences of 2048."""
    return pack_documents(docs)


STAGES = [
    ("language ID", known_language),
    ("exact dedup", without_exact_copies),
    ("near dedup", without_near_copies),
    ("benchmark decontamination", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents, each one's result written before the next."""
    docs = read(spark, folder, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, folder), name.replace(" ", "-").lower())
    return docs
