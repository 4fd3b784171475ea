"""The operations of this subpackage with production settings, over a folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from waybill.llm import (backoff_scoring, best_fit_packing, byte_context_language, chunk_recipes, histogram_packing,
                         line_windows, part_signatures, prob_minhash, semantic_decontamination, sentence_spans,
                         signature_search, whitening)
from waybill.llm.tables import ROW, read


def exact_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Every document, marked as kept or as an exact copy of one that is kept."""
    return chunk_recipes.exact_duplicates(read(spark, folder, "documents")).drop(ROW)


def predicted_languages(spark: SparkSession, folder: str) -> DataFrame:
    """The language of every document, with a score."""
    return byte_context_language.predict_languages(read(spark, folder, "documents"))


def histogram_packed_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """Every piece of every document with its place in a sequence of 2048 tokens."""
    return histogram_packing.pack_documents(read(spark, folder, "documents"))


def packed_token_matrices(spark: SparkSession, folder: str) -> DataFrame:
    """All documents as rows of packed token ids, 2048 each."""
    return best_fit_packing.packed_matrices(read(spark, folder, "documents"))


def benchmark_matches(spark: SparkSession, folder: str) -> DataFrame:
    """The benchmark items that each document contains, literally or reworded."""
    return semantic_decontamination.contaminated(read(spark, folder, "documents"),
                                                 read(spark, folder, "benchmark")).drop(ROW)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without windows of three lines that occurred before."""
    return line_windows.remove_repeated_lines(read(spark, folder, "documents"))


def documents_without_repeated_sentences(spark: SparkSession, folder: str) -> DataFrame:
    """All documents without spans of sentences that occurred before."""
    return sentence_spans.remove_repeated_sentences(read(spark, folder, "documents"))


def backoff_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How well all other documents predict each document."""
    return backoff_scoring.backoff_scores(read(spark, folder, "documents"))


def near_duplicate_classes(spark: SparkSession, folder: str) -> DataFrame:
    """The class of near-duplicates that each document belongs to."""
    return prob_minhash.near_duplicates(read(spark, folder, "documents")).drop(ROW)


def whitened_embeddings(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding on the four main components of the distinct ones."""
    return whitening.whiten(read(spark, folder, "embeddings"))


def ranked_documents(spark: SparkSession, folder: str) -> DataFrame:
    """The ten best matching documents for every benchmark item."""
    return signature_search.search(read(spark, folder, "documents"), read(spark, folder, "benchmark"))


def similar_document_components(spark: SparkSession, folder: str) -> DataFrame:
    """The component of documents with similar word runs that each document belongs to."""
    return part_signatures.similar_documents(read(spark, folder, "documents"))
