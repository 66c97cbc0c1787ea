"""Jobs over a folder of Parquet tables; each takes ``(spark, root)`` and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from gridtide.llm import decontamination, language_id, lexical_search, lm_scoring, near_dedup, packing, quality, suffix_dedup, token_alignment, token_store, vector_search
from gridtide.session import scratch_path
from gridtide.sources.tables import read_table


def tokenizer_file(name: str = "byte_bpe_50k.json") -> str:
    """A tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _crc_of_id(modulus: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % modulus


def language_identification(spark: SparkSession, root: str) -> DataFrame:
    """Language of every document, learned from four fifths of them; a fifth is held out."""
    return language_id.held_out_report(read_table(spark, root, "documents"), _crc_of_id(5) == 0)


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """Log-likelihood of every document, learned from six sevenths of them."""
    return lm_scoring.document_scores(read_table(spark, root, "documents"), _crc_of_id(7) == 2)


def sequence_packing(spark: SparkSession, root: str) -> DataFrame:
    """Every document packed into training sequences of 1,024 tokens, one row per piece."""
    return packing.piece_report(packing.pack(read_table(spark, root, "documents"), tokenizer_file()))


def quality_selection(spark: SparkSession, root: str) -> DataFrame:
    """Importance of every document for the clean part of the corpus, and whether it is selected."""
    labels = quality.clean_labels(read_table(spark, root, "labels"))
    return quality.selection_report(read_table(spark, root, "documents"), labels)


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Near-duplicate group of every document, at a similarity of 0.85 or more."""
    return near_dedup.near_duplicates(read_table(spark, root, "documents"), percent=85)


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark passages in every document."""
    return decontamination.contamination_report(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 best matches of every 20th embedding among all others."""
    return vector_search.nearest_embeddings(read_table(spark, root, "embeddings"))


def repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """Bytes of every document that repeat a 50-byte string of an earlier one."""
    return suffix_dedup.passage_report(read_table(spark, root, "documents"))


def token_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every document written to token files in the order of its id, then read back from them."""
    path = scratch_path(spark, "token-archive")
    token_store.write_tokens(read_table(spark, root, "documents"), tokenizer_file(), path, end_id=2)
    return token_store.document_report(spark, path)


def tokenizer_alignment(spark: SparkSession, root: str) -> DataFrame:
    """How the tokens of two vocabularies align in every document, and how usual its links are in the corpus."""
    docs = read_table(spark, root, "documents")
    return token_alignment.align_tokens(docs, tokenizer_file(), tokenizer_file("piece_bpe_32k.model"))[0]


def benchmark_search(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that match each benchmark item best by their words."""
    return lexical_search.rank_documents(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"))
