"""From raw documents to training sequences: select, deduplicate, decontaminate, pack.

Each stage takes ``(spark, docs, root)`` and returns what it keeps; ``root`` is the folder that holds
the other tables (``labels``, ``benchmark``). ``run`` writes each stage's result as Parquet to the shared
checkpoint folder and reads it back for the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from gridtide.llm import decontamination, near_dedup, packing, quality, suffix_dedup
from gridtide.llm.jobs import tokenizer_file
from gridtide.llm.store import stored
from gridtide.sources.tables import read_table

PASSAGE_BYTES = 100


def select_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that resemble good, clean ones; junk and toxic texts go."""
    return quality.keep_good(docs, quality.clean_labels(read_table(spark, root, "labels")))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group of near duplicates."""
    return near_dedup.keep_first(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages that an earlier document holds too."""
    return suffix_dedup.cut_passages(docs, PASSAGE_BYTES)


def cut_benchmark_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return decontamination.cut_benchmark(docs, read_table(spark, root, "benchmark"))


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Training sequences of 1,024 tokens with the documents they are made of."""
    return packing.pack(docs, tokenizer_file())


STAGES = [
    ("quality", select_quality),
    ("near duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark passages", cut_benchmark_passages),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages in order over the ``documents`` of ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), name.replace(" ", "-"))
    return docs
