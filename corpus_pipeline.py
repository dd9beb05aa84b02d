"""Corpus pipeline: filter toxic documents, deduplicate, decontaminate, then pack the rest into training batches.

Each stage takes ``(spark, docs, sf_dir)``, where ``sf_dir`` is the input table directory, and processes the full
output of the previous stage. The four filter stages return the retained rows unchanged, with all their columns.
Null text is treated as empty, rows with a null or duplicate id are evaluated on their own text, and empty input
produces empty output. Very long documents are filtered without truncation and packed as multiple sequences.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from studyfacts.llm import decontamination, exact_dedup, packing, simhash, toxicity
from studyfacts.llm.frames import stage_to_parquet
from studyfacts.llm.queries import toxicity_model
from studyfacts.llm.tables import read_table
from studyfacts.llm.tokenizing import BroadcastTokenizer


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a model trained on the labelled data. No-op unless both classes occur."""
    return toxicity.drop_toxic(docs, toxicity_model(spark, sf_dir))


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest and breaking ties by smallest id."""
    return exact_dedup.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near-duplicates by SimHash fingerprint, keeping the smallest id in each cluster."""
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a benchmark item, either verbatim or with different names and numbers."""
    return decontamination.drop_contaminated(
        docs, read_table(spark, sf_dir, "benchmark")
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack all remaining tokens into padded batches and return one row per sequence."""
    return packing.describe_batches(
        packing.padded_batches(docs, BroadcastTokenizer(spark))
    )


STAGES = [
    ("toxicity", drop_toxic),
    ("exact_dedup", drop_exact_copies),
    ("simhash_dedup", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents, materializing each result as Parquet for the next stage to read."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = stage_to_parquet(stage(spark, docs, sf_dir))
    return docs
