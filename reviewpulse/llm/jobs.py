"""One entry point per corpus operator: ``(spark, source_dir) -> DataFrame`` over whole tables.

``source_dir`` holds ``documents.parquet`` and, where a job needs them,
``benchmark.parquet``, ``labels.parquet`` and ``pages.parquet``.  Tokenizer files come from the
folder that the environment variable ``TOKENIZER_DIR`` names.
"""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession, functions as F

from reviewpulse.llm import (cross_entropy, decontamination, jaccard_regions, language_evidence, license_rules, packing,
                             quality_rules, ring_shards, streaming_bpe, token_counts, token_store)

TOKENIZER = "byte_bpe_50k.json"
WORD_TOKENIZER = "word_bpe_49k.json"


def _table(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/{name}.parquet")


def tokenizer_definition(name: str = TOKENIZER) -> str:
    """Content of a tokenizer file, read where the job starts and sent along with it."""
    return Path(os.environ["TOKENIZER_DIR"], name).read_text(encoding="utf-8")


def repetition_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Words, symbols and repetition of every document, and whether the quality rules keep it."""
    return quality_rules.repetition_measures(_table(spark, source_dir, "documents"))


def shard_placement(spark: SparkSession, source_dir: str) -> DataFrame:
    """Shard and slot of every document on a consistent-hash ring with bounded loads."""
    return ring_shards.bounded_ring_shards(_table(spark, source_dir, "documents"))


def document_token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bytes and tokens of every document."""
    return token_counts.token_counts(_table(spark, source_dir, "documents"), tokenizer_definition())


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much of every document lies inside passages of the benchmark."""
    return decontamination.contamination_report(_table(spark, source_dir, "documents"),
                                                _table(spark, source_dir, "benchmark"))


def page_languages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Language of every web page from its text, its markup and its address."""
    return language_evidence.page_language_report(_table(spark, source_dir, "pages"))


def encoding_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of every document and the text decoded from them, as digests."""
    return streaming_bpe.round_trip_report(_table(spark, source_dir, "documents"), tokenizer_definition())


def document_licenses(spark: SparkSession, source_dir: str) -> DataFrame:
    """Licences that every document's sentences declare."""
    return license_rules.license_scan(_table(spark, source_dir, "documents"))


def near_duplicate_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group of near duplicates of every document."""
    return jaccard_regions.near_duplicate_report(_table(spark, source_dir, "documents"))


def stored_token_ids(spark: SparkSession, source_dir: str) -> DataFrame:
    """Token ids of every document, written to an indexed store and read back from it."""
    return token_store.stored_digest(_table(spark, source_dir, "documents"), tokenizer_definition())


def quality_likeness(spark: SparkSession, source_dir: str) -> DataFrame:
    """How much every document reads like those labelled as good, against the whole corpus."""
    good = _table(spark, source_dir, "labels").filter(F.col("quality") == 1)
    return cross_entropy.loss_differences(_table(spark, source_dir, "documents"), good)


def packed_sequences(spark: SparkSession, source_dir: str) -> DataFrame:
    """Where every document's tokens lie in training sequences of fixed length."""
    sequences = packing.pack_documents(_table(spark, source_dir, "documents"), tokenizer_definition(WORD_TOKENIZER))
    return packing.packed_pieces(sequences)
