"""Clean a text corpus for training in five stages, from raw documents to token ids.

Each stage takes ``(spark, docs, source_dir)`` and returns a DataFrame, which
is written as Parquet before the next stage reads it.  All but the last keep
the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from reviewpulse.llm import decontamination, jaccard_regions, language_evidence, quality_rules, streaming_bpe
from reviewpulse.llm.jobs import tokenizer_definition
from reviewpulse.llm.staging import staged


def keep_known_languages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents whose language can't be told from text and source together."""
    return language_evidence.keep_known_languages(docs)


def keep_well_formed(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that are too short or repeat themselves."""
    return quality_rules.keep_well_formed(docs)


def keep_one_of_each(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return jaccard_regions.keep_one_of_each(docs)


def drop_benchmark_passages(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Drop documents that hold a passage of the benchmark."""
    return decontamination.remove_contaminated(docs, spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def encode(spark: SparkSession, docs: DataFrame, source_dir: str) -> DataFrame:
    """Token ids of every document that is left, decoded once to prove them."""
    return streaming_bpe.encode_documents(docs, tokenizer_definition())


STAGES = [
    ("language", keep_known_languages),
    ("quality", keep_well_formed),
    ("near duplicates", keep_one_of_each),
    ("decontamination", drop_benchmark_passages),
    ("encoding", encode),
]


def run(spark: SparkSession, source_dir: str) -> DataFrame:
    """All stages in order over the whole ``documents`` table."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = staged(stage(spark, docs, source_dir), name.replace(" ", "-"))
    return docs
