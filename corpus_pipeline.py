"""From raw documents to token ids: the stages that prepare a training corpus.

Each stage takes ``(spark, docs, tables_dir)`` and returns a DataFrame, which is
written as Parquet and read again as the next stage's documents. All but the
last keep the columns of ``documents``.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tributary.llm import chunk_encoding, decontamination, quality_rules, secret_scan, simhash_dedup
from tributary.llm.frames import read_documents
from tributary.session import new_run_dir


def drop_poor_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that pass the quality rules."""
    return quality_rules.keep_good_documents(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near-duplicates, the one with the smallest id."""
    return simhash_dedup.keep_one_of_each_group(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that hold no item of the ``benchmark`` table."""
    return decontamination.drop_leaking_documents(docs, decontamination.read_benchmark(spark, tables_dir))


def mask_secrets(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """All documents, with secrets in their texts masked."""
    return secret_scan.redact_secrets(docs)


def encode_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Number of tokens, ids and decoded text of each document, by the tokenizer in TOKENIZER_DIR."""
    path = os.path.join(os.environ["TOKENIZER_DIR"], chunk_encoding.TOKENIZER_FILE)
    return chunk_encoding.encode_documents(docs, path)


STAGES = [
    ("quality_rules", drop_poor_texts),
    ("near_duplicates", drop_near_copies),
    ("decontamination", drop_benchmark_leaks),
    ("secrets", mask_secrets),
    ("encoding", encode_texts),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; what each leaves stays in shared storage."""
    folder = new_run_dir(spark, "corpus")
    docs = read_documents(spark, tables_dir)
    for name, stage in STAGES:
        stage(spark, docs, tables_dir).write.parquet(f"{folder}/{name}")
        docs = spark.read.parquet(f"{folder}/{name}")
    return docs
