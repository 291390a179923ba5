"""The corpus pipeline: from raw documents to the token ids of a training mix.

Each stage is a function ``(spark, docs, folder) -> DataFrame``.  Its result is
written as Parquet and read back as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from kestrel.llm import decontamination, mixing, quality, simhash, token_store
from kestrel.llm.queries import TOKENIZER
from kestrel.session import run_dir


def good_documents(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that the quality classifier rejects."""
    return quality.keep_good(docs, spark.read.parquet(f"{folder}/labels.parquet"))


def one_of_each_group(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return simhash.keep_one_per_group(docs, shingle_words=3, max_bits=2)


def without_benchmarks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Drop documents that benchmark passages make up a twentieth of."""
    return decontamination.decontaminate(docs, spark.read.parquet(f"{folder}/benchmark.parquet"))


def weighted_mix(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Mix the sources to their target weights."""
    return mixing.mixed_documents(docs)


def token_ids(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    """Write the mix as token ids and return each document's place and ids."""
    path = run_dir(spark, "tokens")
    token_store.write_tokens(docs, path, os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER))
    return token_store.read_tokens(spark, path).withColumnRenamed("id", "doc_id")


STAGES = [
    ("quality", good_documents),
    ("near_duplicates", one_of_each_group),
    ("decontamination", without_benchmarks),
    ("mixing", weighted_mix),
    ("token_ids", token_ids),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the folder's documents."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    state = run_dir(spark, "corpus_pipeline")
    for name, stage in STAGES[:-1]:
        stage(spark, docs, folder).write.parquet(f"{state}/{name}")
        docs = spark.read.parquet(f"{state}/{name}")
    return STAGES[-1][1](spark, docs, folder)
