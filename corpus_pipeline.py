"""Preparing a text corpus for training: clean, deduplicate, mix and encode it.

Each stage is a function of ``(spark, docs, data_dir)``; what it returns is
written and read again as the next stage's documents.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from razao.llm.bpe import encode_texts
from razao.llm.exact_dedup import drop_equal_texts
from razao.llm.frames import read_documents, stage, whole_texts, with_row_ids
from razao.llm.minhash import drop_near_duplicates
from razao.llm.source_mixing import language_labels, mixing_rates, repeat_by_rate
from razao.llm.toxicity import drop_toxic

# Shares of tokens that the corpus should have by language.
TARGETS = {"en": 0.55, "de": 0.15, "es": 0.15, "fr": 0.15}


def without_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop the documents that the toxicity model rejects."""
    return drop_toxic(docs, spark.read.parquet(f"{data_dir}/labels.parquet"))


def without_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each set of equal texts."""
    return drop_equal_texts(docs)


def without_near_copies(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep one document of each group of near duplicates."""
    return drop_near_duplicates(docs)


def mixed(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Repeat documents of rare languages until the corpus has its target shares; every document stays."""
    labels = spark.read.parquet(f"{data_dir}/labels.parquet")
    rows = with_row_ids(docs)
    rates = mixing_rates(whole_texts(rows, "_row"), language_labels(rows, labels, "_row"), TARGETS, least_rate=1.0)
    return repeat_by_rate(rows, rates, "_row").select(docs.columns)


def encoded(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The token ids of every document."""
    return encode_texts(docs, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")).drop("decoded")


STAGES = [
    ("toxicity", without_toxic),
    ("exact deduplication", without_copies),
    ("near deduplication", without_near_copies),
    ("mixing", mixed),
    ("encoding", encoded),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all stages to the documents of a data folder."""
    docs = read_documents(spark, data_dir)
    for name, apply in STAGES:
        docs = stage(apply(spark, docs, data_dir), name.replace(" ", "-"))
    return docs
