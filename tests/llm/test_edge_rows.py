"""Every operator takes null, empty, very long and repeated rows, extra columns and empty tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from razao.llm import (bpe, chat_format, exact_dedup, fingerprints, frames, license_scan, minhash, ngram_lm,
                       repeats, source_mixing, toxicity)

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, keep_id string, size long, words string"


def rows():
    """Made up for the test: the texts that are easy to get wrong, with columns named like inner ones."""
    texts = [None, "", " \n\t ", "one", "One word, then more words follow here.\nMIT License", "é" * 3000,
             "long " * 40_000, "same text in two rows of this table", "same text in two rows of this table",
             "Same  TEXT in two rows of this table"]
    return [(i, t, None if i % 3 else "en", None, None, "x", 9, "y") for i, t in enumerate(texts)]


def languages(documents):
    return documents.select("doc_id", F.col("lang").alias("domain"))


OPERATORS = {
    "bpe": lambda d: bpe.encode_texts(d, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")),
    "exact": exact_dedup.group_equal_texts,
    "near": minhash.near_duplicates,
    "repeats": repeats.remove_repeats,
    "scores": ngram_lm.score_texts,
    "toxicity": lambda d: toxicity.score_toxicity(d, toxicity.toxicity_model(
        d, d.select("doc_id", (F.col("doc_id") % 2).alias("toxic")))),
    "mixing": lambda d: source_mixing.mixing_rates(d, languages(d), {"en": 0.5, "de": 0.5}),
    "fingerprint": lambda d: fingerprints.with_fingerprint(d, "text", "print"),
}


@pytest.mark.parametrize("name", OPERATORS)
def test_one_result_for_each_odd_row(spark, name):
    documents = spark.createDataFrame(rows(), SCHEMA)
    found = [r.doc_id for r in OPERATORS[name](documents).collect()]
    assert sorted(found) == [r[0] for r in rows()]


@pytest.mark.parametrize("name", OPERATORS)
def test_empty_table_gives_no_rows(spark, name):
    assert OPERATORS[name](spark.createDataFrame([], SCHEMA)).count() == 0


def test_license_scan_of_odd_rows(spark):
    found = license_scan.scan_licenses(spark.createDataFrame(rows(), SCHEMA)).collect()
    assert {(r.doc_id, r.paragraph, r.family) for r in found} == {(4, 1, "mit")}
    assert license_scan.scan_licenses(spark.createDataFrame([], SCHEMA)).count() == 0


def test_conversations_with_odd_turns(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    # Made up for the test.
    turns = spark.createDataFrame(
        [(1, None, None, None, 0), (1, 0, "assistant", "a\\</s>", 0), (1, 0, "assistant", "a\\</s>", 0),
         (2, 5, "user", "<|end|>", 0)], "conv_id long, turn long, role string, text string, turn_no int")
    found = {r.conv_id: r for r in chat_format.conversation_digests(
        chat_format.format_conversations(turns, ranks), ranks).collect()}
    assert (found[1].n_turns, found[1].loss_chars, found[2].loss_chars) == (3, 12, 0)
    assert chat_format.conversation_digests(
        chat_format.format_conversations(turns.limit(0), ranks), ranks).count() == 0


def test_hot_key_meets_all_its_rows(spark):
    table = spark.range(5000).select("id", F.when(F.col("id") % 3 == 0, 0).otherwise(F.col("id")).alias("key"))
    groups = table.groupBy("key").agg(F.count(F.lit(1)).alias("size"))
    joined = frames.join_groups(table, groups, ["key"], "id", "size")
    assert joined.count() == 5000
    assert joined.filter("key = 0").agg(F.min("size")).first()[0] == 1667
