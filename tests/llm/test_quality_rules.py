"""Quality measurements against brute force; policies and ablations against their definition."""

from __future__ import annotations

import os
import re
from collections import Counter

import duckdb

from razao.llm import quality_rules as qr

WORD = r"[^\x20\x09-\x0D]+"


def measured(text):
    """Words, their characters, symbols, repeated lines and repeated words, found the slow way."""
    words = re.findall(WORD, text or "")
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    n = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if n[w] > 1 for k in range(5)}
    lines = [line for line in (text or "").split("\n") if re.search(WORD, line)]
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")),
            len(lines) - len(set(lines)), len(covered))


def found(frame):
    return {r.doc_id: (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
            for r in frame.collect()}


def test_measurements_match_brute_force(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    texts = dict(duckdb.sql(f"SELECT doc_id, text FROM '{folder}/documents.parquet'").fetchall())
    rows = qr.quality_verdicts(spark, folder)
    assert found(rows) == {i: measured(t) for i, t in texts.items()}
    assert {r.doc_id for r in rows.filter("base_failed").collect()} == {
        i for i, t in texts.items() if measured(t)[0] < 10 or 100 * measured(t)[4] > 20 * measured(t)[0]}
    assert rows.filter("base_failed AND kept").isEmpty()


def test_odd_texts(spark):
    # Made up for the test: windows that overlap themselves, unusual spaces, lines that differ in their last space.
    texts = {1: None, 2: "", 3: " \n\t\r\n ", 4: "a a a a a a", 5: "a b c d e", 6: "x a b c d e y a b c d e z" + " w" * 4,
             7: "one\x0btwo three\n\none\n one\none \none", 8: "é𝄞 " * 12, 9: "long " * 40_000, 10: "\x00 #$ a\x1cb"}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("words", qr.F.lit(1))
    assert found(qr.quality_ledger(documents)) == {i: measured(t) for i, t in texts.items()}
    assert qr.quality_ledger(documents.limit(0)).count() == 0
    assert qr.ablations(qr.quality_ledger(documents.limit(0)), "web-text-1").count() == 0


def test_ablations_count_texts_that_return_without_a_rule(spark):
    few, symbols, capitals = (qr.rule_bits([r]) for r in ("few_words", "symbols", "capitals"))
    ledger = spark.createDataFrame([(0, 50), (few, 3), (few | symbols, 4), (symbols, 20), (symbols, 30), (capitals, 9)],
                                   "failures long, n_words long")
    effect = {r.rule: (r.failed, r.only_this, r.words_regained) for r in qr.ablations(ledger, "web-text-1").collect()}
    assert set(effect) == set(qr.POLICIES["web-text-1"])
    assert (effect["few_words"], effect["symbols"], effect["word_length"]) == ((2, 1, 3), (3, 2, 50), (0, 0, 0))
    assert ledger.filter(qr.passes("repetition-1")).count() == 4


def test_verdicts_agree_with_quality_labels(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "quality")
    counts = {(r.quality, r.kept): r["count"] for r in qr.quality_verdicts(spark, folder).filter("NOT base_failed")
              .join(labels, "doc_id").groupBy("quality", "kept").count().collect()}
    assert counts.get((1, False), 0) <= 0.01 * counts[1, True]
    assert counts.get((0, True), 0) <= 0.1 * counts[0, False]
