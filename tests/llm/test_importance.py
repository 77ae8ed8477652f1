"""Importance resampling against a plain version that joins and hashes every feature."""

from __future__ import annotations

import hashlib
import math
import os
import re
import zlib
from collections import Counter

import duckdb
from pyspark.sql import functions as F

from razao.llm import importance


def features(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", lowered)
    return words, Counter(zlib.crc32(f.encode()) % 10_000 for f in [*words, *map(" ".join, zip(words, words[1:]))])


def drawn(texts, target):
    """``(id, n_features, weight, score, rank)`` of each text, as a set."""
    found = {i: features(t) for i, t in texts.items()}
    corpus, wanted = sum((c for _, c in found.values()), Counter()), sum((features(t)[1] for t in target), Counter())
    s, t = corpus.total(), wanted.total()
    gain = [math.floor(1000 * math.log((wanted[b] + 1) * (s + 10_000) / ((corpus[b] + 1) * (t + 10_000))))
            for b in range(10_000)]
    rows = {}
    for i, (_, counts) in found.items():
        weight = sum(n * gain[b] for b, n in counts.items()) // max(1, counts.total())
        h = int(hashlib.sha256(f"7:{i}".encode()).hexdigest()[:8], 16)
        rows[i] = counts.total(), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))
    long_enough = sorted((i for i in found if len(found[i][0]) >= 20), key=lambda i: (-rows[i][2], i))
    ranks = {i: k + 1 for k, i in enumerate(long_enough[:25 * len(long_enough) // 100])}
    return {(i, *row, ranks.get(i)) for i, row in rows.items()}


def test_draw_matches_plain_version(spark):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
    texts = dict(duckdb.sql(f"SELECT doc_id, text FROM '{folder}/documents.parquet'").fetchall())
    target = [t for t, in duckdb.sql(f"SELECT text FROM '{folder}/benchmark.parquet'").fetchall()]
    found = importance.benchmark_like_documents(spark, folder).collect()
    assert {tuple(r) for r in found} == drawn(texts, target) and len(found) == len(texts)


def test_odd_texts_and_columns(spark):
    # Made up for the test: no words, separators inside words, letters beyond ASCII, one very long text, equal rows.
    texts = {1: None, 2: "", 3: "-- _ --", 4: "Ça\x00va? A1b2 İstanbul\x85ÉTÉ " * 9, 5: "long " * 40_000,
             6: "plain words " * 15, 7: "plain words " * 15}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string").withColumn("score", F.lit("x"))
    target = spark.createDataFrame([("plain words",), (None,)], "text string")
    found = importance.resample(documents, target, 25).drop("n_words").collect()
    assert {tuple(r[c] for c in ("doc_id", "n_features", "weight", "score", "rank")) for r in found} == drawn(
        texts, ["plain words", None])
    assert importance.resample(documents.limit(0), target).count() == 0
    assert importance.resample(documents, target.limit(0), 100).filter("rank IS NOT NULL").count() == 4


def test_drawn_rows_keep_their_columns(spark):
    rows = [(i % 40 or None, f"{'plain words' if i % 2 else 'other text'} " * 12, i) for i in range(80)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, n long")
    target = spark.createDataFrame([("plain words " * 99,)], "text string")
    kept = importance.draw_documents(documents, target).collect()
    assert len(kept) == 20 and {tuple(r) for r in kept} <= set(rows)
    assert sum(r.text.startswith("plain") for r in kept) >= 15
