"""Phrase mining against a plain version that counts every phrase."""

from __future__ import annotations

import os
import re
from collections import Counter, defaultdict

import duckdb
import pytest

from razao.llm import phrases


def collocations(rows, least, listed=2000):
    """The expected result for ``(lang, text)`` rows, as a set."""
    f, n = defaultdict(Counter), Counter()
    for lang, text in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            words = re.findall(r"[^\x20\x09]+", piece)
            n[lang or "und"] += len(words)
            f[lang or "und"].update(tuple(words[i:i + m]) for m in range(1, 6) for i in range(len(words) - m + 1))
    found = set()
    for lang, counts in f.items():
        often = {p: a for p, a in counts.items() if a >= least and len(p) > 1}
        inside = {q[i:i + m] for q, a in often.items() for m in range(2, len(q)) for i in range(len(q) - m + 1)
                  if a >= counts[q[i:i + m]]}
        scored = []
        for p, a in often.items():
            if p not in inside:
                score, k = min((1000 * a * n[lang] // (counts[p[:k]] * counts[p[k:]]), k) for k in range(1, len(p)))
                scored.append((-score, -a, " ".join(p).encode(), counts[p[:k]], counts[p[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(scored)[:listed], 1):
            found.add((lang, rank, phrase.decode(), -a, left, right, n[lang], -score))
    return found


@pytest.mark.parametrize("least, waiting, slots", [(100, 2_000_000, 23), (12, 3_000, 23), (12, 3_000, 6)])
def test_phrases_match_plain_version(spark, monkeypatch, least, waiting, slots):
    monkeypatch.setattr(phrases, "LEAST_COUNT", least)
    monkeypatch.setattr(phrases, "WAITING_TOKENS", waiting)     # so that there are many runs
    monkeypatch.setattr(phrases, "BUCKET_TOKENS", 20_000)
    monkeypatch.setattr(phrases, "SLOT_BITS", slots)            # so few that frequent and rare phrases share slots
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")
    rows = duckdb.sql(f"SELECT lang, text FROM '{folder}/documents.parquet'").fetchall()
    expected = collocations(rows, least)
    assert len(expected) > 10
    found = phrases.collocations(spark, folder).collect()
    assert {tuple(r) for r in found} == expected and len(found) == len(expected)


def test_odd_texts(spark, monkeypatch):
    monkeypatch.setattr(phrases, "LEAST_COUNT", 3)
    monkeypatch.setattr(phrases, "LISTED", 4)
    # Made up for the test: breaks at both ends, tabs, a null character, a null language, overlapping repeats.
    rows = [("en", None), ("en", ""), ("en", " .\t, "), (None, "New York.New\tYork\nnew  york, new york?York new"),
            ("de", "é\x00 ß " * 9), ("en", "a a a a a a a a, b a b a b a b a"), ("en", "x y z! x y z: x y z; x y"),
            ("fr", "the long text " * 9_000)]
    documents = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, n long")
    assert {tuple(r) for r in phrases.mine_phrases(documents).collect()} == collocations(rows, 3, 4)
    assert phrases.mine_phrases(documents.limit(0)).count() == 0
