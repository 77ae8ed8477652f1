"""Results against brute force, exact round trips and held-out accuracy."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from razao.llm import (bpe, chat_format, exact_dedup, fingerprints, minhash, ngram_lm, repeats, source_mixing,
                       toxicity)
from razao.llm.components import connected_components

WORD = r"[^\x20\x09-\x0D]+"


@pytest.fixture(scope="module")
def folder():
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001")


@pytest.fixture(scope="module")
def texts(folder):
    return dict(duckdb.sql(f"SELECT doc_id, coalesce(text, '') FROM '{folder}/documents.parquet'").fetchall())


def lowered(text):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in text)


def test_equal_texts_match_reference_sql(spark, folder):
    with duckdb.connect() as db:
        db.sql(f"CREATE VIEW documents AS SELECT * FROM '{folder}/documents.parquet'")
        expected = db.sql(exact_dedup.EQUAL_TEXT_GROUPS_SQL).fetchall()
    assert sorted(map(tuple, exact_dedup.equal_text_groups(spark, folder).collect())) == sorted(expected)


def test_hash_collisions_do_not_join_texts(spark):
    rows = [(1, "ab"), (2, "cd"), (3, "ab"), (4, "efg")]
    found = exact_dedup.group_equal_texts(spark.createDataFrame(rows, "doc_id long, text string"),
                                          hash_text=F.length).collect()
    assert {(r.doc_id, r.keep_id, r.group_size) for r in found} == {(1, 1, 2), (2, 2, 1), (3, 1, 2), (4, 4, 1)}


def near_groups(texts):
    """Components of the same links, by comparing all pairs."""
    sets = {}
    for i, text in texts.items():
        words = re.findall(WORD, lowered(text))
        sets[i] = {tuple(words[k:k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    parent = {i: i for i in sets}

    def root(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for i in sets:
        for j in sets:
            both = len(sets[i] & sets[j]) if j < i else 0
            if both and 100 * both >= 85 * (len(sets[i]) + len(sets[j]) - both):
                a, b = sorted((root(i), root(j)))
                parent[b] = a
    return {(i, len(s), root(i)) for i, s in sets.items()}


def test_near_duplicates_match_all_pairs(spark, monkeypatch):
    monkeypatch.setattr(minhash, "BLOCK_DOCUMENTS", 20)     # so that large families meet in several blocks
    shuffler = random.Random(5)
    words = [f"w{k}" for k in range(400)]
    texts = {}
    for base in range(4):
        text = shuffler.sample(words, 120)
        for copy in range(30):
            edited = list(text)
            for _ in range(shuffler.randint(0, 4)):
                edited[shuffler.randrange(120)] = shuffler.choice(words)
            texts[base * 100 + copy] = " ".join(edited)
    found = minhash.near_duplicates(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    assert {(r.doc_id, r.n_shingles, r.component_id) for r in found.collect()} == near_groups(texts)


def test_estimate_follows_similarity(spark):
    common, own = [f"c{k}" for k in range(600)], [f"o{k}" for k in range(200)]
    rows = [(1, " ".join(common)), (2, " ".join(common[:400] + own))]
    a, b = minhash.signatures(spark.createDataFrame(rows, "doc_id long, text string")).orderBy("doc_id").collect()
    estimate = minhash.estimated_similarity(np.array(a.signature), np.array(b.signature))
    assert abs(estimate - 396 / 796) < 0.15


@pytest.mark.parametrize("most", [2, 10_000])
def test_similar_documents_meet_in_a_bucket_with_unlike_ends(spark, monkeypatch, most):
    monkeypatch.setattr(minhash, "BUCKET_DOCUMENTS", most)
    marks = np.random.default_rng(3).integers(-2**63, 2**63, (5, minhash.SIGNATURE_LONGS)).tolist()
    rows = [(i, [7], marks[m]) for i, m in enumerate([0, 1, 2, 1, 2, 1, 3, 4])]
    signed = spark.createDataFrame(rows, "doc_id long, bands array<long>, signature array<long>")
    pairs = minhash.candidate_pairs(signed, 85)
    found = {(r.node, r.component) for r in connected_components(pairs, "doc_id", "other_id").collect()}
    assert found == {(3, 1), (5, 1), (4, 2)}


def test_components_of_a_long_path(spark):
    links = spark.range(1, 60).select("id", (F.col("id") - 1).alias("other"))
    assert {r.component for r in connected_components(links, "id", "other").collect()} == {0}


def without_repeats(texts):
    """The same removal with every window of every text in one table."""
    size = repeats.REPEAT_BYTES
    seen = Counter(t[p:p + size] for t in texts.values() for p in range(len(t) - size + 1))
    result = set()
    for i, text in texts.items():
        covered = np.zeros(len(text) + 1, int)
        for p in range(len(text) - size + 1):
            covered[p:p + size] |= seen[text[p:p + size]] > 1
        kept = bytes(b for b, c in zip(text, covered) if not c)
        result.add((i, len(text), int(covered.sum()), int((np.diff(np.append(0, covered)) == 1).sum()), kept))
    return result


def test_repeats_match_all_windows(spark):
    shuffler = random.Random(4)
    texts = {i: "".join(shuffler.choices("ab é", k=shuffler.choice([0, 199, 200, 400, 900]))) for i in range(25)}
    texts |= {50: "x" * 700, 51: "xy" * 150, 52: texts[5] * 2, 53: texts[6][:260] + "zz" + texts[7], 54: texts[8]}
    found = repeats.remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    assert {(*r[:4], bytes(r.kept)) for r in found} == without_repeats({i: t.encode() for i, t in texts.items()})


def test_surroundings_of_a_common_line_never_fill_one_task(spark, monkeypatch):
    compare = repeats.repeats_in_bin

    def bounded(contexts):
        assert contexts.groupby("anchor").size().max() <= 10
        return compare(contexts)

    monkeypatch.setattr(repeats, "BIN_CONTEXTS", 10)
    monkeypatch.setattr(repeats, "repeats_in_bin", bounded)
    shuffler = random.Random(6)
    line, *others = ["".join(shuffler.choices("abcdefgh é", k=n)) for n in (150, *[300] * 80)]
    texts = {i: others[2 * i] + line + others[2 * i + 1] for i in range(40)}
    texts |= {50: others[0][-60:] + line + "other", 51: "x" + line + others[3][:80], 52: others[4] + "y"}
    found = repeats.remove_repeats(spark.createDataFrame(list(texts.items()), "doc_id long, text string")).collect()
    expected = without_repeats({i: t.encode() for i, t in texts.items()})
    assert {(*r[:4], bytes(r.kept)) for r in found} == expected
    assert {r[0] for r in expected if r[2]} == {0, 1, 2, 50, 51, 52}


def test_encoding_matches_the_tokenizer_library(texts):
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library = Tokenizer.from_file(path)
    library.no_padding()
    library.no_truncation()
    with open(path, encoding="utf-8") as source:
        vocabulary = bpe.WordBpe(source.read())
    shuffler = random.Random(1)
    odd = ["".join(shuffler.choices("abC's ΣİßÉ\x1c\x85​½９\n日😀_-", k=40)) for _ in range(2000)]
    for text in [*texts.values(), *odd, "a" * 3000, "x<|endoftext|> y<|startoftext|>"]:
        ids = library.encode(text, add_special_tokens=False).ids
        packed = vocabulary.encode(text)
        assert np.frombuffer(packed, "<u4").tolist() == ids
        assert vocabulary.decode(packed) == library.decode(ids, skip_special_tokens=False)


def test_conversations_read_back(spark):
    ranks = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
    shuffler = random.Random(2)
    # Made up for the test: texts full of control strings and pieces of them.
    pieces = [*chat_format.CONTROL_STRINGS, "<", "\\", "s>", "|end|>", "é", " "]
    turns = [(c, t, r, "".join(shuffler.choices(pieces, k=6)))
             for c in range(20) for t, r in enumerate(["user", "assistant"] * 2)]
    formatted = chat_format.format_conversations(
        spark.createDataFrame(turns, "conv_id long, turn long, role string, text string"), ranks)
    for row in chat_format.conversation_digests(formatted, ranks).collect():
        own = [t for t in turns if t[0] == row.conv_id]
        said = "".join(t[3] for t in own if t[2] == "assistant")
        assert row.turns_sha256 == hashlib.sha256("".join(f"{r}\n{t}\n" for _, _, r, t in own).encode()).hexdigest()
        assert (row.loss_chars, row.loss_sha256) == (len(said), hashlib.sha256(said.encode()).hexdigest())


def test_fingerprints_locate_an_edit(spark):
    rows = [("One, two.\nThree, four. Five", "One, two.\nThree, 4. Five")]
    table = spark.createDataFrame(rows, "a string, b string")
    table = fingerprints.with_fingerprint(fingerprints.with_fingerprint(table, "a", "x"), "b", "y")
    found = table.select(fingerprints.likeness("x", "x"), fingerprints.likeness("x", "y"),
                         fingerprints.edited_passages("x", "y")).first()
    assert (found[0], found[1]) == (1.0, 0.8)
    assert [tuple(p) for p in found[2]] == [(1, 1)]


def test_scores_beat_single_words_on_held_out_texts(spark, texts, folder):
    scored = {r.doc_id: r for r in ngram_lm.text_scores(spark, folder).collect()}
    tokens = {i: [*re.findall(WORD, lowered(t)), None] for i, t in texts.items()}
    counts = Counter(w for i, ws in tokens.items() if not scored[i].held_out for w in ws)
    total, distinct = sum(counts.values()), len(counts)
    for i, words in tokens.items():
        base = sum(np.log10((counts[w] + 0.1) / (total + 0.1 * (distinct + 1))) for w in words)
        assert scored[i].base_score == pytest.approx(base)
        assert (scored[i].n_tokens, scored[i].train_tokens) == (len(words), total)
    held = [r for r in scored.values() if r.held_out]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_chain_marginals_match_plain_recursion():
    rng = np.random.default_rng(0)
    n, change, start = 600, rng.normal(size=(2, 2)), rng.normal(size=2)
    scores, first = rng.normal(size=n) * 2, rng.random(n) < 0.02
    first[0] = True
    step = [[[np.exp((start[b] if first[i] else change[a, b]) + scores[i] * b) for b in (0, 1)] for a in (0, 1)]
            for i in range(n)]
    ahead, behind = [np.ones(2)], [np.ones(2)]
    for i in range(n):
        ahead.append(np.array(step[i][0]) if first[i] else ahead[-1] @ np.array(step[i]))
        ahead[-1] = ahead[-1] / ahead[-1].sum()
    for i in range(n - 1, 0, -1):
        behind.append(np.array(step[i]) @ behind[-1])
        behind[-1] = behind[-1] / behind[-1].sum()
    expected = [(a * b)[1] / (a * b).sum() for a, b in zip(ahead[1:], behind[::-1])]
    assert np.allclose(toxicity.marginals(scores, first, change, start)[0], expected)


@pytest.mark.parametrize("header", ["", "This page was archived by the public library of a small town on the coast.\n"])
def test_toxicity_on_held_out_labels(spark, header):
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(f"{folder}/labels.parquet").select("doc_id", "toxic")
    # Made up for the test: a header that all texts share.
    documents = spark.read.parquet(f"{folder}/documents.parquet").withColumn("text", F.concat(F.lit(header), "text"))
    scores = toxicity.score_toxicity(documents, toxicity.toxicity_model(documents, labels)).filter(
        toxicity.held_out(5)).withColumn("predicted", (F.col("score") >= 0.5).cast("int")).join(
        labels, "doc_id").toPandas()
    hit = ((scores.predicted == 1) & (scores.toxic == 1)).sum()
    assert hit / (scores.predicted == 1).sum() > 0.85
    assert hit / (scores.toxic == 1).sum() > 0.85


def test_mixing_reaches_its_targets(spark, folder):
    targets = {"en": 0.4, "de": 0.2, "es": 0.2, "fr": 0.2}
    documents = spark.read.parquet(f"{folder}/documents.parquet")
    labelled = documents.select("doc_id", F.col("lang").alias("domain"))
    for least in (0.0, 1.0):
        rates = source_mixing.mixing_rates(documents, labelled, targets, least).toPandas()
        weight = (rates.n_tokens * rates.rate).to_numpy()
        reached = weight @ np.stack(rates.posterior) / weight.sum()
        assert np.allclose(reached, list(targets.values()), atol=2e-3)
        assert rates.rate.min() >= least


def test_mixing_judges_documents_with_many_copies(spark):
    rows = [(i, "the cat and the dog") for i in range(60)]
    rows += [(100 + i, f"der hund und die katze {i}") for i in range(20)]
    rows += [(200 + i, f"the bird and the fish {i}") for i in range(20)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    labelled = documents.select("doc_id", F.when(F.col("text").startswith("der"), "de").otherwise("en").alias("domain"))
    judged = source_mixing.domain_posteriors(documents, labelled, ["en", "de"]).toPandas()
    assert sorted(judged.doc_id) == sorted(i for i, _ in rows)
    assert all((p[1] > 0.5) == (100 <= i < 200) for i, p in zip(judged.doc_id, judged.posterior))
