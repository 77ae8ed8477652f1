"""Scoring texts with an interpolated bigram model learned from the corpus.

Counting and looking up n-grams as rows would shuffle every word several times.
Here each run of documents asks for the counts of its distinct n-grams in
packed arrays, one per hash bucket. A bucket adds up what all runs counted and
answers each run in the order it asked. Corpus-wide counts are never gathered
in one place: they stay dealt over buckets, whose number follows the corpus.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.llm.frames import read_documents, stage, whole_texts
from razao.llm.wordhash import Words, mix, text_runs

RUN_TOKENS = 1_500_000            # words whose n-grams are counted together, a longer text being a run of its own
BUCKET_TOKENS = 2_000_000       # words of the corpus per bucket of n-grams
ADDED = 0.1                     # to each word's count in the base distribution
FOLDS = 10                      # fold 0 is held out; fold TUNING learns the mixture weights only
TUNING = 1
LARGEST_CONTEXT = 40            # context frequencies are told apart by powers of two up to this one
RATIO_STEPS = 16                # histogram steps per doubling, when fitting the mixture

_END, _BEGIN = mix(np.array([2001, 2002], np.uint64))
_WORD, _PAIR = np.uint64(0), np.uint64(1)


def fold_of(id_column: str = "doc_id"):
    return F.crc32(F.col(id_column).cast("string")) % FOLDS


def pack_words(words: np.ndarray) -> tuple[bytes, bytes]:
    """A run's distinct word hashes, frequent ones first, and its tokens as compressed places among them."""
    order = np.argsort(words)
    ranked = words[order]
    new = np.append(True, ranked[1:] != ranked[:-1])
    n = np.diff(np.append(np.flatnonzero(new), len(words)))
    by_count = np.argsort(-n, kind="stable")
    place = np.empty(len(n), "<u4")
    place[by_count] = np.arange(len(n))
    tokens = np.empty(len(words), "<u4")
    tokens[order] = place[np.cumsum(new) - 1]
    planes = np.ascontiguousarray(tokens.view(np.uint8).reshape(-1, 4).T)
    return ranked[new][by_count].tobytes(), pa.compress(planes.tobytes(), "zstd", asbytes=True)


def unpack_words(distinct: bytes, tokens: bytes, n: int) -> np.ndarray:
    planes = np.frombuffer(pa.decompress(tokens, 4 * n, "zstd", asbytes=True), np.uint8).reshape(4, -1)
    return np.frombuffer(distinct, np.uint64)[np.ascontiguousarray(planes.T).view("<u4").ravel()]


class RunKeys:
    """The distinct words and word pairs of a run, sorted by key; the lowest bit tells them apart.

    ``run`` holds each token's hash, an end mark closing each text. A pair is
    a token with the one before it, or with a begin mark.
    """

    def __init__(self, run: dict):
        self.lengths = np.frombuffer(run["lengths"], np.int64)
        words = unpack_words(run["distinct"], run["tokens"], run["n_tokens"])
        self.firsts = np.cumsum(self.lengths) - self.lengths
        before = np.concatenate((words[:1], words[:-1]))
        before[self.firsts] = _BEGIN
        every = np.concatenate((words, mix(before * np.uint64(0x9E3779B97F4A7C15) + words), [_BEGIN]))
        every &= ~np.uint64(1)
        every[len(words):-1] |= _PAIR
        order = np.argsort(every)
        ranked = every[order]
        new = np.append(True, ranked[1:] != ranked[:-1])
        self.keys = ranked[new]
        self.places = np.empty(len(every), np.uint32)
        self.places[order] = np.cumsum(new) - 1
        self.counts = np.bincount(self.places[:-1], minlength=len(self.keys))
        #: The begin mark is counted once a text, but is no word.
        self.begin = self.places[-1]

    def of_tokens(self, counts: np.ndarray, contexts: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """The counts of each token, of the context before it, and of both as a pair."""
        word, pair = self.places[:-1].reshape(2, -1)
        before = np.concatenate((word[:1], word[:-1]))
        before[self.firsts] = self.begin
        return counts[word], contexts[before], contexts[pair]


def _runs(documents: DataFrame) -> DataFrame:
    """Documents packed into runs of one fold each: ids, token counts, token hashes and held-out flag."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = {k: ([], [], []) for k in ("held out", "tuning", "counted")}
        numbers = count(TaskContext.get().partitionId() << 32)

        def send(kind: str) -> pa.RecordBatch:
            ids, lengths, words = waiting[kind]
            ids, lengths, words = pa.concat_arrays(ids), np.concatenate(lengths), np.concatenate(words)
            waiting[kind] = ([], [], [])
            distinct, tokens = pack_words(words)
            return pa.RecordBatch.from_arrays(
                [pa.array([next(numbers)]), pa.array([kind]), pa.array([len(words)]),
                 pa.ListArray.from_arrays(pa.array([0, len(ids)], pa.int32()), ids),
                 pa.array([lengths.astype("<i8").tobytes()], pa.binary()), pa.array([distinct], pa.binary()),
                 pa.array([tokens], pa.binary())],
                ["run", "kind", "n_tokens", "doc_ids", "lengths", "distinct", "tokens"])

        for batch in batches:
            folds = batch.column("fold").to_numpy()
            for row, data, offsets in text_runs(batch.column("text")):
                words = Words(data, offsets)
                ended = np.insert(words.hashes, words.bounds[1:], _END)
                lengths = words.counts + 1
                part = folds[row:row + len(lengths)]
                for kind, chosen in (("held out", part == 0), ("tuning", part == TUNING), ("counted", part > TUNING)):
                    if chosen.any():
                        held = waiting[kind]
                        held[0].append(batch.column("doc_id").slice(row, len(part)).filter(pa.array(chosen)))
                        held[1].append(lengths[chosen])
                        held[2].append(ended[np.repeat(chosen, lengths)])
                        if sum(map(len, held[2])) >= RUN_TOKENS:
                            yield send(kind)
        for kind, held in waiting.items():
            if held[0]:
                yield send(kind)

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(pack, f"run long, kind string, n_tokens long, doc_ids array<{kind}>, "
                                      "lengths binary, distinct binary, tokens binary")


def pack_counts(counts: np.ndarray) -> bytes:
    return pa.compress(counts.astype("<u4").tobytes(), "zstd", asbytes=True)


def unpack_counts(packed: bytes, n: int) -> np.ndarray:
    return np.frombuffer(pa.decompress(packed, 4 * n, "zstd", asbytes=True), "<u4")


def _corpus_counts(runs: DataFrame, buckets: int) -> DataFrame:
    """For each run and bucket, the corpus counts of its n-grams; and each bucket's words in all, without counts."""
    shift = np.uint64(64 - buckets.bit_length() + 1)

    def ask(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for run in batch.to_pylist():
                own = RunKeys(run)
                counted = own.counts.copy()
                counted[own.begin] = len(own.lengths)
                # Tuning texts count as words only, held-out ones not at all.
                counts = [own.counts * (run["kind"] != "held out"), counted * (run["kind"] == "counted")]
                bucket = (own.keys >> shift).astype(np.int64) if buckets > 1 else np.zeros(len(own.keys), np.int64)
                cuts = np.searchsorted(bucket, np.arange(buckets + 1))
                spans = [(b, i, j) for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if i < j]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b for b, _, _ in spans], pa.int64()), pa.array([run["run"]] * len(spans), pa.int64()),
                     pa.array([own.keys[i:j].tobytes() for _, i, j in spans], pa.binary()),
                     *(pa.array([pack_counts(c[i:j]) for _, i, j in spans], pa.binary()) for c in counts)],
                    ["bucket", "run", "keys", "counts", "contexts"])

    def answer(asked: pd.DataFrame) -> pd.DataFrame:
        sizes = [len(k) // 8 for k in asked["keys"]]
        keys = np.concatenate([np.frombuffer(k, np.uint64) for k in asked["keys"]])
        order = np.argsort(keys)
        ranked = keys[order]
        opens = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        found, totals = {}, {}
        for name in ("counts", "contexts"):
            given = np.concatenate([unpack_counts(c, n) for c, n in zip(asked[name], sizes)])
            totals[name] = np.add.reduceat(given[order].astype(np.int64), opens)
            every = np.empty(len(keys), np.int64)
            every[order] = np.repeat(totals[name], np.diff(np.append(opens, len(keys))))
            found[name] = [*map(pack_counts, np.split(every, np.cumsum(sizes)[:-1])), None]
        seen = totals["counts"][((ranked[opens] & np.uint64(1)) == _WORD) & (totals["counts"] > 0)]
        return pd.DataFrame({
            "bucket": asked["bucket"].iloc[0], "run": np.append(asked["run"].to_numpy(), 0),
            "n_keys": [*sizes, 0], **found,
            "n_words": [*[0] * len(asked), int(seen.sum())], "n_distinct": [*[0] * len(asked), len(seen)]})

    return runs.mapInArrow(
        ask, "bucket long, run long, keys binary, counts binary, contexts binary"
    ).groupBy("bucket").applyInPandas(
        answer, "bucket long, run long, n_keys long, counts binary, contexts binary, n_words long, n_distinct long")


def _token_ratios(run: pd.Series, answers: pd.DataFrame, n_words: int, n_distinct: int):
    """Per token of a run: the word's count, log10 of its base probability, its context's frequency class,
    and how many times likelier the context makes it."""
    own = RunKeys(run)
    answers = answers.sort_values("bucket")
    word, context, pair = own.of_tokens(*(np.concatenate(
        [unpack_counts(c, n) for c, n in zip(answers[name], answers["n_keys"])]).astype(np.float64)
        for name in ("counts", "contexts")))
    base = (word + ADDED) / (n_words + ADDED * (n_distinct + 1))
    frequency = np.where(context > 0, np.minimum(np.log2(np.maximum(context, 1)).astype(int) + 1, LARGEST_CONTEXT), 0)
    return own.lengths, word, np.log10(base), frequency, pair / np.maximum(context, 1) / base


def mixture_weights(histogram: pd.DataFrame) -> np.ndarray:
    """The bigram estimate's weight in each context-frequency class, by expectation-maximisation.

    ``histogram`` counts the held-out tokens by class and likelihood ratio,
    which is all that the update needs. A weight of 0.5 observation keeps
    classes without tokens defined.
    """
    weights = np.full(LARGEST_CONTEXT + 1, 0.5)
    frequency = histogram["frequency"].to_numpy(int)
    ratio = np.where(histogram["step"] < -500, 0.0, 2.0 ** (histogram["step"].to_numpy(float) / RATIO_STEPS))
    n = histogram["n"].to_numpy(float)
    total = np.bincount(frequency, n, LARGEST_CONTEXT + 1)
    for _ in range(200):
        w = weights[frequency]
        share = np.bincount(frequency, n * w * ratio / (w * ratio + 1 - w), LARGEST_CONTEXT + 1)
        weights = np.clip((share + 0.25) / (total + 0.5), 1e-6, 1 - 1e-3)
    weights[0] = 0                  # a context never counted says nothing
    return weights


def score_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Score whole texts with a model learned from all documents that are not held out.

    A token is a word, A-Z in lower case, or the text's end. Its probability
    mixes the bigram's maximum-likelihood estimate with a base distribution
    over words. The weights depend on how often the context was counted, and
    are fitted on a tenth of the documents whose bigrams are not counted.

    Returns ``doc_id, n_tokens, n_known, train_tokens, base_score, score``;
    both scores are log10 probabilities of the text. Null and empty texts
    consist of their end. Repeated rows count and are scored each time.
    """
    texts = whole_texts(documents, id_column, text_column)
    runs = stage(_runs(texts.withColumn("fold", fold_of())), "token-runs")
    tokens = runs.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    buckets = 1 << (tokens // BUCKET_TOKENS).bit_length()
    counts = stage(_corpus_counts(runs, buckets), "ngram-counts")
    n_words, n_distinct = counts.agg(F.coalesce(F.sum("n_words"), F.lit(0)),
                                     F.coalesce(F.sum("n_distinct"), F.lit(0))).first()
    answers = counts.filter("counts is not null").select("run", "bucket", "n_keys", "counts", "contexts")

    def tally(run: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
        _, _, _, frequency, ratio = _token_ratios(run.iloc[0], answered, n_words, n_distinct)
        step = np.where(ratio > 0, np.round(np.log2(np.maximum(ratio, 1e-9)) * RATIO_STEPS), -1000).astype(int)
        return pd.DataFrame({"frequency": frequency, "step": step, "n": 1}).groupby(
            ["frequency", "step"], as_index=False)["n"].sum()

    tuning = runs.filter("kind = 'tuning'")
    weights = mixture_weights(
        tuning.groupBy("run").cogroup(answers.join(tuning.select("run"), "run", "left_semi").groupBy("run"))
        .applyInPandas(tally, "frequency int, step int, n long")
        .groupBy("frequency", "step").agg(F.sum("n").alias("n")).toPandas())

    def score(run: pd.DataFrame, answered: pd.DataFrame) -> pd.DataFrame:
        lengths, word, base, frequency, ratio = _token_ratios(run.iloc[0], answered, n_words, n_distinct)
        starts = np.cumsum(lengths) - lengths
        weight = weights[frequency]
        return pd.DataFrame({
            "doc_id": run.iloc[0]["doc_ids"], "n_tokens": lengths,
            "n_known": np.add.reduceat((word > 0).astype(np.int64), starts), "train_tokens": n_words,
            "base_score": np.add.reduceat(base, starts),
            "score": np.add.reduceat(base + np.log10(1 - weight + weight * ratio), starts)})

    kind = texts.schema["doc_id"].dataType.simpleString()
    return runs.groupBy("run").cogroup(answers.groupBy("run")).applyInPandas(
        score, f"doc_id {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double")


def text_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with the model of the documents that are not held out."""
    return score_texts(read_documents(spark, data_dir)).select(
        "doc_id", (fold_of() == 0).alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")
