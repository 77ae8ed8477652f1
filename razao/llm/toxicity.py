"""Toxic spans and documents, by a linear-chain conditional random field over words."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.llm.frames import read_documents, whole_texts, with_row_ids
from razao.llm.wordhash import RangeHash, Words, mix, text_runs

#: Bytes of labelled text of each class that training reads at most, in whole documents up to LONGEST_SAMPLE.
SAMPLE_BYTES, LONGEST_SAMPLE = 3_000_000, 60_000

FEATURE_SLOTS = 1 << 18
PREFIX_BYTES = (3, 4, 5, 6, 7, 8)
LEAST_EVIDENCE = 25.0           # log-likelihood ratio from which a word part marks toxic tokens
PASSES, STEP, DECAY = 60, 0.3, 1e-4
BLOCK = 256                     # tokens that one vectorised step of the chain spans

_PUNCTUATION = np.isin(np.arange(256), [b for b in range(0x21, 0x7F) if not chr(b).isalnum()])


@dataclass
class Tagger:
    """Weights of a two-state chain: state 1 is toxic."""

    weights: np.ndarray         # by feature slot
    bias: float
    change: np.ndarray          # transition scores, from state to state
    start: np.ndarray
    calibration: np.ndarray     # of the document score: constant, expected toxic words, chance of any


def lowered(data: np.ndarray) -> np.ndarray:
    """UTF-8 bytes with the capital letters of Latin-1 in lower case (Words does A-Z)."""
    data = data.copy()
    capital = np.flatnonzero((data[1:] >= 0x80) & (data[1:] <= 0x9E) & (data[1:] != 0x97) & (data[:-1] == 0xC3)) + 1
    data[capital] += 0x20
    return data


def token_features(data: np.ndarray, offsets: np.ndarray) -> tuple[Words, np.ndarray]:
    """A run's words, and the feature slots of each: the word without punctuation, and its beginnings."""
    words = Words(lowered(data), offsets)
    starts, stops = words.starts.copy(), words.stops.copy()
    for _ in range(3):
        stops -= (stops - starts > 1) & _PUNCTUATION[data[stops - 1]]
    for _ in range(2):
        starts += (stops - starts > 1) & _PUNCTUATION[data[starts]]
    parts = [words.range_hash(starts, stops)]
    parts += [mix(words.range_hash(starts, np.minimum(stops, starts + n)) + np.uint64(n)) for n in PREFIX_BYTES]
    return words, np.stack([(p % np.uint64(FEATURE_SLOTS)).astype(np.int32) for p in parts])


def marginals(scores: np.ndarray, first: np.ndarray, change: np.ndarray, start: np.ndarray
              ) -> tuple[np.ndarray, np.ndarray]:
    """Forward-backward over many chains laid end to end.

    ``scores`` are the tokens' log-odds of state 1, ``first`` marks where a
    chain begins. Each block of tokens is reduced to the 2x2 product of its
    transitions, with all blocks advancing together; their products then link
    the blocks. Returns each token's probability of state 1, and the expected
    number of transitions from state to state.
    """
    n = len(scores)
    columns = -(-n // BLOCK)
    weight = np.exp(np.clip(scores, -30, 30))
    move = np.empty((2, 2, columns * BLOCK))
    for a in (0, 1):
        for b in (0, 1):
            step = np.where(first, np.exp(start[b]), np.exp(change[a, b]))
            move[a, b, :n] = step * weight if b else step
            move[a, b, n:] = a == b
    move /= move.max(axis=(0, 1))
    move = np.ascontiguousarray(move.reshape(2, 2, columns, BLOCK).transpose(3, 0, 1, 2))

    product = np.zeros((2, 2, columns))
    product[0, 0] = product[1, 1] = 1
    for m in move:
        product = product[:, :1] * m[0] + product[:, 1:] * m[1]
        product /= product.sum(axis=(0, 1))
    ahead, behind = np.ones((2, columns)), np.ones((2, columns))
    for k in range(1, columns):
        v = ahead[:, k - 1] @ product[:, :, k - 1]
        ahead[:, k] = v / v.sum()
        v = product[:, :, columns - k] @ behind[:, columns - k]
        behind[:, columns - k - 1] = v / v.sum()

    before = np.empty((BLOCK, 2, columns))
    state = ahead
    for t, m in enumerate(move):
        before[t] = state
        state = state[0] * m[0] + state[1] * m[1]
        state = state / state.sum(axis=0)
    toxic = np.empty((BLOCK, columns))
    pairs = np.empty((BLOCK, 2, 2, columns))
    state = behind
    for t in range(BLOCK - 1, -1, -1):
        joint = before[t][:, None] * move[t] * state
        pairs[t] = joint / joint.sum(axis=(0, 1))
        toxic[t] = pairs[t][:, 1].sum(axis=0)
        state = (move[t] * state).sum(axis=1)
        state = state / state.sum(axis=0)
    inner = pairs.transpose(1, 2, 3, 0).reshape(2, 2, -1)[:, :, :n]
    return toxic.T.ravel()[:n], (inner * ~first).sum(axis=2)


def logistic_fit(inputs: np.ndarray, labels: np.ndarray) -> np.ndarray:
    """Logistic regression by Newton's method, lightly regularised."""
    weights = np.zeros(inputs.shape[1])
    for _ in range(25):
        p = 1 / (1 + np.exp(-np.clip(inputs @ weights, -30, 30)))
        slope = inputs.T @ (labels - p) - 0.1 * weights
        bend = (inputs * (p * (1 - p))[:, None]).T @ inputs + 0.1 * np.eye(len(weights))
        weights += np.linalg.solve(bend, slope)
    return weights


def document_inputs(toxic: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Per document: 1, the log of its expected toxic words, and the chance that it has any."""
    sums = np.concatenate(([0.0], np.cumsum(toxic)))
    clean = np.concatenate(([0.0], np.cumsum(np.log1p(-np.minimum(toxic, 1 - 1e-9)))))
    expected = np.maximum(sums[bounds[1:]] - sums[bounds[:-1]], 0)
    return np.stack([np.ones(len(expected)), np.log1p(expected),
                     -np.expm1(clean[bounds[1:]] - clean[bounds[:-1]])], axis=1)


def label_tokens(slots: np.ndarray, document: np.ndarray, toxic: np.ndarray) -> np.ndarray:
    """Mark the tokens of toxic documents that hold a word part typical of these.

    A part is typical if the likelihood ratio of its document counts is high
    and toxic documents have it far more often.
    """
    marked = np.zeros(len(document), bool)
    share = np.clip(toxic.mean(), 1e-6, 1 - 1e-6)
    for part in slots:
        seen = np.unique(document.astype(np.int64) * FEATURE_SLOTS + part)
        counts = np.zeros((2, FEATURE_SLOTS))
        for c in (0, 1):
            counts[c] = np.bincount(seen[toxic[seen // FEATURE_SLOTS] == c] % FEATURE_SLOTS, minlength=FEATURE_SLOTS)
        total = np.maximum(counts.sum(axis=0), 1)
        rate = counts / total
        gain = 2 * (counts[1] * np.log(np.maximum(rate[1], 1e-12) / share)
                    + counts[0] * np.log(np.maximum(rate[0], 1e-12) / (1 - share)))
        odds = rate[1] * (1 - share) >= 8 * rate[0] * share
        marked |= ((gain >= LEAST_EVIDENCE) & odds)[part]
    return marked & (toxic[document] == 1)


def train(texts: pa.Array, toxic: np.ndarray) -> Tagger:
    """Fit the chain on the labelled documents of a bounded sample."""
    slots, firsts, bounds = [], [], [np.zeros(1, np.int64)]
    for _, data, offsets in text_runs(texts):
        words, found = token_features(data, offsets)
        first = np.zeros(len(words.starts), bool)
        first[words.bounds[:-1][words.counts > 0]] = True
        slots.append(found)
        firsts.append(first)
        bounds.append(words.bounds[1:] + bounds[-1][-1])
    slots, first, bounds = np.concatenate(slots, 1), np.concatenate(firsts), np.concatenate(bounds)
    document = np.repeat(np.arange(len(toxic)), np.diff(bounds))
    tags = label_tokens(slots, document, toxic).astype(float)

    model = Tagger(np.zeros(FEATURE_SLOTS, np.float32), -3.0, np.zeros((2, 2)), np.zeros(2), np.zeros(3))
    seen_moves = np.zeros((2, 2))
    inner = np.flatnonzero(~first)
    np.add.at(seen_moves, (tags[inner - 1].astype(int), tags[inner].astype(int)), 1)
    squares, bias_squares, move_squares = np.full(FEATURE_SLOTS, 1e-6), 1e-6, np.full((2, 2), 1e-6)
    for _ in range(PASSES):
        scores = model.bias + model.weights[slots].sum(axis=0)
        p, moves = marginals(scores, first, model.change, model.start)
        error = tags - p
        slope = sum(np.bincount(part, error, FEATURE_SLOTS) for part in slots) - DECAY * model.weights
        squares += slope ** 2
        model.weights += (STEP * slope / np.sqrt(squares)).astype(np.float32)
        bias_squares += error.sum() ** 2
        model.bias += STEP * error.sum() / np.sqrt(bias_squares)
        slope = seen_moves - moves
        move_squares += slope ** 2
        model.change += STEP * slope / np.sqrt(move_squares)
    p, _ = marginals(model.bias + model.weights[slots].sum(axis=0), first, model.change, model.start)
    model.calibration = logistic_fit(document_inputs(p, bounds), toxic)
    return model


def fit_toxicity(documents: DataFrame, labels: DataFrame) -> Tagger | None:
    """Train on ``documents`` whose id has a label ``toxic`` of 0 or 1 in ``labels``.

    Reads whole documents chosen by a hash of their text, up to SAMPLE_BYTES
    of either class; equal texts count once. None if a class
    is missing. Labels meet the texts' lengths and hashes first, so that only
    the short list of chosen documents is joined to texts.
    """
    texts = documents.select("doc_id", "text", F.xxhash64("text").alias("hash"))
    known = labels.filter(F.col("toxic").isin(0, 1)).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    rows = texts.select("doc_id", "hash", F.octet_length("text").alias("bytes")).filter(
        F.col("bytes").between(1, LONGEST_SAMPLE)).join(known, "doc_id")
    sizes = {r.toxic: r.bytes for r in rows.groupBy("toxic").agg(F.sum("bytes").alias("bytes")).collect()}
    if len(sizes) < 2:
        return None
    chance = F.pmod("hash", F.lit(1 << 30)) / (1 << 30)
    chosen = rows.filter(chance < F.when(F.col("toxic") == 1, SAMPLE_BYTES / sizes[1]).otherwise(
        SAMPLE_BYTES / sizes[0])).select("doc_id", "hash", "toxic").distinct()
    sample = texts.join(F.broadcast(chosen), ["doc_id", "hash"]).groupBy("hash").agg(
        F.min(F.struct("text", "toxic")).alias("row")).select("row.*").orderBy("text").toArrow()
    toxic = sample.column("toxic").to_numpy()
    return train(sample.column("text").combine_chunks(), toxic) if len(set(toxic)) == 2 else None


def score_toxicity(documents: DataFrame, model: Tagger | None, id_column: str = "doc_id",
                   text_column: str = "text") -> DataFrame:
    """Score whole texts, and locate what makes them toxic.

    Returns ``doc_id, score, spans``: a score from 0 to 1, and the byte ranges
    (start, stop) of neighbouring words more likely toxic than not. Null and
    empty texts get the score of a text without toxic words. Without a model
    every score is 0. Repeated rows are scored each time.
    """
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tagger = shared.value
        for batch in batches:
            for row, data, offsets in text_runs(batch.column("text")):
                n = len(offsets) - 1
                scores, spans, at = np.zeros(n), pa.array([[]] * n, span_type), None
                if tagger:
                    words, slots = token_features(data, offsets)
                    first = np.zeros(len(words.starts), bool)
                    first[words.bounds[:-1][words.counts > 0]] = True
                    emitted = np.full(len(first), tagger.bias)
                    for part in slots:
                        emitted += tagger.weights[part]
                    toxic = marginals(emitted, first, tagger.change, tagger.start)[0] if len(first) else emitted
                    inputs = document_inputs(toxic, words.bounds)
                    scores = 1 / (1 + np.exp(-np.clip(inputs @ tagger.calibration, -30, 30)))
                    hit = toxic >= 0.5
                    opens = np.flatnonzero(hit & (first | ~np.concatenate(([False], hit[:-1]))))
                    closes = np.flatnonzero(hit & np.append(first[1:] | ~hit[1:], True)[:len(hit)])
                    at = np.searchsorted(opens, words.bounds)
                    base = offsets[np.searchsorted(words.bounds, opens, "right") - 1]
                    pairs = pa.StructArray.from_arrays(
                        [pa.array(words.starts[opens] - base), pa.array(words.stops[closes] - base)],
                        ["start", "stop"])
                    spans = pa.ListArray.from_arrays(pa.array(at, pa.int32()), pairs)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, n), pa.array(scores), spans], ["doc_id", "score", "spans"])

    span_type = pa.list_(pa.struct([("start", pa.int64()), ("stop", pa.int64())]))
    texts = whole_texts(documents, id_column, text_column)
    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(score, f"doc_id {kind}, score double, spans array<struct<start:long,stop:long>>")


def held_out(parts: int):
    """Whether a document is kept from learning: one in ``parts``, by a checksum of its id."""
    return F.crc32(F.col("doc_id").cast("string")) % parts == 0


def toxicity_model(documents: DataFrame, labels: DataFrame) -> Tagger | None:
    """Learn from the labelled documents that are not held out."""
    return fit_toxicity(documents, labels.filter(~held_out(5)))


def drop_toxic(documents: DataFrame, labels: DataFrame, threshold: float = 0.5) -> DataFrame:
    """The documents that score below ``threshold``, with all their columns; ids may be null or repeated."""
    rows = with_row_ids(documents)
    scores = score_toxicity(rows, toxicity_model(documents, labels), "_row")
    rejected = scores.filter(F.col("score") >= threshold).select(F.col("doc_id").alias("_row"))
    return rows.join(rejected, "_row", "left_anti").select(documents.columns)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document, learning from the labels of four in five."""
    documents = read_documents(spark, data_dir)
    model = toxicity_model(documents, spark.read.parquet(f"{data_dir}/labels.parquet"))
    return score_toxicity(documents, model).select(
        "doc_id", held_out(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"),
        "spans")
