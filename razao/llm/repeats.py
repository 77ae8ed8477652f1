"""Removing long byte strings that occur more than once in the corpus.

Sorting every suffix of the corpus would need many times its size. Instead,
each window of REPEAT_BYTES is assigned to an anchor: the short string in it
whose hash is smallest. Equal windows have equal anchors, so most text is
settled by comparing anchors and their surroundings as a whole. Only where
surroundings differ are single windows compared. Their sorted order is refined
by eight bytes at a time, and windows still tied after the last are repeats.
An anchor with too many surroundings for one task has its windows dealt over
all tasks by a digest of their bytes.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from razao.llm.frames import join_groups, read_documents, stage, whole_texts
from razao.llm.wordhash import RangeHash, mix, text_runs

REPEAT_BYTES = 200
ANCHOR_BYTES = 32
BIN_CONTEXTS = 20_000           # surroundings compared in one task, on average, and most of one anchor; 300 bytes each
_PLACES = REPEAT_BYTES - ANCHOR_BYTES + 1       # of an anchor in a window
_LOW = np.uint64(0xFFFFFFFF)


def find_anchors(data: np.ndarray, offsets: np.ndarray, range_hash: RangeHash) -> tuple[np.ndarray, ...]:
    """The stretches of windows that share an anchor: first and last window start, anchor start, anchor hash."""
    n_anchors = len(data) - ANCHOR_BYTES + 1
    n_windows = len(data) - REPEAT_BYTES + 1
    if n_windows < 1:
        return (np.zeros(0, np.int64),) * 3 + (np.zeros(0, np.uint64),)
    at = np.arange(n_anchors)
    hashes = range_hash(at, at + ANCHOR_BYTES)
    # Smallest hash first, then leftmost: both depend on the window's bytes alone.
    keys = (hashes & ~_LOW) | at.astype(np.uint64)
    blocks = np.append(keys, np.full(-n_anchors % _PLACES, 2**64 - 1, np.uint64)).reshape(-1, _PLACES)
    ahead = np.minimum.accumulate(blocks[:, ::-1], axis=1)[:, ::-1].ravel()[:n_windows]
    behind = np.minimum.accumulate(blocks, axis=1).ravel()[_PLACES - 1:_PLACES - 1 + n_windows]
    anchor = (np.minimum(ahead, behind) & _LOW).astype(np.int64)
    inside = np.zeros(n_windows + 1, np.int64)
    long = np.diff(offsets) >= REPEAT_BYTES
    inside[offsets[:-1][long]] += 1
    inside[offsets[1:][long] - REPEAT_BYTES + 1] -= 1
    inside = np.cumsum(inside)[:-1] > 0
    changes = np.append(True, (anchor[1:] != anchor[:-1]) | ~inside[:-1])
    first = np.flatnonzero(inside & changes)
    changes = np.append((anchor[1:] != anchor[:-1]) | ~inside[1:], True)
    last = np.flatnonzero(inside & changes)
    return first, last, anchor[first], hashes[anchor[first]]


def anchors_of(texts: DataFrame) -> DataFrame:
    """A row per stretch of windows with one anchor; ``surroundings`` hashes all bytes of these windows."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_runs(batch.column("text")):
                range_hash = RangeHash(data)
                first, last, anchor, hashes = find_anchors(data, offsets, range_hash)
                text = np.searchsorted(offsets, first, "right") - 1
                around = range_hash(first, last + REPEAT_BYTES) ^ mix((anchor - first).astype(np.uint64))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(offsets) - 1).take(pa.array(text)),
                     pa.array(first - offsets[text]), pa.array((last - first + 1).astype(np.int32)),
                     pa.array((anchor - first).astype(np.int32)), pa.array(hashes.view(np.int64)),
                     pa.array(around.view(np.int64))],
                    ["doc_id", "first", "windows", "lead", "anchor", "surroundings"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(scan, f"doc_id {kind}, first long, windows int, lead int, anchor long, surroundings long")


def tied_windows(data: np.ndarray, starts: np.ndarray, groups: np.ndarray) -> np.ndarray:
    """Which windows equal another one of their group.

    All windows are merged into one order by refinement: tied ones are told
    apart by their next eight bytes, and those left alone drop out.
    """
    symbols = np.lib.stride_tricks.sliding_window_view(data, 8)
    tied = np.arange(len(starts))
    block = groups
    for depth in range(0, REPEAT_BYTES, 8):
        symbol = np.ascontiguousarray(symbols[starts[tied] + depth]).view(np.uint64).ravel()
        order = np.lexsort((symbol, block))
        block, symbol, tied = block[order], symbol[order], tied[order]
        new = np.append(True, (block[1:] != block[:-1]) | (symbol[1:] != symbol[:-1]))
        alone = new & np.append(new[1:], True)
        block = np.cumsum(new)[~alone]
        tied = tied[~alone]
        if not len(tied):
            break
    found = np.zeros(len(starts), bool)
    found[tied] = True
    return found


def repeats_in_bin(contexts: pd.DataFrame) -> pd.DataFrame:
    """Compare the windows of surroundings that share an anchor; returns the repeated stretches of each."""
    texts = [np.frombuffer(t, np.uint8) for t in contexts["bytes"]]
    windows, lead = contexts["windows"].to_numpy(), contexts["lead"].to_numpy()
    begins = np.cumsum([0, *map(len, texts)])[:-1]
    context = np.repeat(np.arange(len(texts)), windows)
    step = np.arange(len(context)) - np.repeat(np.cumsum(windows) - windows, windows)
    # Equal windows have their anchor at the same place.
    group = mix(contexts["anchor"].to_numpy().view(np.uint64)[context] + (lead[context] - step).astype(np.uint64))
    found = tied_windows(np.concatenate(texts), begins[context] + step, group)
    opens = found & np.append(True, ~found[:-1] | (context[1:] != context[:-1]))
    closes = found & np.append(~found[1:] | (context[1:] != context[:-1]), True)
    at = context[opens]
    first = contexts["first"].to_numpy()[at]
    return pd.DataFrame({"doc_id": contexts["doc_id"].to_numpy()[at], "start": first + step[opens],
                         "stop": first + step[closes] + REPEAT_BYTES})


def repeats_at_anchors(texts: DataFrame, anchors: list[int]) -> DataFrame:
    """The repeated windows at the given anchors, each compared by a 128-bit digest of its bytes."""
    wanted = np.array(anchors, np.int64).view(np.uint64)

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, data, offsets in text_runs(batch.column("text")):
                first, last, _, hashes = find_anchors(data, offsets, RangeHash(data))
                at = np.isin(hashes, wanted)
                windows = last[at] - first[at] + 1
                starts = np.arange(windows.sum()) + np.repeat(first[at] - np.cumsum(windows) + windows, windows)
                text = np.searchsorted(offsets, starts, "right") - 1
                whole = data.tobytes()
                digests = [hashlib.blake2b(whole[s:s + REPEAT_BYTES], digest_size=16).digest() for s in starts.tolist()]
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(row, len(offsets) - 1).take(pa.array(text)),
                     pa.array(starts - offsets[text]), pa.array(digests, pa.binary())], ["doc_id", "start", "digest"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    windows = texts.mapInArrow(scan, f"doc_id {kind}, start long, digest binary")
    return windows.withColumn("times", F.count(F.lit(1)).over(Window.partitionBy("digest"))).filter(
        "times > 1").select("doc_id", "start", (F.col("start") + REPEAT_BYTES).alias("stop"))


def repeated_spans(texts: DataFrame) -> DataFrame:
    """Byte spans ``doc_id, start, stop`` that repeated windows cover; they may overlap."""
    anchors = anchors_of(texts)
    seen = anchors.groupBy("anchor").agg(F.count(F.lit(1)).alias("size"), F.min("surroundings").alias("low"),
                                         F.max("surroundings").alias("high")).filter("size > 1")
    repeated = stage(join_groups(anchors, seen, ["anchor"], "doc_id", "size").drop("size"), "repeated-anchors")
    mixed = repeated.filter("low != high")
    alike = mixed.groupBy("anchor", "surroundings").agg(F.count(F.lit(1)).alias("size"),
                                                        F.min("doc_id").alias("first_id"))
    mixed = stage(join_groups(mixed, alike, ["anchor", "surroundings"], "doc_id", "size"), "mixed-anchors")
    whole = repeated.filter("low = high").select("doc_id", "first", "windows").unionByName(
        mixed.filter("size > 1").select("doc_id", "first", "windows")).select(
        "doc_id", F.col("first").alias("start"), (F.col("first") + F.col("windows") - 1 + REPEAT_BYTES).alias("stop"))

    # One document stands for all that have the same surroundings.
    chosen = mixed.filter("doc_id = first_id")
    # Each has over BIN_CONTEXTS rows, so the list is short.
    crowded = [r.anchor for r in chosen.groupBy("anchor").count().filter(F.col("count") > BIN_CONTEXTS).collect()]
    if crowded:
        whole = whole.unionByName(repeats_at_anchors(texts, crowded))
        chosen = chosen.filter(~F.col("anchor").isin(crowded))
    wanted = chosen.groupBy("doc_id").agg(
        F.collect_list(F.struct("first", "windows", "lead", "anchor", "surroundings")).alias("wanted"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, spans in zip(*(batch.column(c).to_pylist() for c in ("doc_id", "text", "wanted"))):
                data = text.encode()
                for span in {s["surroundings"]: s for s in spans}.values():
                    rows.append({**span, "doc_id": doc, "bytes": data[span["first"]:span["first"] + span["windows"]
                                                                      - 1 + REPEAT_BYTES]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                batch.schema.field("doc_id"), ("first", pa.int64()), ("windows", pa.int32()), ("lead", pa.int32()),
                ("anchor", pa.int64()), ("bytes", pa.binary())]))

    kind = texts.schema["doc_id"].dataType.simpleString()
    bins = 1 + mixed.count() // BIN_CONTEXTS
    compared = texts.join(wanted, "doc_id").mapInArrow(
        cut, f"doc_id {kind}, first long, windows int, lead int, anchor long, bytes binary").groupBy(
        F.pmod("anchor", F.lit(bins)).alias("bin")).applyInPandas(
        repeats_in_bin, f"doc_id {kind}, start long, stop long")
    return whole.unionByName(compared)


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Remove each byte covered by a string of REPEAT_BYTES that also starts anywhere else.

    Whole texts are compared as UTF-8 bytes, and strings never span two of
    them. Both places lose a repeated string, also within one text and when
    they overlap. Returns ``doc_id, n_bytes, n_removed, n_spans, kept``, where
    ``kept`` holds the remaining bytes and ``n_spans`` counts removed runs. Null
    texts are empty; short ones stay whole. Ids must be unique.
    """
    texts = whole_texts(documents, id_column, text_column)
    spans = repeated_spans(texts).groupBy("doc_id").agg(F.collect_list(F.struct("start", "stop")).alias("spans"))

    def remove(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column("text").to_pylist(), batch.column("spans").to_pylist()):
                data, kept, runs, stop = text.encode(), [], 0, -1
                for span in sorted(spans or [], key=lambda s: s["start"]):
                    if span["start"] > stop:
                        runs += 1
                        kept.append(data[max(stop, 0):span["start"]])
                    stop = max(stop, span["stop"])
                kept.append(data[max(stop, 0):])
                rest = b"".join(kept)
                rows.append((len(data), len(data) - len(rest), runs, rest))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array([r[i] for r in rows], pa.int64()) for i in range(3)),
                 pa.array([r[3] for r in rows], pa.binary())], ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.join(spans, "doc_id", "left").mapInArrow(
        remove, f"doc_id {kind}, n_bytes long, n_removed long, n_spans long, kept binary")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """What remains of every document once repeated strings are removed."""
    return remove_repeats(read_documents(spark, data_dir)).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
