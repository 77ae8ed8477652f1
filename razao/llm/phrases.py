"""Mining the phrases that a corpus uses far more often than their parts suggest.

Phrases are counted by dynamic itemset counting. The corpus is cut into shards
that are scanned in turn, over and over. A phrase joins the count at the next
shard once both its parts that are one word shorter have been seen often enough,
while these are still being counted themselves. It leaves after one full cycle,
when every shard has been counted exactly once for it. So phrases of all lengths
are counted side by side, and rare ones are never counted at all.

Counts stay dealt over hash buckets, whose number follows the corpus. Only one
array of fixed size is sent around: since when the phrases of a hash slot count
as frequent. If phrases share a slot, more of them get counted than necessary,
which costs time but changes no count.
"""

from __future__ import annotations

import zlib
from collections import defaultdict
from collections.abc import Iterator
from hashlib import blake2b
from itertools import count

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from razao.llm.frames import join_groups, read_documents, stage
from razao.llm.wordhash import RangeHash, mix
from razao.session import work_dir

LONGEST = 5                     # words in a phrase
LEAST_COUNT = 100
LISTED = 2_000                  # phrases of each language in the result
INSIDE_PERCENT = 100            # a phrase goes if this share of its occurrences lies inside one longer phrase

SHARDS = 4
SLOT_BITS = 23                  # of the hash slots, one byte each
WAITING_TOKENS = 2_000_000      # tokens that a task gathers before it packs a run
BUCKET_TOKENS = 2_000_000       # tokens of the corpus per bucket of counts
NEVER = 255

# A byte that UTF-8 never uses stands for the end of a piece of text.
BREAK = b"\xff"
# For bytes.translate: A-Z in lower case, and a break for each character that ends a piece.
PIECE_BYTES = bytes(BREAK[0] if b in b".,;:!?\n\v\f\r" else b for b in range(256)).lower()


def split_pieces(text: str) -> list[bytes]:
    """The words of a text, separated by spaces or tabs, with a break after each piece."""
    return (text.encode().translate(PIECE_BYTES) + BREAK).replace(BREAK, b" " + BREAK + b" ").split()


def _pack_runs(documents: DataFrame, lang_column: str, text_column: str) -> DataFrame:
    """Texts of one language packed together: the distinct words, and tokens as places among them; 0 is a break."""
    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = defaultdict(list)
        task = TaskContext.get().partitionId()
        numbers = count()

        def send(lang: str) -> pa.RecordBatch:
            run = pa.array([BREAK, *waiting.pop(lang)], pa.binary()).dictionary_encode()
            places, number = run.indices.cast(pa.int32()), next(numbers)
            return pa.RecordBatch.from_arrays(
                [pa.array([(task + number) % SHARDS], pa.int32()), pa.array([(task << 32) + number]), pa.array([lang]),
                 pa.array([np.count_nonzero(places)], pa.int64()),
                 pa.ListArray.from_arrays(pa.array([0, len(run.dictionary)], pa.int32()), run.dictionary),
                 pa.ListArray.from_arrays(pa.array([0, len(places)], pa.int32()), places)],
                ["shard", "run", "lang", "n", "words", "tokens"])

        for batch in batches:
            for lang, text in zip(batch.column("lang").to_pylist(), batch.column("text")):
                waiting[lang] += split_pieces(text.as_py())
                if sum(map(len, waiting.values())) >= WAITING_TOKENS:
                    yield send(max(waiting, key=lambda lang: len(waiting[lang])))
        for lang in list(waiting):
            yield send(lang)

    return documents.select(
        F.coalesce(F.col(lang_column).cast("string"), F.lit("und")).alias("lang"),
        F.coalesce(F.col(text_column), F.lit("")).alias("text")
    ).mapInArrow(pack, "shard int, run long, lang string, n long, words array<binary>, tokens array<int>")


def _slots(keys: np.ndarray, since: np.ndarray) -> np.ndarray:
    """Each key's place in ``since``, whose length is a power of two."""
    return (keys >> np.uint64(65 - len(since).bit_length())).astype(np.int64)


def _unpack_slots(packed: bytes) -> np.ndarray:
    return np.frombuffer(zlib.decompress(packed), np.uint8)


def phrases_of(run: dict, since: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """For each length, ``(first tokens, keys, starts)`` of a run's phrases whose parts are all frequent.

    A key is a hash of language and words, with the length in its lowest three
    bits. ``starts`` says at which step of the scan a phrase joined the count.
    """
    words, tokens = run["words"].values, run["tokens"].values.to_numpy()
    ends = np.frombuffer(words.buffers()[1], np.int32)[words.offset:words.offset + len(words) + 1]
    data = np.frombuffer(words.buffers()[2], np.uint8)[ends[0]:ends[-1]]
    lang = np.frombuffer(blake2b(run["lang"].as_py().encode(), digest_size=8).digest(), np.uint64)
    hashes = mix(RangeHash(data)(ends[:-1] - ends[0], ends[1:] - ends[0]) + lang)
    at = np.flatnonzero(tokens)
    keys = hashes[tokens[at]]
    starts = np.zeros(len(at), np.uint8)
    for length in range(1, LONGEST + 1):
        keys = keys & ~np.uint64(7) | np.uint64(length)
        yield at, keys, starts
        starts = np.maximum(starts, since[_slots(keys, since)])
        frequent = starts < NEVER
        both = np.flatnonzero(frequent[:-1] & frequent[1:] & (at[1:] == at[:-1] + 1))
        both = both[tokens[np.minimum(at[both] + length, len(tokens) - 1)] > 0]
        starts = np.maximum(starts[both], starts[both + 1])
        at = at[both]
        keys = mix(keys[both] * np.uint64(0x9E3779B97F4A7C15) + hashes[tokens[at + length]])


def _count_shard(runs: DataFrame, step: int, slots: bytes, buckets: int) -> DataFrame:
    """One row for each run and bucket, with the phrases that take part in this step and their counts."""
    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = _unpack_slots(slots)
        for batch in batches:
            for i in range(len(batch)):
                run = {name: batch.column(name)[i] for name in batch.schema.names}
                found = []
                for _, keys, starts in phrases_of(run, since):
                    steps = step - starts.astype(np.int16)
                    counted = (steps >= 0) & (steps < SHARDS)
                    found.append((keys[counted], starts[counted]))
                keys, first, n = np.unique(np.concatenate([k for k, _ in found]), return_index=True, return_counts=True)
                starts = np.concatenate([s for _, s in found])[first]
                cuts = np.searchsorted(_bucket(keys, buckets), np.arange(buckets + 1))
                spans = [(b, i, j) for b, (i, j) in enumerate(zip(cuts[:-1], cuts[1:])) if i < j]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([b for b, _, _ in spans], pa.int64()),
                     *(pa.array([a[i:j].tobytes() for _, i, j in spans], pa.binary()) for a in (keys, n, starts)),
                     pa.array([run["run"].as_py()] * len(spans), pa.int64()), pa.array([None] * len(spans), pa.binary())],
                    ["bucket", "phrases", "counts", "starts", "run", "homes"])

    return runs.mapInArrow(
        scan, "bucket long, phrases binary, counts binary, starts binary, run long, homes binary")


def _bucket(keys: np.ndarray, buckets: int) -> np.ndarray:
    return (keys >> np.uint64(32)).astype(np.int64) * buckets >> 32


def _add_counts(counts: DataFrame, step: int, slots: bytes) -> DataFrame:
    """Add up each bucket's counts, and name the slots that have become frequent.

    Phrases that have completed their cycle without reaching the threshold go.
    A frequent phrase's home is a run that holds it, where its words can be read.
    """
    def add(rows: pd.DataFrame) -> pd.DataFrame:
        since = _unpack_slots(slots)
        keys, n, starts = (np.concatenate([np.frombuffer(b, kind) for b in rows[name]]) for name, kind in (
            ("phrases", np.uint64), ("counts", np.int64), ("starts", np.uint8)))
        homes = np.concatenate([np.frombuffer(known, np.int64) if known else np.full(len(phrases) // 8, run, np.int64)
                                for phrases, run, known in zip(rows["phrases"], rows["run"], rows["homes"])])
        order = np.argsort(keys)
        ranked = keys[order]
        opens = np.flatnonzero(np.append(True, ranked[1:] != ranked[:-1]))
        keys, n, starts = ranked[opens], np.add.reduceat(n[order], opens), starts[order][opens]
        frequent = n >= LEAST_COUNT
        homes = np.where(frequent, np.maximum.reduceat(homes[order], opens), -1)
        new = keys[frequent][since[_slots(keys[frequent], since)] == NEVER]
        kept = frequent | (step - starts.astype(np.int16) < SHARDS - 1)
        return pd.DataFrame({
            "bucket": [rows["bucket"].iloc[0]], "phrases": [keys[kept].tobytes()], "counts": [n[kept].tobytes()],
            "starts": [starts[kept].tobytes()], "run": [-1], "homes": [homes[kept].tobytes()], "new_slots": [np.unique(_slots(new, since)).astype(np.int32).tobytes()],
            "grows": [bool(((new & np.uint64(7)) < LONGEST).any())]})

    return counts.groupBy("bucket").applyInPandas(
        add, "bucket long, phrases binary, counts binary, starts binary, run long, homes binary, "
             "new_slots binary, grows boolean")


def _unpack_counts(counts: DataFrame) -> DataFrame:
    """``key, f, run``: each frequent phrase with its count and its home."""
    def unpack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for packed in zip(*(batch.column(name).to_pylist() for name in ("phrases", "counts", "homes"))):
                yield pa.RecordBatch.from_arrays([pa.array(np.frombuffer(b, np.int64)) for b in packed],
                                                 ["key", "f", "run"])

    return counts.select("phrases", "counts", "homes").mapInArrow(unpack, "key long, f long, run long")


def _named_phrases(runs: DataFrame, counts: DataFrame, slots: bytes) -> DataFrame:
    """``lang, phrase, length, f`` of each frequent phrase, whose words are read once, from its home."""
    def name(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        since = _unpack_slots(slots)
        for batch in batches:
            for i in range(len(batch)):
                run = {name: batch.column(name)[i] for name in batch.schema.names}
                words, tokens, lang = run["words"].as_py(), run["tokens"].values.to_numpy(), run["lang"].as_py()
                wanted, f = (run["wanted"].values.field(c).to_numpy() for c in ("key", "f"))
                for length, (at, keys, _) in enumerate(phrases_of(run, since), 1):
                    _, first, place = np.intersect1d(keys.view(np.int64), wanted, return_indices=True)
                    phrases = [b" ".join(map(words.__getitem__, tokens[p:p + length])) for p in at[first]]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([lang] * len(phrases), pa.string()), pa.array(phrases, pa.binary()).cast(pa.string()),
                         pa.array([length] * len(phrases), pa.int32()), pa.array(f[place])],
                        ["lang", "phrase", "length", "f"])

    wanted = _unpack_counts(counts).groupBy("run").agg(F.collect_list(F.struct("key", "f")).alias("wanted"))
    return runs.join(wanted, "run").mapInArrow(name, "lang string, phrase string, length int, f long")


def frequent_phrases(documents: DataFrame, lang_column: str = "lang",
                     text_column: str = "text") -> tuple[DataFrame, DataFrame]:
    """Words and phrases that occur often enough in their language, and each language's words in all.

    Returns ``lang, phrase, length, f`` and ``lang, n``. Phrases lie within one
    piece of text between punctuation marks or line ends; overlapping
    occurrences all count. Null texts are empty, a null language is ``und``.
    """
    spark = documents.sparkSession
    folder = work_dir(spark, "phrase-runs")
    _pack_runs(documents, lang_column, text_column).write.partitionBy("shard").option(
        "compression", "zstd").parquet(folder)
    runs = spark.read.schema("run long, lang string, n long, words array<binary>, tokens array<int>, shard int").parquet(folder)
    words = stage(runs.groupBy("lang").agg(F.sum("n").alias("n")), "words-by-language")
    total = words.agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    buckets = total // BUCKET_TOKENS + 1
    since = np.full(1 << SLOT_BITS, NEVER, np.uint8)
    state, step, last_start = None, 0, 0
    while step < last_start + SHARDS:
        slots = zlib.compress(since, 1)
        counts = _count_shard(runs.filter(F.col("shard") == step % SHARDS), step, slots, buckets)
        if state is not None:
            counts = counts.unionByName(state.drop("new_slots", "grows"))
        state = stage(_add_counts(counts, step, slots), "phrase-counts")
        step += 1
        # Each slot comes once, so what the driver reads is bounded by the size of the array.
        for row in state.filter("octet_length(new_slots) > 0").select("new_slots", "grows").collect():
            since[np.frombuffer(row.new_slots, np.int32)] = step
            last_start = step if row.grows else last_start
    return stage(_named_phrases(runs, state, zlib.compress(since, 1)), "frequent-phrases"), words


def mine_phrases(documents: DataFrame, lang_column: str = "lang", text_column: str = "text") -> DataFrame:
    """The phrases of two to five words that are most tightly bound, for each language.

    Cutting a phrase in two gives parts found ``l`` and ``r`` times among the
    language's ``n`` words. If the phrase itself occurs ``a`` times, the cut
    scores 1000 * a * n / (l * r), rounded down; the lowest-scoring cut counts,
    the earliest of equal ones. A phrase that only ever occurs inside one longer
    phrase is left out.

    Returns ``lang, rank, phrase, a, l, r, n, score``, by falling score, then
    falling count, then phrase. Tables without frequent phrases give no rows.
    """
    phrases, words = frequent_phrases(documents, lang_column, text_column)
    split = F.split("phrase", " ")

    def part(first, length):
        return F.array_join(F.slice(split, first, length), " ")

    cuts = phrases.filter("length > 1").withColumn("cut", F.explode(F.sequence(F.lit(1), F.col("length") - 1)))
    parts = cuts.withColumn("side", F.explode(F.array(F.lit("l"), F.lit("r")))).select(
        "lang", F.col("phrase").alias("whole"), F.col("length").alias("whole_length"), F.col("f").alias("a"), "cut",
        "side", F.when(F.col("side") == "l", part(F.lit(1), F.col("cut"))).otherwise(
            part(F.col("cut") + 1, F.col("length") - F.col("cut"))).alias("phrase"))
    # A common word is a part of very many phrases, so its rows are dealt over several tasks.
    uses = parts.groupBy("lang", "phrase").agg(
        F.count(F.lit(1)).alias("uses"),
        F.max(F.when(F.col("whole_length") == F.size(split) + 1, F.col("a"))).alias("inside"))
    used = stage(phrases.join(uses, ["lang", "phrase"], "left"), "phrase-uses")
    scored = join_groups(parts, used.filter("uses > 0").select("lang", "phrase", "f", "uses"),
                         ["lang", "phrase"], "whole", "uses").groupBy("lang", "whole", "cut", "a").agg(
        F.max(F.when(F.col("side") == "l", F.col("f"))).alias("l"),
        F.max(F.when(F.col("side") == "r", F.col("f"))).alias("r")
    ).join(F.broadcast(words), "lang").withColumn("score", F.expr(
        "CAST(1000 * a AS DECIMAL(19, 0)) * CAST(n AS DECIMAL(19, 0))"
        " DIV (CAST(l AS DECIMAL(19, 0)) * CAST(r AS DECIMAL(19, 0)))"))
    best = scored.groupBy("lang", F.col("whole").alias("phrase"), "a", "n").agg(
        F.min(F.struct("score", "cut", "l", "r")).alias("best")).select("lang", "phrase", "a", "n", "best.*")
    hidden = used.filter(100 * F.col("inside") >= INSIDE_PERCENT * F.col("f")).select("lang", "phrase")
    order = [F.desc("score"), F.desc("a"), F.asc("phrase")]
    # First within shares of a language, so that no task orders all its phrases.
    return best.join(hidden, ["lang", "phrase"], "left_anti").withColumn(
        "share", F.pmod(F.hash("phrase"), F.lit(64))
    ).withColumn("rank", F.row_number().over(Window.partitionBy("lang", "share").orderBy(*order))
    ).filter(F.col("rank") <= LISTED
    ).withColumn("rank", F.row_number().over(Window.partitionBy("lang").orderBy(*order)).cast("bigint")
    ).filter(F.col("rank") <= LISTED).select("lang", "rank", "phrase", "a", "l", "r", "n", "score")


def collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The most tightly bound phrases of each language in the documents."""
    return mine_phrases(read_documents(spark, data_dir))
