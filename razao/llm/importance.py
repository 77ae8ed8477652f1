"""Drawing the documents that resemble a target collection, by importance resampling.

Words and word pairs are hashed into a fixed number of buckets. A bucket's gain
says how much more common it is in the target than in the corpus. Documents are
drawn without replacement, likelier the higher the mean gain of their features.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from itertools import repeat
from zlib import crc32

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from razao.llm.frames import read_documents, stage, whole_texts, with_row_ids

BUCKETS = 10_000
RUN_WORDS = 2           # features are runs of one to this many words
LEAST_WORDS = 20        # shorter documents are never drawn
DRAWN_PERCENT = 25
SEED = 7

# For bytes.translate: letters and digits stay, A-Z in lower case, as do all bytes beyond ASCII; the rest separates words.
WORD_BYTES = bytes(b if b > 127 or chr(b).isalnum() else ord(" ") for b in range(256)).lower()


def feature_buckets(text: str | None) -> tuple[int, list[int]]:
    """A text's number of words, and the bucket of each of its features.

    A feature's hash is the CRC-32 of its words joined by one space. The hash
    of a run is the seed for the run that is one word longer.
    """
    words = (text or "").encode().translate(WORD_BYTES).split()
    runs = list(map(crc32, words))
    buckets = [h % BUCKETS for h in runs]
    for longer in range(1, RUN_WORDS):
        runs = list(map(crc32, words[longer:], map(crc32, repeat(b" "), runs)))
        buckets += [h % BUCKETS for h in runs]
    return len(words), buckets


def count_buckets(texts: DataFrame, text_column: str = "text") -> Counter:
    """How many features of all texts fall into each bucket.

    Every task sends one row per bucket at most, and so does the sum that the
    driver reads.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found = Counter()
        for batch in batches:
            for text in batch.column(0):
                found.update(feature_buckets(text.as_py())[1])
        yield pa.RecordBatch.from_arrays([pa.array(found.keys(), pa.int64()), pa.array(found.values(), pa.int64())],
                                         ["bucket", "n"])

    counts = texts.select(text_column).mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n"))
    return Counter(dict(map(tuple, counts.collect())))


def bucket_gains(corpus: Counter, target: Counter) -> list[int]:
    """1000 times the log ratio of each bucket's share in the target and in the corpus, one added to every count."""
    in_corpus, in_target = corpus.total() + BUCKETS, target.total() + BUCKETS
    return [math.floor(1000 * math.log((target[b] + 1) * in_corpus / ((corpus[b] + 1) * in_target)))
            for b in range(BUCKETS)]


def weigh_documents(documents: DataFrame, gains: list[int], id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """``doc_id, n_words, n_features, weight`` of whole texts; the weight is the mean gain, rounded down."""
    texts = whole_texts(documents, id_column, text_column)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column("text"):
                n_words, buckets = feature_buckets(text.as_py())
                rows.append((n_words, len(buckets), sum(map(gains.__getitem__, buckets)) // max(1, len(buckets))))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *(pa.array(values, pa.int64()) for values in zip(*rows))]
                if rows else [batch.column("doc_id"), *[pa.array([], pa.int64())] * 3],
                ["doc_id", "n_words", "n_features", "weight"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def with_rank(scored: DataFrame, percent: int = DRAWN_PERCENT) -> DataFrame:
    """Number the highest scores among the rows with enough words, and leave the others' ``rank`` null.

    No task sorts all rows. Scores are whole numbers within some tens of
    thousands, so their counts are small and say how many rows precede each
    score. Only rows with equal scores are then ordered, by ``doc_id``.
    """
    long_enough = F.col("n_words") >= LEAST_WORDS
    counts = scored.filter(long_enough).groupBy("score").agg(F.count(F.lit(1)).alias("n")).withColumn(
        "band", F.floor(F.col("score") / 256))
    drawn = percent * (counts.agg(F.sum("n")).first()[0] or 0) // 100

    def preceding(window):
        return F.coalesce(F.sum("n").over(window.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))

    bands = counts.groupBy("band").agg(F.sum("n").alias("n")).select(
        "band", preceding(Window.orderBy(F.desc("band"))).alias("higher_bands"))
    before = counts.join(F.broadcast(bands), "band").select("score", (
        F.col("higher_bands") + preceding(Window.partitionBy("band").orderBy(F.desc("score")))).alias("before"))
    place = F.col("before") + F.row_number().over(Window.partitionBy("score", long_enough).orderBy("doc_id"))
    return scored.join(F.broadcast(before), "score", "left").withColumn(
        "rank", F.when(long_enough & (place <= drawn), place)).drop("before")


def resample(documents: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT,
             id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Draw documents whose words resemble those of ``target``, a table with the same text column.

    A document's score is its weight plus Gumbel noise that depends only on its
    id and SEED, so the highest scores are a draw without replacement, and the
    same one in every run. Returns ``doc_id, n_words, n_features, weight,
    score, rank`` for every row; ``rank`` is null for rows not drawn. Null and
    empty texts have no features and weight 0. Rows repeated under one id get
    the same score and a rank each; a null id counts as an empty one.
    """
    gains = bucket_gains(count_buckets(documents, text_column), count_buckets(target, text_column))
    name = F.concat(F.lit(f"{SEED}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit("")))
    uniform = (F.conv(F.substring(F.sha2(name, 256), 1, 8), 16, 10).cast("double") + 0.5) / 2.0 ** 32
    scored = weigh_documents(documents, gains, id_column, text_column).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log(uniform))))
    return with_rank(stage(scored, "importance-scores"), percent)


def draw_documents(documents: DataFrame, target: DataFrame, percent: int = DRAWN_PERCENT) -> DataFrame:
    """The drawn documents with all their columns; ids may be null or repeated."""
    rows = with_row_ids(documents)
    drawn = resample(rows, target, percent, "_row").filter("rank IS NOT NULL").select(F.col("doc_id").alias("_row"))
    return rows.join(drawn, "_row", "left_semi").select(documents.columns)


def benchmark_like_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document's likeness to the benchmark texts, and its place in the draw."""
    return resample(read_documents(spark, data_dir), spark.read.parquet(f"{data_dir}/benchmark.parquet")).select(
        "doc_id", "n_features", "weight", "score", "rank")
