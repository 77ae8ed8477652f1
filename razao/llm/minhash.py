"""Near-duplicate documents by b-bit MinHash, confirmed on full shingle sets."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.llm.components import connected_components
from razao.llm.frames import join_groups, read_documents, stage, whole_texts, with_row_ids
from razao.llm.wordhash import Words, chain, mix, text_runs

SHINGLE_WORDS = 5
BANDS, BAND_ROWS = 32, 4        # misses a pair at similarity 0.85 once in 10**10, at 0.8 once in 2 * 10**7
KEPT_BITS = 2                   # of each minimum
SIGNATURE_LONGS = BANDS * BAND_ROWS * KEPT_BITS // 64
ESTIMATE_MARGIN = 0.3           # how far an estimate may lie below the least similarity: 7 standard deviations
BUCKET_DOCUMENTS = 10_000       # of one band bucket compared in one task at a time, twice over
BIN_ROWS = 50_000               # of smaller buckets compared in one task, on average
BLOCK_DOCUMENTS = 2_000         # documents compared in one task at a time, twice over

_FACTORS = mix(np.arange(1, BANDS * BAND_ROWS + 1, dtype=np.uint64)) | np.uint64(1)
_SHIFTS = mix(np.arange(1001, 1001 + BANDS * BAND_ROWS, dtype=np.uint64))


def shingle_sets(texts: pa.Array) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield ``(first row, hashes, bounds)``: the sorted distinct shingles of each text of a run."""
    for row, data, offsets in text_runs(texts):
        words = Words(data, offsets)
        rows = chain(words.hashes, SHINGLE_WORDS)
        sets = []
        for start, stop in zip(words.bounds[:-1], words.bounds[1:]):
            if stop - start >= SHINGLE_WORDS:
                found = np.sort(rows[start:stop - SHINGLE_WORDS + 1])
                sets.append(found[np.concatenate(([True], found[1:] != found[:-1]))])
            else:
                sets.append(chain(words.hashes[start:stop], stop - start) if stop > start
                            else np.zeros(0, np.uint64))
        yield row, np.concatenate(sets), np.cumsum([0, *map(len, sets)])


def signatures(documents: DataFrame) -> DataFrame:
    """Shingle count, a 128-bit digest of the set, band keys and packed low bits of the minima."""
    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, bounds in shingle_sets(batch.column("text")):
                n = len(bounds) - 1
                full = np.flatnonzero(np.diff(bounds))
                minima = np.zeros((BANDS * BAND_ROWS, n), np.uint64)
                sums = np.zeros((2, n), np.uint64)
                if len(full):
                    at = bounds[:-1][full]
                    for i, (factor, shift) in enumerate(zip(_FACTORS, _SHIFTS)):
                        minima[i, full] = np.minimum.reduceat(hashes * factor + shift, at)
                    sums[0, full], sums[1, full] = np.add.reduceat(hashes, at), np.add.reduceat(mix(hashes), at)
                bands = np.stack([chain(minima[i:i + BAND_ROWS].T.ravel(), BAND_ROWS)[::BAND_ROWS] + np.uint64(i)
                                  for i in range(0, len(minima), BAND_ROWS)], 1)
                low = (minima & np.uint64((1 << KEPT_BITS) - 1)).reshape(SIGNATURE_LONGS, -1, n)
                places = np.arange(0, 64, KEPT_BITS, dtype=np.uint64)[None, :, None]
                packed = np.bitwise_or.reduce(low << places, axis=1).T
                yield pa.RecordBatch.from_arrays([
                    batch.column("doc_id").slice(row, n), pa.array(np.diff(bounds)),
                    *(pa.array(s.view(np.int64)) for s in sums),
                    *(pa.FixedSizeListArray.from_arrays(pa.array(np.ascontiguousarray(x).ravel().view(np.int64)),
                                                        x.shape[1]).cast(pa.list_(pa.int64()))
                      for x in (bands, packed))],
                    ["doc_id", "n_shingles", "digest_a", "digest_b", "bands", "signature"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.mapInArrow(sign, f"doc_id {kind}, n_shingles long, digest_a long, digest_b long, "
                                      "bands array<long>, signature array<long>")


def estimated_similarity(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Jaccard estimates from rows of packed signatures, corrected for minima whose low bits agree by chance."""
    bits = a.view(np.uint64) ^ b.view(np.uint64)
    fold = bits.copy()
    for step in range(1, KEPT_BITS):
        fold |= bits >> np.uint64(step)
    low = np.uint64(sum(1 << i for i in range(0, 64, KEPT_BITS)))
    differing = np.bitwise_count(fold & low).sum(axis=-1, dtype=np.int64)
    chance = 0.5 ** KEPT_BITS
    return (1 - differing / (BANDS * BAND_ROWS) - chance) / (1 - chance)


def alike_in_buckets(rows: pd.DataFrame, least: float) -> pd.DataFrame:
    """Compare all documents of each bucket by signature; returns a spanning forest of the similar pairs."""
    rows = rows.sort_values("bucket", ignore_index=True)
    ids, bucket = rows["doc_id"].to_numpy(), rows["bucket"].to_numpy()
    marks = np.stack(rows["signature"].to_numpy())
    left = np.searchsorted(bucket, bucket, "right") - np.arange(len(ids))   # rows of the bucket from this one on
    parent = np.arange(len(ids))

    def root(i: int) -> int:
        while parent[i] != i:
            parent[i] = i = parent[parent[i]]
        return i

    found, step, near = [], 1, np.flatnonzero(left > 1)
    while len(near):
        apart = near[parent[near] != parent[near + step]]
        alike = apart[estimated_similarity(marks[apart], marks[apart + step]) >= least]
        for i in alike.tolist():
            a, b = root(i), root(i + step)
            if a != b:
                parent[max(a, b)] = min(a, b)
                found.append((i, i + step))
        while len(alike) and (parent[parent] != parent).any():
            parent = parent[parent]
        step += 1
        near = near[left[near] > step]
    pairs = np.array(found, np.int64).reshape(-1, 2)
    return pd.DataFrame({"doc_id": ids[pairs[:, 0]], "other_id": ids[pairs[:, 1]]})


def candidate_pairs(signed: DataFrame, least_percent: int) -> DataFrame:
    """Pairs that tie all documents together whose signatures are similar and share a band.

    All members of a band bucket are compared. Small buckets share a task; one
    over ``BUCKET_DOCUMENTS`` is dealt into parts, and each two parts meet in a
    task of their own. Their forests have fewer pairs than rows.
    """
    rows = signed.select("doc_id", F.explode("bands").alias("bucket"))
    sizes = stage(rows.groupBy("bucket").agg(F.count(F.lit(1)).alias("size")).filter("size > 1"), "buckets")
    bins = 1 + (sizes.agg(F.sum("size")).first()[0] or 0) // BIN_ROWS
    parts = F.ceil(F.col("size") / BUCKET_DOCUMENTS).cast("int")
    shared = join_groups(rows, sizes, ["bucket"], "doc_id", "size").select("doc_id", "bucket", parts.alias("parts"))
    dealt = shared.join(signed.select("doc_id", "signature"), "doc_id").withColumn(
        "part", F.pmod(F.xxhash64("doc_id"), "parts").cast("int")).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).filter("parts = 1 OR part != with").select(
        "doc_id", "bucket", "signature",
        F.when(F.col("parts") == 1, F.pmod("bucket", F.lit(bins))).otherwise(F.col("bucket")).alias("bin"),
        F.when(F.col("parts") == 1, -1).otherwise(F.least("part", "with")).alias("low"),
        F.when(F.col("parts") == 1, -1).otherwise(F.greatest("part", "with")).alias("high"))
    kind = signed.schema["doc_id"].dataType.simpleString()
    least = least_percent / 100 - ESTIMATE_MARGIN
    return dealt.groupBy("bin", "low", "high").applyInPandas(
        lambda rows: alike_in_buckets(rows, least), f"doc_id {kind}, other_id {kind}")


def links_in_block(block: pd.DataFrame, least_percent: int) -> pd.DataFrame:
    """Link the documents of one block that share enough shingles, family by family.

    Intersections are counted exactly. Returns a spanning forest of the links:
    documents already joined are not compared again.
    """
    found = []
    for _, family in block.groupby("family", sort=False):
        ids = family["doc_id"].to_numpy()
        sets = [np.frombuffer(s, np.uint64) for s in family["shingles"]]
        sizes = np.array([len(s) for s in sets])
        terms, inverse = np.unique(np.concatenate(sets), return_inverse=True)
        bounds = np.cumsum([0, *sizes])
        open_rows = np.arange(len(ids))         # not yet joined to anything
        while len(open_rows):
            frontier, open_rows = [open_rows[0]], open_rows[1:]
            while frontier and len(open_rows):
                i = frontier.pop()
                mine = np.zeros(len(terms), np.int32)
                mine[inverse[bounds[i]:bounds[i + 1]]] = 1
                near = open_rows[np.minimum(sizes[open_rows], sizes[i]) * 100
                                 >= least_percent * np.maximum(sizes[open_rows], sizes[i])]
                if not len(near):
                    continue
                if len(near) * 3 > len(ids):
                    shared = np.add.reduceat(mine[inverse], bounds[:-1])[near]
                else:
                    shared = np.array([mine[inverse[bounds[j]:bounds[j + 1]]].sum() for j in near])
                near = near[shared * 100 >= least_percent * (sizes[near] + sizes[i] - shared)]
                found += [(ids[i], ids[j]) for j in near]
                frontier += near.tolist()
                open_rows = np.setdiff1d(open_rows, near, assume_unique=True)
    return pd.DataFrame(found, columns=["doc_id", "other_id"], dtype=block["doc_id"].dtype)


def confirmed_links(texts: DataFrame, families: DataFrame, least_percent: int) -> DataFrame:
    """Compare the full sets of all documents of a family, in blocks of bounded size.

    Small families share a block. A family over ``BLOCK_DOCUMENTS`` is dealt
    into parts, and each two parts meet in a block of their own.
    """
    def with_sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, hashes, bounds in shingle_sets(batch.column("text")):
                sets = [hashes[a:b].tobytes() for a, b in zip(bounds[:-1], bounds[1:])]
                yield pa.RecordBatch.from_arrays(
                    [*(batch.column(c).slice(row, len(sets)) for c in ("doc_id", "family", "parts", "bins")),
                     pa.array(sets, pa.binary())], ["doc_id", "family", "parts", "bins", "shingles"])

    sizes = families.groupBy("family").agg(F.count(F.lit(1)).alias("size"))
    bins = 1 + families.count() // BLOCK_DOCUMENTS
    sized = join_groups(families, sizes, ["family"], "doc_id", "size").select(
        "doc_id", "family", F.ceil(F.col("size") / BLOCK_DOCUMENTS).cast("int").alias("parts"),
        F.lit(bins).alias("bins"))
    kind = texts.schema["doc_id"].dataType.simpleString()
    sets = texts.join(sized, "doc_id").mapInArrow(
        with_sets, f"doc_id {kind}, family {kind}, parts int, bins int, shingles binary")
    part = F.pmod(F.xxhash64("doc_id"), "parts").cast("int")
    dealt = sets.withColumn("part", part).withColumn(
        "with", F.explode(F.sequence(F.lit(0), F.col("parts") - 1))).select(
        "doc_id", "family", "shingles",
        F.when(F.col("parts") == 1, F.pmod(F.xxhash64("family"), "bins")).otherwise(F.col("family")).alias("bin"),
        F.when(F.col("parts") == 1, -1).otherwise(F.least("part", "with")).alias("low"),
        F.when(F.col("parts") == 1, -1).otherwise(F.greatest("part", "with")).alias("high"))
    return dealt.groupBy("bin", "low", "high").applyInPandas(
        lambda block: links_in_block(block, least_percent), f"doc_id {kind}, other_id {kind}")


def near_duplicates(documents: DataFrame, least_percent: int = 85, id_column: str = "doc_id",
                    text_column: str = "text") -> DataFrame:
    """Group documents that are linked, directly or through others, by near-equal texts.

    Two documents are linked when their sets of five-word shingles share at
    least ``least_percent`` of their union (80 or more; the bands are chosen
    for that). Equal sets are represented by the smallest id. Returns
    ``doc_id, n_shingles, component_id, kept``; the smallest id of a component
    is kept. A text of fewer than five words is one shingle. Null, empty and
    blank texts have none and stay alone. Ids must be unique.
    """
    texts = whole_texts(documents, id_column, text_column)
    signed = stage(signatures(texts), "signatures")
    filled = signed.filter("n_shingles > 0")
    digest = ["digest_a", "digest_b", "n_shingles"]
    groups = filled.groupBy(digest).agg(F.min("doc_id").alias("first_id"), F.count(F.lit(1)).alias("size"))
    classes = stage(join_groups(filled.select("doc_id", *digest), groups, digest, "doc_id", "size")
                    .select("doc_id", "n_shingles", "first_id"), "equal-sets")
    alone = classes.filter("doc_id = first_id").select("doc_id")
    families = connected_components(
        candidate_pairs(filled.select("doc_id", "bands", "signature").join(alone, "doc_id"), least_percent),
        "doc_id", "other_id")
    families = stage(families.select(F.col("node").alias("doc_id"), F.col("component").alias("family"))
                     .unionByName(families.select(F.col("component").alias("doc_id"),
                                                  F.col("component").alias("family")).distinct()), "families")
    linked = connected_components(confirmed_links(texts, families, least_percent), "doc_id", "other_id")
    found = classes.join(linked.withColumnRenamed("node", "first_id"), "first_id", "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "first_id").alias("component_id"))
    empty = signed.filter("n_shingles = 0").select("doc_id", "n_shingles", F.col("doc_id").alias("component_id"))
    return found.unionByName(empty).withColumn("kept", F.col("doc_id") == F.col("component_id"))


def drop_near_duplicates(documents: DataFrame, least_percent: int = 80) -> DataFrame:
    """One document of each group of near duplicates, with all its columns; ids may be null or repeated."""
    rows = with_row_ids(documents)
    kept = near_duplicates(rows, least_percent, "_row").filter("kept").select(F.col("doc_id").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(documents.columns)


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with its group of near duplicates."""
    return near_duplicates(read_documents(spark, data_dir))
