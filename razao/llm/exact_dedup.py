"""Exact deduplication: one document stays of each set of equal texts."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.llm.frames import SPACES, join_groups, read_documents, stage, whole_texts, with_row_ids


def content_hash(text: Column) -> Column:
    """The 128-bit hash that texts are first grouped by."""
    return F.unhex(F.md5(text))


def group_equal_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text",
                      hash_text: Callable[[Column], Column] = content_hash) -> DataFrame:
    """Group documents with equal texts and keep the smallest id of each group.

    Texts are equal when identical after each run of white space becomes one
    space. They are grouped by hash and by their bytes, so a hash collision
    never joins different texts. Equal texts combine before the shuffle and
    each row then looks up its group by hash alone; only hashes that several
    texts share are looked up by text.

    Returns ``doc_id, keep_id, group_size, kept, text_sha256`` with one row per
    input row. Null texts count as empty and are equal to each other; a row
    repeated with the same id is kept each time; no rows give no rows.
    """
    keyed = whole_texts(documents, id_column, text_column).select(
        "doc_id", F.regexp_replace("text", SPACES, " ").alias("body")
    ).withColumn("body_hash", hash_text(F.col("body")))

    def grouped(rows: DataFrame) -> DataFrame:
        return rows.groupBy("body_hash", "body").agg(
            F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size")
        ).withColumn("text_sha256", F.sha2("body", 256))

    groups = stage(grouped(keyed).drop("body"), "equal-texts")
    shared = groups.groupBy("body_hash").count().filter("count > 1").select("body_hash")
    narrow = keyed.select("doc_id", "body_hash")
    if shared.isEmpty():
        found = join_groups(narrow, groups, ["body_hash"], "doc_id", "group_size")
    else:
        alone = join_groups(narrow, groups.join(shared, "body_hash", "left_anti"),
                            ["body_hash"], "doc_id", "group_size")
        colliding = keyed.join(shared, "body_hash", "left_semi")
        found = alone.unionByName(join_groups(
            colliding, grouped(colliding), ["body_hash", "body"],
            "doc_id", "group_size").drop("body"))
    return found.select("doc_id", "keep_id", "group_size",
                        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256")


def drop_equal_texts(documents: DataFrame) -> DataFrame:
    """One document of each set of equal texts, with all its columns; ids may be null or repeated."""
    rows = with_row_ids(documents)
    kept = group_equal_texts(rows, "_row").filter("kept").select(F.col("doc_id").alias("_row"))
    return rows.join(kept, "_row", "left_semi").select(documents.columns)


EQUAL_TEXT_GROUPS_SQL = r"""
WITH bodies AS (
    SELECT doc_id, regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]+', ' ', 'g') AS body
    FROM documents)
SELECT doc_id, min(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
       doc_id = min(doc_id) OVER same AS kept, sha256(body) AS text_sha256
FROM bodies WINDOW same AS (PARTITION BY body)
"""


def equal_text_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document with the group of equal texts it belongs to."""
    return group_equal_texts(read_documents(spark, data_dir))
