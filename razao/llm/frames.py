"""Frame helpers shared by the training-data operators."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from razao.session import work_dir

# White space that separates words: space, tab, line feed, vertical tab, form feed, return.
SPACES = r"[\x20\x09-\x0D]+"

# Most keys that can be treated as hot, and the join partitions that each one's rows are dealt over.
HOT_KEYS, KEY_SPLITS = 2_000, 48


def stage(frame: DataFrame, name: str) -> DataFrame:
    """Write ``frame`` to the shared work folder and read it back, which cuts its lineage."""
    spark = frame.sparkSession
    folder = work_dir(spark, name)
    frame.write.parquet(folder)
    return spark.read.schema(frame.schema).parquet(folder)


def whole_texts(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Only id and text, as ``doc_id`` and ``text``; a null text becomes empty."""
    return documents.select(F.col(id_column).alias("doc_id"),
                            F.coalesce(F.col(text_column), F.lit("")).alias("text"))


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ``documents`` table of a data folder."""
    return spark.read.parquet(f"{data_dir}/documents.parquet")


def with_row_ids(documents: DataFrame) -> DataFrame:
    """Add ``_row``, which no two rows share and which is never null.

    It equals ``doc_id`` where that is unique. Otherwise rows are numbered, and
    written once so that every later read sees the same numbers.
    """
    unclear = documents.groupBy("doc_id").count().filter("doc_id IS NULL OR count > 1")
    if unclear.isEmpty():
        return documents.withColumn("_row", F.col("doc_id"))
    return stage(documents.withColumn("_row", F.monotonically_increasing_id()), "numbered-rows")


def join_groups(rows: DataFrame, groups: DataFrame, keys: list[str], row_id: str, size: str) -> DataFrame:
    """Join each row to its key's row in ``groups`` without sending a hot key to one task.

    ``groups`` has one row per key, with its row count in column ``size``. A
    key is hot if it has more than one in HOT_KEYS of all rows, so there are
    fewer hot keys than that and their list may be broadcast. Their rows are
    dealt over KEY_SPLITS by row id, and their group rows repeated in each.
    """
    groups = stage(groups, "groups")
    total = groups.agg(F.coalesce(F.sum(size), F.lit(0))).first()[0]
    hot = F.col(size) > max(1, total // HOT_KEYS)
    known = groups.filter(hot).select(*keys, F.lit(True).alias("_hot"))
    dealt = rows.join(F.broadcast(known), keys, "left").withColumn("_split", F.when(
        F.col("_hot"), F.pmod(F.hash(row_id), F.lit(KEY_SPLITS))).otherwise(0)).drop("_hot")
    repeated = groups.withColumn("_split", F.explode(F.when(
        hot, F.sequence(F.lit(0), F.lit(KEY_SPLITS - 1))).otherwise(F.array(F.lit(0)))))
    return dealt.join(repeated, [*keys, "_split"]).drop("_split")
