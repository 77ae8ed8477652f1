"""Helpers that shape whole DataFrames: typed projections and checked broadcasts."""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


# Largest dimension (in bytes) that a job will broadcast on its own. Above it
# the join is left to a shuffle, where adaptive execution may still broadcast
# or split skewed partitions at run time.
BROADCAST_BYTE_LIMIT = 128 << 20
VALUE_OVERHEAD = 16     # bytes that a broadcast value takes besides its text, at most


def conform(df: DataFrame, ddl: str) -> DataFrame:
    """Select the columns of ``ddl`` in order, cast to its types where they differ."""
    schema = _parsed(ddl)
    have = {f.name: f.dataType for f in df.schema.fields}
    cols = [F.col(f.name) if have.get(f.name) == f.dataType
            else F.col(f.name).cast(f.dataType).alias(f.name) for f in schema.fields]
    return df.select(*cols)


@lru_cache(maxsize=None)
def _parsed(ddl: str) -> StructType:
    return StructType.fromDDL(ddl)


def empty_frame(spark, ddl: str) -> DataFrame:
    return spark.createDataFrame([], StructType.fromDDL(ddl))


def size_in_bytes(df: DataFrame) -> int:
    """What the rows of ``df`` take in memory, about: each value's length as text, and its overhead."""
    row = sum((F.coalesce(F.octet_length(F.col(c).cast("string")), F.lit(0)) for c in df.columns),
              F.lit(VALUE_OVERHEAD * len(df.columns)))
    return df.agg(F.sum(row.cast("bigint"))).first()[0] or 0


def checked_broadcast(df: DataFrame, max_bytes: int = BROADCAST_BYTE_LIMIT) -> DataFrame:
    """Broadcast hint for ``df`` only after measuring that it takes at most ``max_bytes``.

    Meant for dimensions derived from master tables (routes, catalogs). Beyond
    the bound the frame is returned unhinted and the join shuffles.
    """
    return F.broadcast(df) if size_in_bytes(df) <= max_bytes else df

