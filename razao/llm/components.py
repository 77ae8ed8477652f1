"""Connected components of a link table, found without gathering it anywhere."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from razao.llm.frames import stage


def connected_components(links: DataFrame, left: str, right: str) -> DataFrame:
    """Give each linked node the smallest node it can reach, as ``node, component``.

    Alternates two steps until nothing changes: each node's larger neighbours
    are linked to its smallest neighbour, then so are the smaller ones. Paths
    shorten quickly and links never grow in number. Every pass is written to
    the shared work folder. Nodes without links to others are not returned.
    """
    a, b = F.col(left), F.col(right)
    edges = stage(links.filter(a != b).select(F.greatest(a, b).alias("node"), F.least(a, b).alias("near"))
                  .distinct(), "links")
    state = None
    while True:
        both = edges.unionByName(edges.select(F.col("near").alias("node"), F.col("node").alias("near")))
        lowest = both.groupBy("node").agg(F.min("near").alias("low"))
        low = F.least("node", "low")
        pulled = both.join(lowest, "node").filter("near > node").select(
            F.col("near").alias("node"), low.alias("near"))
        lowest = pulled.groupBy("node").agg(F.min("near").alias("low"))
        moved = pulled.join(lowest, "node").select(
            F.explode(F.array(F.struct("node", F.col("low").alias("near")),
                              F.struct(F.col("near").alias("node"), F.col("low").alias("near")))).alias("e")
        ).select("e.*").filter("node > near").distinct()
        edges = stage(moved, "links")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "near").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select("node", F.col("near").alias("component"))
        state = now
