"""Connected components of a link table, with DataFrame operations only."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ballotmap.session import materialize


def connected_components(links: DataFrame, left: str = "a", right: str = "b") -> DataFrame:
    """Return (node, component): every linked node with the smallest node reachable from it.

    Alternates two steps until nothing changes: each node links its larger neighbours to its
    smallest one, then its smaller neighbours and itself. The number of rounds grows with the
    logarithm of the graph's size. Every round is written to shared storage. Links compress so well that
    a long table of them looks small enough to be broadcast, so all joins are told to shuffle. Rows with a null end
    and links of a node to itself are ignored; no links give an empty table.
    """
    high, low = F.greatest(left, right), F.least(left, right)
    kept = links.where(F.col(left) != F.col(right)).select(high.alias("u"), low.alias("v")).distinct()
    edges, seen = materialize(kept, "edges"), None
    while True:
        mark = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if mark == seen or not mark[0]:
            break
        seen = mark
        both = edges.union(edges.select("v", "u"))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        larger = both.where("v > u").join(least.hint("merge"), "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        larger = materialize(larger, "edges")
        least = larger.groupBy("u").agg(F.min("v").alias("m"))
        smaller = larger.join(least.hint("merge"), "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        edges = materialize(smaller.union(least.select("u", F.col("m").alias("v"))).distinct(), "edges")
    return edges.select(F.col("u").alias("node"), F.col("v").alias("component")).union(edges.select("v", "v").distinct())
