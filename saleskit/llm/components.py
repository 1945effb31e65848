"""Connected components of a large graph by repeated contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from saleskit.llm.common import stored


def connected_components(links: DataFrame) -> DataFrame:
    """Component of every linked node: (node, component), from links (a, b) of 64-bit integers.

    In each round every node joins the neighbour (or itself) that comes first
    in a random order, and links between joined nodes are drawn anew between
    what they joined. The graph shrinks by a constant factor a round, so a
    few rounds do, for long chains and for nodes with very many links alike.
    All rounds are aggregations and joins; nothing is gathered on the driver.
    Links of a node with itself and repeated links do no harm; NULLs are
    left out; no links give an empty table.
    """
    known = links.where("a != b").select("a", "b")
    edges = stored(known.union(known.select("b", "a")).distinct(), "links")
    joined: list[DataFrame] = []
    while not edges.isEmpty():
        order = lambda c, salt=len(joined): F.struct(F.xxhash64(F.lit(salt), c).alias("h"), F.col(c).alias("v"))
        first = F.least(F.min(order("b")), F.first(order("a")))
        to = stored(edges.groupBy("a").agg(first["v"].alias("to")).withColumnRenamed("a", "node"), "joined")
        joined.append(to)
        ends = edges.join(to.toDF("a", "x"), "a").select("x", "b").distinct().join(to.toDF("b", "y"), "b")
        edges = stored(ends.where("x != y").select(F.col("x").alias("a"), F.col("y").alias("b")).distinct(), "links")
    if not joined:
        return edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    result = joined.pop().toDF("node", "component")
    while joined:
        last = result.toDF("to", "further")
        result = joined.pop().join(last, "to", "left").select("node", F.coalesce("further", "to").alias("component"))
    return result
