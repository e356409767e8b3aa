"""Connected components of a table of links, as DataFrame jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ecolake.llm.storage import stored


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: (``node``, ``component``).

    ``links`` has the columns ``a`` and ``b``; ``component`` is the smallest
    node that can be reached.  Alternates two steps until nothing changes:
    every node sends its larger neighbours to its smallest neighbour, then its
    smaller ones.  Both keep the number of links at most as it was, end in one
    star per component after about log(n) turns, and only aggregate minima, so
    a node with very many links needs no memory of its own.  Nodes that are
    null and links of a node to itself are left out.
    """
    links = links.select("a", "b").where("a <> b")
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        least = least.select("a", F.least("a", "least").alias("least"))
        edges = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        sent = edges.join(least, "a").select(F.explode(F.array(F.struct(F.col("b").alias("a"), F.col("least").alias("b")), F.struct("a", F.col("least").alias("b")))).alias("e"))
        edges = stored(sent.select("e.a", "e.b").where("a <> b").distinct(), "links")
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b")), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("component")).union(
                edges.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
            )
        state = now
