"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rangekit.session import cut_lineage


def _pointed(links: DataFrame) -> DataFrame:
    return links.filter("u > v").distinct()


def _fingerprint(links: DataFrame) -> tuple:
    return tuple(links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("u", "v"))).first())


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Smallest node reachable from each linked node, as (node, root).

    Alternates two steps until nothing moves: every larger neighbour of a node
    is linked to the node's smallest neighbour, then every node and its smaller
    neighbours are.  Each is one aggregation and one join on the node, the
    number of links never grows, and chains shrink exponentially.  Nodes without
    a link to another node have no row.
    """
    links = cut_lineage(_pointed(links.select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))))
    state = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).withColumn("m", F.least("u", "m"))
        large = _pointed(both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")))
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(least, "u").select(F.explode(F.array("u", "v")).alias("u"), F.col("m").alias("v"))
        links = cut_lineage(_pointed(small))
        before, state = state, _fingerprint(links)
        if state == before:
            return links.select(F.col("u").alias("node"), F.col("v").alias("root"))
