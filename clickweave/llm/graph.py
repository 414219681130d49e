"""Connected components of a link table, by repeated star contraction."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from clickweave.plans.lineage import cut


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a`` and ``b``) but the roots themselves.

    ``root`` is the least node of the component. Each step ties the neighbours of
    a node to the least of them, first the greater ones and then the smaller ones,
    until only stars are left; that takes a number of steps that grows with the
    logarithm of the nodes. Steps are grouped minima and joins, so neither a node
    with very many links nor a large component is gathered in one place.
    """
    a, b = F.col("a"), F.col("b")
    edges = links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges, seen = cut(edges), None
    while True:
        state = edges.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if state == seen or state[0] == 0:
            return edges.select(a.alias("node"), b.alias("root"))
        seen = state
        both = edges.unionByName(edges.select(b.alias("a"), a.alias("b")))
        least = both.groupBy("a").agg(F.least(a, F.min("b")).alias("m"))
        larger = both.join(least, "a").where(b > a).select(b.alias("a"), F.col("m").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("m"))
        smaller = larger.join(least, "a").where(b != F.col("m")).select(b.alias("a"), F.col("m").alias("b"))
        edges = cut(smaller.unionByName(least.select("a", F.col("m").alias("b"))).distinct())
