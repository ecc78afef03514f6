"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from costsplit.llm.work import WorkFolder


def connected_components(links: DataFrame, work: WorkFolder, name: str = "stars") -> DataFrame:
    """``(node, component)`` for every node of ``links(a, b)``; the component is its smallest node.

    Each round links every node's larger neighbours to the smallest one it
    knows, then every node and its smaller neighbours likewise, until each node
    points at its component's smallest node. Only minima are gathered per node,
    so a node with very many links is combined before the shuffle. Links that
    are null or join a node to itself are ignored.
    """
    a, b = F.col("a"), F.col("b")
    stars = work.save(links.where(a != b).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct(), name)
    seen = None
    while True:
        state = stars.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if state == seen or not state[0]:
            break
        seen = state
        both = stars.union(stars.select(b, a))
        least = both.groupBy("a").agg(F.least(F.min("b"), a).alias("low"))
        large = both.where(b > a).join(least, "a").select(b.alias("a"), F.col("low").alias("b"))
        lowest = large.groupBy("a").agg(F.min("b").alias("low"))
        small = large.join(lowest, "a").where(b != F.col("low")).select(b.alias("a"), F.col("low").alias("b"))
        stars = work.save(small.union(lowest).distinct(), name)
        work.drop(name, keep_last=True)
    roots = stars.select(b.alias("node"), b.alias("component")).distinct()
    return stars.select(a.alias("node"), b.alias("component")).union(roots)
