"""Connected components of an edge table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cairn.session import materialize


def _fingerprint(edges: DataFrame) -> tuple:
    low = F.pmod(F.xxhash64("u", "v"), F.lit(1 << 31))
    return tuple(edges.agg(F.count(F.lit(1)), F.sum(low)).first())


def connected_components(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """One row ``(node, component)`` per node that has a link to another node.

    The component is the smallest node reachable. Every round points larger
    neighbours, then smaller ones, at the least neighbour, so the links turn
    into stars around the component's smallest node. Minima are combined before
    the shuffle and rows of a hot node can be split by the join, so no task
    holds a whole component. Rows with a null end and self-links are ignored.
    """
    u, v = F.greatest(a, b), F.least(a, b)
    links = edges.filter(F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b)))
    links = materialize(links.select(u.alias("u"), v.alias("v")).distinct())
    before = _fingerprint(links)
    while True:
        both = links.unionByName(links.select(F.col("v").alias("u"), F.col("u").alias("v")))
        least = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.filter("v > u").join(least, "u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        least = large.groupBy("u").agg(F.min("v").alias("m"))
        inner = large.join(least, "u").filter("v != m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        links = materialize(inner.unionByName(least.withColumnRenamed("m", "v")).distinct())
        after = _fingerprint(links)
        if after == before:
            break
        before = after
    roots = links.select(F.col("v").alias("node"), F.col("v").alias("component")).distinct()
    return links.select(F.col("u").alias("node"), F.col("v").alias("component")).unionByName(roots)
