"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tessera.session import reliable_checkpoint


def connected_components(links: DataFrame) -> DataFrame:
    """``id`` and ``component`` (its smallest id) of every id in the links (``a``, ``b``).

    Each round moves links towards the smallest id around them, once over all
    neighbours and once over the smaller ones, until every id points straight
    at the smallest of its component. The number of rounds grows with the
    logarithm of the longest chain. Links with a null end are left out; a link
    from an id to itself makes a component of its own.
    """
    everyone = links.filter("a is not null and b is not null").select("a", "b")
    alone = everyone.filter("a = b").select(F.col("a").alias("id"))
    edges = everyone.filter("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    edges = reliable_checkpoint(edges)
    state = None
    while True:
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("m"))
        pulled = both.join(least, F.col("a") == F.col("_a")).filter("b > a")
        edges = pulled.select(F.col("b").alias("a"), F.least("a", "m").alias("b")).distinct()
        least = edges.groupBy(F.col("a").alias("_a")).agg(F.min("b").alias("m"))
        pulled = edges.join(least, F.col("a") == F.col("_a"))
        edges = pulled.select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a != b").union(
            least.select("_a", "m")).distinct()
        edges = reliable_checkpoint(edges)
        now = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    roots = edges.select("b").union(alone.select("id")).distinct().select(F.col("b").alias("id"), F.col("b").alias("component"))
    found = edges.select(F.col("a").alias("id"), F.col("b").alias("component"))
    return found.union(roots).groupBy("id").agg(F.min("component").alias("component"))
