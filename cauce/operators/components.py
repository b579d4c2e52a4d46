"""Connected components of linked records, in a number of rounds that grows with the
logarithm of the longest chain.

Each round rewrites the links as stars (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014): first every record hangs its larger neighbours under its
least neighbour, then its smaller ones. The links end as one star per component, around
its least record. Minima aggregate partially before they are shuffled, and the join
that spreads them is a plain inner join, whose oversized partitions Spark splits at run
time, so neither a shared identifier nor the centre of a large star has to fit one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cauce.session import stored


def _stars(links: DataFrame) -> DataFrame:
    """``links`` holds (u, v) rows. Hang each ``v``, and ``u`` itself, under the least
    record of ``u``'s neighbourhood."""
    least = links.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
    return links.join(least, "u")


def link_components(links: DataFrame, a: str = "a", b: str = "b",
                    component: str = "component") -> DataFrame:
    """``links`` holds pairs of linked records, in any order, repeated or not.

    Returns (``a``, ``component``) for every record that is linked to another one, where
    ``component`` is the least record reachable. Pairs with a NULL side, and records
    linked only to themselves, are left out. Each round is stored in the shared
    folder, so a lost executor costs at most one round.
    """
    low, high = F.least("u", "v"), F.greatest("u", "v")
    pairs = stored(links.select(F.col(a).alias("u"), F.col(b).alias("v")).filter("u <> v")
                   .select(high.alias("u"), low.alias("v")).distinct(), "links")
    state = None
    while True:
        both = pairs.unionAll(pairs.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = (_stars(both).filter("v > u").select(F.col("v").alias("u"), F.col("m").alias("v"))
                 .distinct())
        small = _stars(large)
        pairs = stored(small.select(F.explode(F.array(
                           F.struct(F.col("v").alias("u"), F.col("m").alias("v")),
                           F.struct("u", F.col("m").alias("v")))).alias("p"))
                       .select("p.u", "p.v").filter("u <> v").distinct(), "links")
        now = pairs.agg(F.count(F.lit(1)), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if now == state:
            break
        state = now
    return (pairs.select(F.col("u").alias(a), F.col("v").alias(component))
            .unionAll(pairs.select(F.col("v").alias(a), F.col("v").alias(component)).distinct()))


def connected_components(edges: DataFrame, node: str = "node", ident: str = "ident",
                         label: str = "component") -> DataFrame:
    """``edges`` holds (node, ident) pairs. Returns (node, component) for every node that
    shares an identifier with another, where component is the least node id reachable.

    The holders of one identifier are linked to the least of them, never to each other.
    """
    held = edges.select(F.col(node).alias("n"), F.col(ident).alias("i")).dropna()
    first = held.groupBy("i").agg(F.min("n").alias("m"))
    links = held.join(first, "i").select("n", "m")
    return link_components(links, "n", "m", label).withColumnRenamed("n", node)
