"""Connected components in a number of rounds that grows with the logarithm of their length.

Edges are rewired round by round until every component is a star around its
smallest node: first each node's greater neighbours are linked to its smallest
neighbour, then its smaller ones and the node itself.  A chain of n nodes takes
about log n rounds.

No pairs are formed: a node with many neighbours is one group whose minimum is
taken with map-side partial aggregation, and there are never more edges than at
the start.  Each round's edges are checkpointed to the shared folder, which
keeps the plan short and lets a lost executor recompute only the current round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.sources.tables import pin


def component_roots(edges: DataFrame, a: str = "a", b: str = "b") -> DataFrame:
    """The smallest node of its component for every node with an edge to another.

    ``edges`` holds pairs of nodes in either order; repeated edges, edges of a
    node to itself and edges with a null end are allowed and add nothing.
    Returns ``node`` and ``root``; a root has a row of its own.
    """
    ends = F.greatest(a, b).alias("node"), F.least(a, b).alias("root")
    both_known = F.col(a).isNotNull() & F.col(b).isNotNull() & (F.col(a) != F.col(b))
    # From here on every edge runs from a greater node to a smaller one.
    star = pin(edges.where(both_known).select(*ends).distinct())
    size = _fingerprint(star)
    while size[0]:
        either = star.unionByName(star.select(F.col("root").alias("node"), F.col("node").alias("root")))
        smallest = either.groupBy("node").agg(F.min("root").alias("_least"))
        large = (
            either.join(smallest, "node")
            .where(F.col("root") > F.col("node"))
            .select(F.col("root").alias("node"), F.least("node", "_least").alias("root"))
            .distinct()
        )
        nearest = large.groupBy("node").agg(F.min("root").alias("_least"))
        small = (
            large.join(nearest, "node")
            .where(F.col("root") != F.col("_least"))
            .select(F.col("root").alias("node"), F.col("_least").alias("root"))
            .unionByName(nearest.withColumnRenamed("_least", "root"))
        )
        star = pin(small.distinct())
        before, size = size, _fingerprint(star)
        if size == before:
            break
    return star.unionByName(star.select(F.col("root").alias("node"), "root").distinct())


def _fingerprint(edges: DataFrame) -> tuple:
    """Tells whether a round changed any edge."""
    hashed = F.xxhash64("node", "root")
    return tuple(edges.agg(F.count("*"), F.bit_xor(hashed), F.sum(hashed % 1_000_003)).first())


def connected_components(
    entities: DataFrame, links: DataFrame, entity: str = "entity", key: str = "key"
) -> DataFrame:
    """Label every entity with the smallest entity of those it shares keys with, directly or through others.

    ``entities`` has one column ``entity``; ``links`` has ``entity`` and
    ``key`` (duplicates allowed).  Returns ``entity`` and ``component``.
    """
    held = links.select(F.col(entity).alias("a"), F.col(key).alias("k")).distinct()
    # Linking a key's entities to the smallest of them connects what the key connects.
    least = held.groupBy("k").agg(F.min("a").alias("b"))
    roots = component_roots(held.join(least, "k").select("a", "b"))
    known = entities.select(F.col(entity).alias("node")).distinct()
    return known.join(roots, "node", "left").select(
        F.col("node").alias(entity), F.coalesce("root", "node").alias("component")
    )
