"""Connected components of an undirected graph, by alternating star operations.

Each round reattaches every node to the smallest node among its neighbours: first
for the larger neighbours of a node ("large star"), then for the smaller ones
("small star"). The graph of every component collapses to a star around its
smallest node in a number of rounds that grows with the logarithm of its size, also
on long chains. Minimums are partial aggregates joined back, so a node with very many
neighbours never has to fit into one task, and every round is written to the shared
folder, so a lost executor costs one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from ledgerloom.session import stored


def _stored_round(edges: DataFrame) -> tuple[DataFrame, tuple]:
    """Write a round's edges, and take their number and checksum while they are written."""
    seen = Observation()
    figures = F.count(F.lit(1)).alias("n"), F.bit_xor(F.xxhash64("u", "v")).alias("sum")
    written = stored(edges.observe(seen, *figures), "components")
    return written, (seen.get["n"], seen.get["sum"])


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """(node, component) for every node of an edge; component is the smallest node reachable.

    Nodes can be of any type that can be ordered and hashed. Repeated edges and both
    directions of an edge are welcome. Edges with a NULL end are no edges; an edge from
    a node to itself only makes the node appear. No edges give an empty result.
    """
    pairs = edges.where(F.col(src).isNotNull() & F.col(dst).isNotNull()).select(
        F.greatest(src, dst).alias("u"), F.least(src, dst).alias("v")
    )
    stars = stored(pairs.distinct(), "components")
    loops = stars.where("u = v").select("u")
    stars = stars.where("u <> v")
    before = None
    while before is None or before[0]:
        both = stars.unionByName(stars.select(F.col("v").alias("u"), F.col("u").alias("v")))
        nearest = both.groupBy("u").agg(F.min("v").alias("m")).select("u", F.least("u", "m").alias("m"))
        large = both.join(nearest, "u").where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        smallest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(smallest, "u").where("v <> m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        stars, now = _stored_round(small.union(smallest).distinct())
        if now == before:
            break
        before = now
    roots = stars.select(F.col("v").alias("node"), F.col("v").alias("component")).union(
        loops.join(stars, "u", "left_anti").select(F.col("u").alias("node"), F.col("u").alias("component"))
    )
    return stars.select(F.col("u").alias("node"), F.col("v").alias("component")).union(roots.distinct())
