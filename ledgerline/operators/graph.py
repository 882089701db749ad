"""Connected components of a large undirected graph, as iterated DataFrame joins.

Alternating Large-Star and Small-Star rounds (Kiveris et al., "Connected Components in MapReduce
and Beyond", SoCC 2014) contract every component into a star around its smallest node in
O(log^2 n) rounds. Each round is one aggregation and one join on the node id; a node of very high
degree is handled by partial aggregation and adaptive skew-join splitting, and no round emits
all pairs of a neighbourhood. Lineage is cut every round with a reliable checkpoint into the
session's shared checkpoint folder, so a lost executor recomputes one round at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerline.session import checkpoint_root


def _undirected(edges: DataFrame) -> DataFrame:
    both = edges.select("u", "v").unionByName(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
    return both.filter(F.col("u") != F.col("v")).distinct()


def _large_star(edges: DataFrame) -> DataFrame:
    """Link every neighbour larger than u to the smallest node of u's closed neighbourhood."""
    adj = _undirected(edges)
    mins = adj.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        adj.filter(F.col("v") > F.col("u"))
        .join(mins, "u")
        .select(F.col("v").alias("u"), F.col("m").alias("v"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Link u and its smaller neighbours to the smallest of them."""
    adj = _undirected(edges).filter(F.col("v") < F.col("u"))
    mins = adj.groupBy("u").agg(F.min("v").alias("m"))
    spokes = adj.join(mins, "u").filter(F.col("v") != F.col("m")).select(F.col("v").alias("u"), F.col("m").alias("v"))
    centre = mins.select("u", F.col("m").alias("v"))
    return spokes.unionByName(centre).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """True when every source points to one target and no target is itself a source."""
    sources = edges.groupBy("u").agg(F.count_distinct("v").alias("targets"))
    forked = sources.filter(F.col("targets") > 1).limit(1).count()
    chained = (
        edges.select(F.col("v").alias("u"))
        .distinct()
        .join(sources.select("u"), "u", "left_semi")
        .limit(1)
        .count()
    )
    return forked == 0 and chained == 0


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = 64) -> DataFrame:
    """Label every node with the smallest node id of its component.

    ``nodes`` has a column ``node``; ``edges`` has columns ``u`` and ``v`` (same type). Returns
    ``node, component``; isolated nodes are their own component.
    """
    checkpoint_root(edges.sparkSession)
    current = edges.select("u", "v").filter(F.col("u") != F.col("v"))
    current = current.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v")).distinct()
    current = current.checkpoint(eager=True)
    for _ in range(max_rounds):
        current = _small_star(_large_star(current)).checkpoint(eager=True)
        if _is_star_forest(current):
            break
    else:
        raise RuntimeError(f"components did not converge in {max_rounds} rounds")
    roots = current.select(F.col("u").alias("node"), F.col("v").alias("component"))
    return (
        nodes.select("node")
        .distinct()
        .join(roots, "node", "left")
        .select("node", F.coalesce("component", "node").alias("component"))
    )
