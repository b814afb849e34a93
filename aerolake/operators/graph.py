"""Graph algorithms as iterated DataFrame jobs.

Each round is a few joins and aggregations; the driver only loops and reads
one or two numbers per round to test convergence.  Lineage is cut with
``checkpoint()`` (reliable, under the session's checkpoint folder) so long
runs neither grow their plans nor lose work when an executor dies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from aerolake.session import checkpoint_root

MAX_ROUNDS = 100


def _cut(df: DataFrame) -> DataFrame:
    checkpoint_root(df.sparkSession)
    return df.checkpoint(eager=True)


# ---------------------------------------------------------------------------
# Connected components: alternating large-star / small-star rounds
# (Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014).


def _neighbours(edges: DataFrame) -> DataFrame:
    return (
        edges.select(F.col("src").alias("u"), F.col("dst").alias("v"))
        .unionByName(edges.select(F.col("dst").alias("u"), F.col("src").alias("v")))
        .distinct()
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect every larger neighbour of ``u`` to the smallest node around ``u``."""
    nb = _neighbours(edges)
    smallest = nb.groupBy("u").agg(F.least(F.min("v"), F.col("u")).alias("m"))
    return (
        nb.where(F.col("v") > F.col("u"))
        .join(smallest, "u")
        .select(F.col("v").alias("src"), F.col("m").alias("dst"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect ``u`` and its smaller neighbours to the smallest of them."""
    lower = _neighbours(edges).where(F.col("v") < F.col("u"))
    smallest = lower.groupBy("u").agg(F.min("v").alias("m"))
    spokes = lower.join(smallest, "u").select(F.col("v").alias("src"), F.col("m").alias("dst"))
    centres = smallest.select(F.col("u").alias("src"), F.col("m").alias("dst"))
    return spokes.unionByName(centres).where(F.col("src") != F.col("dst")).distinct()


def connected_components(nodes: DataFrame, edges: DataFrame, max_rounds: int = MAX_ROUNDS) -> DataFrame:
    """Label every node with the smallest node of its component.

    ``nodes`` has ``node``; ``edges`` has ``src, dst`` (undirected, no need
    for both directions).  Returns ``node, component``.  Rounds repeat until
    a large-star plus small-star round leaves the edge set unchanged, which
    takes O(log^2 n) rounds; a high-degree node is combined map-side in the
    ``min`` aggregations.
    """
    current = _cut(edges.where(F.col("src") != F.col("dst")).select("src", "dst").distinct())
    size = current.count()
    for _ in range(max_rounds):
        nxt = _cut(_small_star(_large_star(current)))
        # Both edge sets are distinct, so equal sizes and no new edge mean equal sets.
        nxt_size = nxt.count()
        unchanged = nxt_size == size and nxt.exceptAll(current).limit(1).count() == 0
        current, size = nxt, nxt_size
        if unchanged:
            break
    else:
        raise RuntimeError(f"connected components did not converge in {max_rounds} rounds")
    # After convergence every edge points from a node to its component minimum.
    labels = current.groupBy("src").agg(F.min("dst").alias("component"))
    return (
        nodes.select("node")
        .distinct()
        .join(labels, nodes["node"] == labels["src"], "left")
        .select("node", F.coalesce(F.col("component"), F.col("node")).alias("component"))
    )


# ---------------------------------------------------------------------------
# Bounded breadth-first search


def bounded_reachability(starts: DataFrame, edges: DataFrame, max_hops: int) -> DataFrame:
    """Nodes reachable from ``starts`` in at most ``max_hops`` edges, with the fewest hops.

    ``starts`` has ``node``; ``edges`` has ``src, dst``.  Returns ``node,
    hops`` (starts have 0).  Each hop joins only the new frontier with the
    distinct edges.
    """
    routes = edges.select("src", "dst").distinct()
    visited = starts.select("node").distinct().withColumn("hops", F.lit(0))
    frontier = visited.select("node")
    for hop in range(1, max_hops + 1):
        reached = (
            frontier.join(routes, frontier["node"] == routes["src"])
            .select(F.col("dst").alias("node"))
            .distinct()
            .join(visited.select("node"), "node", "left_anti")
        )
        reached = _cut(reached)
        if reached.isEmpty():
            break
        visited = _cut(visited.unionByName(reached.withColumn("hops", F.lit(hop))))
        frontier = reached
    return visited.select("node", F.col("hops").cast("int").alias("hops"))


# ---------------------------------------------------------------------------
# Weighted PageRank with uniform redistribution of dangling mass


def weighted_pagerank(
    edges: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-12,
    max_rounds: int = 300,
) -> DataFrame:
    """Stationary PageRank over weighted directed edges.

    ``edges`` has ``src, dst, weight``.  Nodes are every endpoint.  Solves
    ``r(v) = (1 - d)/N + d * (sum_u r(u) w(u,v) / W(u) + D/N)`` where ``D`` is
    the rank held by nodes without out-edges, by power iteration until the
    largest change of any rank is below ``tolerance`` times that rank.
    Returns ``node, rank`` with ranks summing to 1; raises when ``max_rounds``
    rounds do not get there.
    """
    spark = edges.sparkSession
    out_weight = edges.groupBy("src").agg(F.sum("weight").alias("_out"))
    endpoints = (
        edges.select(F.col("src").alias("node"))
        .unionByName(edges.select(F.col("dst").alias("node")))
        .distinct()
    )
    nodes = _cut(
        endpoints.join(out_weight.select(F.col("src").alias("node"), F.lit(False).alias("_has_out")), "node", "left")
        .select("node", F.col("_has_out").isNull().alias("dangling"))
    )
    n = nodes.count()
    if n == 0:
        return spark.createDataFrame([], "node string, rank double")
    transitions = _cut(
        edges.join(out_weight, "src").select("src", "dst", (F.col("weight") / F.col("_out")).alias("p"))
    )
    ranks = _cut(nodes.withColumn("rank", F.lit(1.0 / n)))
    dangling_mass = ranks.where("dangling").agg(F.sum("rank")).first()[0] or 0.0
    for _ in range(max_rounds):
        incoming = (
            ranks.join(transitions, ranks["node"] == transitions["src"])
            .groupBy("dst")
            .agg(F.sum(F.col("rank") * F.col("p")).alias("_in"))
        )
        base = (1.0 - damping) / n + damping * dangling_mass / n
        updated = nodes.join(incoming, nodes["node"] == incoming["dst"], "left").select(
            "node",
            "dangling",
            (F.lit(base) + F.lit(damping) * F.coalesce(F.col("_in"), F.lit(0.0))).alias("rank"),
        )
        # A reliable checkpoint per round keeps each round's plan small (a
        # cached chain would grow the plan the optimizer analyzes every round).
        updated = _cut(updated)
        stats = (
            updated.join(ranks.select("node", F.col("rank").alias("_old")), "node")
            .agg(
                F.max(F.abs(F.col("rank") - F.col("_old")) / F.col("rank")).alias("change"),
                F.sum(F.when(F.col("dangling"), F.col("rank")).otherwise(0.0)).alias("dangling_mass"),
            )
            .first()
        )
        ranks = updated
        dangling_mass = stats["dangling_mass"] or 0.0
        if stats["change"] is not None and stats["change"] < tolerance:
            return ranks.select("node", "rank")
    raise RuntimeError(f"ranks did not converge to {tolerance} in {max_rounds} rounds")
