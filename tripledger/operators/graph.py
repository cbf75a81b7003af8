"""PageRank over the zone-to-zone trip graph.

Edges are built by one aggregate (pickup zone, drop-off zone) -> trip
count, so the graph has at most (zones)^2 edges however many trips there
are. Power iteration then runs as DataFrame joins and aggregates only.

Rank mass of zones without outgoing trips ("dangling" zones) must be spread
evenly over all zones. Instead of summing it on the driver each round, the
graph gets one virtual node: every dangling zone links to it, and it links
to every zone with weight 1/N. One round then is a single join of the rank
vector with the edge table and a sum per target, with

    rank(v) = (1 - d)/N + d * sum_u rank(u) * w(u, v) / out(u) + z / N
    z       = d * sum of the ranks of dangling zones (the virtual node's mass)

whose fixed point is the usual PageRank with dangling mass spread evenly.
Rounds chain lazily in blocks; each block is checkpointed to the shared
folder and the change over the block decides convergence. The virtual node
takes the id one above the largest zone id, so node keys stay plain longs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.workspace import cut_lineage


def zone_flow_edges(trips: DataFrame) -> DataFrame:
    """Weighted edges ``(src, dst, w)``: trips from pickup zone to drop-off zone."""
    return (trips.where(F.col("PULocationID").isNotNull() & F.col("DOLocationID").isNotNull())
            .groupBy(F.col("PULocationID").alias("src"), F.col("DOLocationID").alias("dst"))
            .agg(F.count(F.lit(1)).cast("double").alias("w")))


def pagerank(edges: DataFrame, damping: float = 0.85, tol: float = 1e-11, max_iter: int = 1000,
             block: int = 5, edges_per_partition: int = 1_000_000) -> DataFrame:
    """PageRank of every node of a weighted edge list; ranks sum to 1.

    Iterates until the L1 change over a block of ``block`` rounds is below
    ``tol`` (so the last round changed less than that). The virtual node's
    id is one more than the largest node id, so it cannot collide with a
    real node. The edge table is hash-partitioned by source into a number of
    partitions sized from the edge count (at least two). Raises when the
    ranks have not settled after ``max_iter`` rounds.
    """
    edges = cut_lineage(edges)
    ids = cut_lineage(edges.select(F.col("src").alias("id"))
                      .union(edges.select(F.col("dst").alias("id"))).distinct())
    stats = ids.agg(F.count(F.lit(1)).alias("n"), F.max("id").alias("top")).first()
    n = stats["n"]
    if n == 0:
        return ids.select(F.col("id").alias("location_id"), F.lit(0.0).alias("pagerank"))
    z = F.lit(stats["top"] + 1).cast("long")
    out_w = edges.groupBy("src").agg(F.sum("w").alias("out"))
    real = edges.join(out_w, "src").select(F.col("src").alias("u"), F.col("dst").alias("v"),
                                           (F.lit(damping) * F.col("w") / F.col("out")).alias("p"))
    dangling = (ids.join(out_w, ids.id == out_w.src, "left_anti")
                .select(F.col("id").alias("u"), z.alias("v"), F.lit(damping).alias("p")))
    spread = ids.select(z.alias("u"), F.col("id").alias("v"), F.lit(1.0 / n).alias("p"))
    # A node that no edge leads to still gets its base rank: everyone has an edge of weight 0 to itself.
    present = ids.select(F.col("id").alias("u"), F.col("id").alias("v"), F.lit(0.0).alias("p"))
    trans = cut_lineage(real.unionByName(dangling).unionByName(spread).unionByName(present))
    parts = max(2, -(-trans.count() // edges_per_partition))
    trans = cut_lineage(trans.repartition(parts, "u"))
    base = F.lit((1.0 - damping) / n)

    def step(ranks: DataFrame) -> DataFrame:
        summed = (ranks.join(trans, "u").groupBy("v").agg(F.sum(F.col("r") * F.col("p")).alias("c")))
        return summed.select(F.col("v").alias("u"),
                             F.when(F.col("v") == z, F.col("c")).otherwise(base + F.col("c")).alias("r"))

    ranks = cut_lineage(ids.select(F.col("id").alias("u"), F.lit(1.0 / n).alias("r")))
    for _ in range(0, max_iter, block):
        nxt = ranks
        for _ in range(block):
            nxt = step(nxt)
        nxt = cut_lineage(nxt)
        delta = (nxt.alias("a").join(ranks.alias("b"), "u", "full_outer")
                 .agg(F.sum(F.abs(F.coalesce("a.r", F.lit(0.0)) - F.coalesce("b.r", F.lit(0.0)))))
                 .first()[0])
        ranks = nxt
        if delta < tol:
            break
    else:
        raise RuntimeError(f"ranks still changed by {delta} after {max_iter} rounds")
    return ranks.where(F.col("u") != z).select(F.col("u").alias("location_id"), F.col("r").alias("pagerank"))


def zone_flow_pagerank(trips: DataFrame, damping: float = 0.85) -> DataFrame:
    """PageRank of taxi zones over the weighted pickup-to-drop-off trip graph."""
    return pagerank(zone_flow_edges(trips), damping)
