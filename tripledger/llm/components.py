"""Connected components of a graph given as links between long ids."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tripledger.llm.storage import stored


def connected_components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest reachable node) for every node of ``links`` (``a``, ``b``).

    Alternates two steps until nothing changes: every node links its larger
    neighbours to its smallest one, then itself and its smaller neighbours to
    the smallest of them. Links never grow in number, and the steps needed grow
    with the logarithm of the number of nodes. Each round is written to shared
    storage, so a lost executor repeats one round at most.
    """
    links = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "components")
    before = None
    while (now := tuple(links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())) != before:
        before = now
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.join(least, "a").where("b > a").select(
            F.col("b").alias("a"), F.least("a", "least").alias("b")).distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").where("b <> least").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = stored(smaller.unionByName(least.withColumnRenamed("least", "b")).distinct(), "components")
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(roots)


def block_components(linked: np.ndarray) -> np.ndarray:
    """For every row of a symmetric matrix of links, the first row that it is connected to."""
    label = np.arange(len(linked))
    linked = linked | np.eye(len(linked), dtype=bool)
    while True:
        new = np.broadcast_to(label, linked.shape).min(axis=1, where=linked, initial=len(label))
        new = new[new]
        if (new == label).all():
            return label
        label = new
