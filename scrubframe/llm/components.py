"""Connected components of a graph given as an edge table.

Large-star and small-star rounds (Kiveris et al., "Connected Components in
MapReduce and Beyond", 2014): every round links nodes closer to the smallest
node they can reach, so chains shorten by squaring instead of one step a round.
Each round is written to the checkpoint folder, so a lost executor costs one
round at most; only a row count and a checksum reach Spark's driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from scrubframe.sources.storage import ensure_checkpoint_dir


def _with_least(edges: DataFrame) -> DataFrame:
    """Each edge (u, v) with ``least``: the smallest of u and all its partners."""
    least = edges.groupBy("u").agg(F.least(F.col("u"), F.min("v")).alias("least"))
    return edges.join(least, "u")


def _large_star(edges: DataFrame) -> DataFrame:
    both = edges.union(edges.select("v", "u"))
    return _with_least(both).filter("v > u").select(F.col("v").alias("u"), F.col("least").alias("v"))


def _small_star(edges: DataFrame) -> DataFrame:
    down = edges.select(F.greatest("u", "v").alias("u"), F.least("u", "v").alias("v"))
    linked = _with_least(down)
    return (
        linked.select(F.col("v").alias("u"), F.col("least").alias("v"))
        .union(linked.select("u", F.col("least").alias("v")))
        .filter("u <> v")
        .distinct()
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """``node, component`` for every node with an edge to a smaller one.

    ``edges`` has two columns of node numbers, in any direction and with
    repeats. ``component`` is the smallest node that can be reached; a node
    that is the smallest of its component, or has no edges, has no row.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    edges = edges.toDF("u", "v").filter("u <> v").distinct().checkpoint()
    state = None
    while True:
        row = edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first()
        if row == state or not row[0]:
            return edges.toDF("node", "component")
        state = row
        edges = _small_star(_large_star(edges)).checkpoint()
