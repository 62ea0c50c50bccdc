"""Join-based graph algorithms that use path doubling or contraction instead of one hop per iteration.

Each iteration is checkpointed to the shared directory. Joins read those checkpoints, so Spark chooses
broadcasts from actual sizes and otherwise adaptively splits the skewed partitions of high-degree nodes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from daylake.operators.checkpoint import Checkpoints
from daylake.operators.lookup import skew_safe_join

# Paths are not extended through a node with more outgoing branches than this.
MAX_BRANCHES = 16


def shortest_paths(edges_df: DataFrame) -> DataFrame:
    """Return every reachable pair for edges (src, dst), with the shortest path length as `depth`.

    Once all paths of up to n hops are known, each longer one of up to 2n is an n-hop path plus a known path.
    """
    checkpoints = Checkpoints(edges_df.sparkSession)
    paths_df = checkpoints.save(
        edges_df.select("src", "dst").distinct().withColumn("depth", lit(1))
    )
    max_depth = 1
    while not (frontier_df := paths_df.filter(col("depth") == max_depth)).isEmpty():
        heads_df = frontier_df.select("src", col("dst").alias("via"))
        tails_df = paths_df.select(
            col("src").alias("via"), "dst", (col("depth") + max_depth).alias("depth")
        )
        extended_df = heads_df.join(tails_df, "via").select("src", "dst", "depth")
        merged_df = (
            paths_df.unionByName(extended_df)
            .groupBy("src", "dst")
            .agg(F.min("depth").alias("depth"))
        )
        paths_df = checkpoints.save(merged_df)
        max_depth = 2 * max_depth
        checkpoints.release(keep_last=1)
    return paths_df


def compute_node_heights(edges_df: DataFrame) -> DataFrame:
    """Compute the number of nodes on each node's longest path and whether it reaches a flagged node.

    `edges_df` is (node, next, flagged), with a null `next` for a path that ends at the node; every
    `next` must also appear as a node. Returns (node, height, flagged). The height is null, and the flag
    incomplete, for a node that is on a cycle or leads to one.

    Each iteration appends to every path the paths starting at its endpoint, doubling its length.
    A path that reaches a high-fan-out hub is only extended once the hub is resolved, which avoids a
    cross product of the hub's predecessors and successors. Each iteration resolves the lowest unresolved
    node; if none is resolved, all remaining nodes are on a cycle or lead to one.
    """
    checkpoints = Checkpoints(edges_df.sparkSession)
    paths_df = edges_df.withColumn("height", lit(1))
    prev_unresolved_count = None
    while True:
        merged_df = paths_df.groupBy("node", "next").agg(
            F.max("height").alias("height"), F.max("flagged").alias("flagged")
        )
        paths_df = checkpoints.save(merged_df)
        checkpoints.release(keep_last=1)
        branch_counts_df = (
            paths_df.filter(col("next").isNotNull()).groupBy("node").count()
        )
        unresolved_count, max_branch_count = branch_counts_df.agg(
            count("*"), F.max("count")
        ).first()
        if unresolved_count in (0, prev_unresolved_count):
            break
        prev_unresolved_count = unresolved_count
        tails_df = paths_df
        if max_branch_count > MAX_BRANCHES:
            hubs_df = checkpoints.save(
                branch_counts_df.filter(col("count") > MAX_BRANCHES)
            )
            self_loops_df = hubs_df.selectExpr(
                "node", "node AS next", "0 AS height", "false AS flagged"
            )
            tails_df = paths_df.join(hubs_df, "node", "left_anti").unionByName(
                self_loops_df
            )
        paths_df = _extend_paths(paths_df, tails_df)
    return paths_df.groupBy("node").agg(
        when(count("next") == 0, F.max("height")).alias("height"),
        F.max("flagged").alias("flagged"),
    )


def _extend_paths(paths_df: DataFrame, tails_df: DataFrame) -> DataFrame:
    joined_df = paths_df.alias("head").join(
        tails_df.alias("tail"), col("head.next") == col("tail.node")
    )
    extended_df = joined_df.selectExpr(
        "head.node",
        "tail.next",
        "head.height + tail.height AS height",
        "head.flagged OR tail.flagged AS flagged",
    )
    return paths_df.filter(col("next").isNull()).unionByName(extended_df)


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each `node` of undirected edges (src, dst) to `root`, the smallest node in its component.

    Roots have no row of their own. This alternates the large-star and small-star steps of Kiveris
    et al., "Connected Components in MapReduce and Beyond" (2014), which never increase the edge count.
    """
    checkpoints = Checkpoints(edges_df.sparkSession)
    oriented_df = edges_df.filter(col("src") != col("dst")).select(
        greatest("src", "dst").alias("node"), least("src", "dst").alias("root")
    )
    oriented_df = checkpoints.save(oriented_df.distinct())
    while not _is_star_forest(oriented_df):
        oriented_df = checkpoints.save(
            _small_star(checkpoints.save(_large_star(oriented_df)))
        )
        checkpoints.release(keep_last=1)
    return oriented_df


def _min_neighbours(edges_df: DataFrame) -> DataFrame:
    return edges_df.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to its smallest neighbour."""
    min_neighbours_df = _min_neighbours(edges_df).withColumnRenamed("node", "root")
    return skew_safe_join(edges_df, min_neighbours_df, "root").select(
        "node", coalesce("least", "root").alias("root")
    )


def _small_star(edges_df: DataFrame) -> DataFrame:
    """Connect each node and all its smaller neighbours to the smallest of them."""
    new_node = when(col("root") == col("least"), col("node")).otherwise(col("root"))
    joined_df = skew_safe_join(edges_df, _min_neighbours(edges_df), "node")
    return joined_df.select(
        new_node.alias("node"), col("least").alias("root")
    ).distinct()


def _is_star_forest(edges_df: DataFrame) -> bool:
    """Return whether every node either has exactly one root or is a root, but not both."""
    endpoints_df = edges_df.selectExpr("stack(2, node, 1, root, 0) AS (member, points)")
    degrees_df = endpoints_df.groupBy("member").agg(
        F.sum("points").alias("roots"), count("*").alias("links")
    )
    return degrees_df.filter((col("roots") > 0) & (col("links") > 1)).isEmpty()
