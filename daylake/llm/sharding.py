"""Shard rows by consistent hashing with bounded loads, using only DataFrame operations.

Each shard has many virtual nodes on a hash ring, and a key maps to the first node clockwise from its hash.
Once a shard is full, further keys overflow clockwise to the next node with spare capacity. This bounds
each shard's load, and adding a shard or a few rows reassigns only a few keys.

Keys in the same arc (the range between two adjacent nodes) share a probe sequence, so overflow is computed
from per-arc counts. The number of arcs is independent of the data. A key's rank within its arc then
determines its shard.

See Mirrokni, Thorup and Zadimoghaddam, "Consistent Hashing with Bounded Loads" (2018).
"""

from __future__ import annotations

import json
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    col,
    desc,
    from_json,
    get,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
    xxhash64,
)

from daylake.errors import SettingsError
from daylake.operators.checkpoint import Checkpoints

# The ring and its arc allocations are embedded in the query plan, which limits their size.
MAX_RING_NODES = 1 << 17
# An arc is unlikely to exceed this multiple of the mean row count by chance, so a larger one indicates a hot key.
CROWDING = 16


class ArcAllocation(NamedTuple):
    """Shard for an arc's ranks from the previous `below` up to this one (exclusive). slot = rank + shift."""

    below: int
    shard: int
    shift: int


def assign_shards(
    rows: DataFrame,
    shards: int,
    key: str = "doc_id",
    slack: float = 0.0,
    virtual_nodes: int = 256,
) -> DataFrame:
    """Add or replace the columns `shard` and `slot`, the row's position in its shard, contiguous from 0.

    Without `slack`, shard row counts differ by at most one. With it, a shard may exceed the mean by that
    fraction, and fewer keys overflow from their first node. Every row is assigned, even with a null key.
    Rows with the same key are assigned individually, so a hot key fills its shard and overflows to the next.
    Each arc, about 1/`virtual_nodes` of a shard, is ranked by one task, but an arc with a hot key is split
    across tasks. `rows` is scanned twice, or three times if there is such a skewed arc.
    """
    if (
        min(shards, virtual_nodes) < 1
        or shards * virtual_nodes > MAX_RING_NODES
        or slack < 0
    ):
        raise SettingsError(
            f"a ring has 1 to {MAX_RING_NODES} nodes, and slack can't be negative"
        )
    node_hashes, node_shards = build_hash_ring(rows.sparkSession, shards, virtual_nodes)
    hashed_df = rows.select(struct("*").alias("row"), xxhash64(key).alias("point"))
    with_arc_df = hashed_df.withColumn(
        "arc", _lower_bound(node_hashes, col("point")) % len(node_hashes)
    )

    arc_counts = dict(with_arc_df.groupBy("arc").count().collect())
    allocations = allocate_with_overflow(
        [arc_counts.get(arc, 0) for arc in range(len(node_hashes))], node_shards, slack
    )
    allocation_dicts = [
        [alloc._asdict() for alloc in arc_allocations]
        for arc_allocations in allocations
    ]
    lookup = _json_literal(
        allocation_dicts, "array<array<struct<below: long, shard: int, shift: long>>>"
    )

    skew_threshold = CROWDING * (sum(arc_counts.values()) // len(node_hashes) + 1)
    ranked_df = _rank_within_arcs(
        with_arc_df,
        [arc for arc, count in arc_counts.items() if count > skew_threshold],
    )
    assigned_df = ranked_df.withColumn(
        "stop",
        F.filter(lookup[col("arc")], lambda alloc: col("rank") < alloc["below"])[0],
    )
    passthrough_cols = [
        col("row")[name].alias(name)
        for name in rows.columns
        if name.lower() not in ("shard", "slot")
    ]
    return assigned_df.select(
        *passthrough_cols, "stop.shard", (col("rank") + col("stop.shift")).alias("slot")
    )


def write_shards(assigned_df: DataFrame, folder: str) -> None:
    """Write Parquet to a new folder, partitioned by `shard`. A shard's files, in name order, are sorted by slot."""
    sorted_df = assigned_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    sorted_df.write.partitionBy("shard").parquet(folder)


def build_hash_ring(
    spark: SparkSession, shards: int, virtual_nodes: int
) -> tuple[list[int], list[int]]:
    """Return the node hashes in ascending order, and their shards. A node's hash is independent of the shard count."""
    nodes_df = spark.range(0, shards * virtual_nodes, 1, 1).selectExpr(
        f"xxhash64('node', id div {virtual_nodes}, id % {virtual_nodes})",
        f"id div {virtual_nodes}",
    )
    node_hashes, node_shards = zip(*sorted(nodes_df.collect()), strict=True)
    return list(node_hashes), list(node_shards)


def allocate_with_overflow(
    arc_counts: list[int], node_shards: list[int], slack: float
) -> list[list[ArcAllocation]]:
    """Return each arc's shard allocations. All arcs try their own node first, then overflow one node per round."""
    shards = max(node_shards) + 1
    total = sum(arc_counts)
    total_capacity = total + int(total * slack)
    capacities = [
        total_capacity // shards + (shard < total_capacity % shards)
        for shard in range(shards)
    ]
    loads = [0] * shards
    allocated = [0] * len(arc_counts)
    allocations: list[list[ArcAllocation]] = [[] for _ in arc_counts]
    pending_arcs, hops = [arc for arc, count in enumerate(arc_counts) if count], 0
    while pending_arcs:
        for arc in pending_arcs:
            shard = node_shards[(arc + hops) % len(node_shards)]
            if n_rows := min(
                arc_counts[arc] - allocated[arc], capacities[shard] - loads[shard]
            ):
                allocations[arc].append(
                    ArcAllocation(
                        allocated[arc] + n_rows, shard, loads[shard] - allocated[arc]
                    )
                )
                allocated[arc] += n_rows
                loads[shard] += n_rows
        pending_arcs, hops = [
            arc for arc in pending_arcs if allocated[arc] < arc_counts[arc]
        ], hops + 1
    return allocations


def _rank_within_arcs(df: DataFrame, skewed_arcs: list[int]) -> DataFrame:
    """Add each row's `rank` within its arc, starting at 0 for the row nearest to the node."""
    rank = row_number().over(Window.partitionBy("arc").orderBy(desc("point"))) - 1
    if not skewed_arcs:
        return df.withColumn("rank", rank)
    is_skewed = col("arc").isin(skewed_arcs)
    return (
        df.filter(~is_skewed)
        .withColumn("rank", rank)
        .unionByName(_rank_by_cell_prefix_sums(df.filter(is_skewed)))
    )


def _rank_by_cell_prefix_sums(df: DataFrame) -> DataFrame:
    """Rank rows within arcs using prefix sums over cells. A cell is one key's rows from one input partition.

    This spreads even identical rows across tasks. Partition and row IDs are checkpointed so that task
    retries see the same values.
    """
    id_cols = {"origin": spark_partition_id(), "serial": monotonically_increasing_id()}
    rows = Checkpoints(df.sparkSession).save(df.withColumns(id_cols))
    cell_keys = ["arc", "point", "origin"]
    running_count = F.sum("count").over(
        Window.partitionBy("arc").orderBy(desc("point"), "origin")
    )
    offsets_df = (
        rows.groupBy(*cell_keys)
        .count()
        .select(*cell_keys, (running_count - col("count")).alias("before"))
    )
    rank_in_cell = (
        row_number().over(Window.partitionBy(*cell_keys).orderBy("serial")) - 1
    )
    return rows.join(offsets_df, cell_keys).select(
        *df.columns, (col("before") + rank_in_cell).alias("rank")
    )


def _json_literal(value: list, schema: str) -> Column:
    return from_json(lit(json.dumps(value, separators=(",", ":"))), schema)


def _lower_bound(sorted_values: list[int], target: Column) -> Column:
    """Count the `sorted_values` less than `target` using binary search."""
    lookup = _json_literal(sorted_values, "array<long>")
    strides = array(
        *(lit(1 << bit) for bit in reversed(range(len(sorted_values).bit_length())))
    )
    return aggregate(
        strides,
        lit(0),
        lambda acc, stride: when(
            get(lookup, acc + stride - 1) < target, acc + stride
        ).otherwise(acc),
    )
