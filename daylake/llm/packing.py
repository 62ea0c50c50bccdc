"""Pack documents into training sequences with the sum-of-squares bin packing algorithm.

Open sequences are counted by their gap (remaining capacity). Each piece is placed to minimize the sum
of the squared counts, which keeps gaps of every size available so that later pieces can fit exactly.
See Csirik et al., "On the Sum-of-Squares Algorithm for Bin Packing" (2006).
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_sort,
    col,
    collect_list,
    count_if,
    expr,
    lit,
    pmod,
    posexplode,
    struct,
    xxhash64,
)

from daylake.errors import SettingsError
from daylake.llm.tasks import Batches, Columns, Checkpointer, map_groups
from daylake.quoting import identifier

_ID_BYTES = 4


def split_into_pieces(tokenized_df: DataFrame, capacity: int) -> DataFrame:
    """Split (doc_id, ids) into (doc_id, piece, start, length, ids). Only a document's last piece can be partial."""
    if capacity < 1:
        raise SettingsError("a sequence must hold at least one token")
    piece_bytes = capacity * _ID_BYTES
    pieces = expr(
        f"transform(sequence(1, length(ids), {piece_bytes}), at -> substring(ids, at, {piece_bytes}))"
    )
    return tokenized_df.select(
        "doc_id", posexplode(pieces).alias("piece", "ids")
    ).select(
        "doc_id",
        "piece",
        (col("piece").cast("long") * capacity).alias("start"),
        expr(f"length(ids) div {_ID_BYTES}").alias("length"),
        "ids",
    )


def pack(pieces_df: DataFrame, capacity: int, lot_size: int = 30_000) -> DataFrame:
    """Assign each piece (doc_id, piece, length) a `sequence_id` and an `offset`, packed contiguously from 0.

    Existing columns with those two names are replaced and all others are preserved. Pieces are
    hash-partitioned into lots of about `lot_size`, each with a representative length distribution and
    packed by a single task. Raises `SettingsError` if a length is null or outside 1 to `capacity`.
    Empty input returns no rows.
    """
    input_df = pieces_df.drop("sequence_id", "offset")
    checkpointed_df = Checkpointer(pieces_df.sparkSession).save(input_df)
    count, valid_count = checkpointed_df.agg(
        F.count("*"), count_if(col("length").between(1, capacity))
    ).first()
    if valid_count < count:
        raise SettingsError(
            f"{count - valid_count} pieces don't have 1 to {capacity} tokens"
        )
    n_lots = count // lot_size + 1

    def pack_lot(lot_id: int, batches: Batches) -> Iterator[Columns]:
        rows = pa.concat_arrays([batch["row"] for batch in batches])
        doc_id, piece, length = (
            rows.field(name).fill_null(0).to_numpy()
            for name in ("doc_id", "piece", "length")
        )
        order = np.lexsort((piece, doc_id, -length))
        sequence_ids, offsets = pack_sum_of_squares(length[order], capacity)
        yield rows.take(order), sequence_ids * n_lots + lot_id, offsets

    bucketed_df = checkpointed_df.select(
        pmod(xxhash64("doc_id", "piece"), lit(n_lots)).alias("lot"),
        struct(*map(identifier, checkpointed_df.columns)).alias("row"),
    )
    schema = (
        f"{bucketed_df.select('row').schema.toDDL()}, sequence_id long, offset long"
    )
    return map_groups(bucketed_df, "lot", pack_lot, schema).select(
        "row.*", "sequence_id", "offset"
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Concatenate the `ids` of packed pieces into sequences, each with its pieces' `doc_ids` and `offsets`."""
    sorted_pieces = array_sort(collect_list(struct("offset", "doc_id", "ids"))).alias(
        "pieces"
    )
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_pieces)
        .selectExpr(
            "sequence_id",
            "pieces.doc_id AS doc_ids",
            "pieces.offset AS offsets",
            "aggregate(pieces.ids, X'', (joined, part) -> concat(joined, part)) AS ids",
        )
    )


def pack_sum_of_squares(
    lengths: np.ndarray, capacity: int
) -> tuple[np.ndarray, np.ndarray]:
    """Pack `lengths` in the given order and return their sequence IDs and offsets. Ties go to the smallest gap.

    The standard algorithm opens sequences just to keep gaps available, which is wasteful when one length
    dominates. The total length is known here, so once the minimum number of sequences has been opened,
    a new one is opened only for a piece that fits nowhere else.
    """
    min_sequences = -(-int(lengths.sum()) // capacity)
    counts = np.zeros(capacity + 1, np.int32)
    # Change in the sum of squares from removing or adding a sequence at each gap. Full sequences don't count.
    infeasible_cost = np.int32(1 << 30)
    remove_cost = np.full(capacity + 1, infeasible_cost)
    add_cost = np.ones(capacity + 1, np.int32)
    remove_cost[capacity] = add_cost[0] = 0
    sequences_by_gap: list[list[int]] = [[] for _ in range(capacity)]
    placements, n_sequences = [], 0

    def update_gap_count(gap: int, delta: int) -> None:
        counts[gap] += delta
        remove_cost[gap], add_cost[gap] = (
            1 - 2 * counts[gap] if counts[gap] else infeasible_cost
        ), 1 + 2 * counts[gap]

    for length in lengths.tolist():
        remaining = int(
            (remove_cost[length:] + add_cost[: capacity + 1 - length]).argmin()
        )
        gap = remaining + length
        if gap == capacity:
            sequence_id = n_sequences
            n_sequences = n_sequences + 1
            if n_sequences >= min_sequences:
                remove_cost[capacity] = infeasible_cost // 2
        else:
            sequence_id = sequences_by_gap[gap].pop()
            update_gap_count(gap, -1)
        if remaining:
            sequences_by_gap[remaining].append(sequence_id)
            update_gap_count(remaining, 1)
        placements.append((sequence_id, capacity - gap))
    return tuple(np.array(placements, np.int64).reshape(-1, 2).T)
