"""Connected components for similarity graphs with far more edges than documents."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from daylake.llm.tasks import Batches, Columns, map_batches
from daylake.operators.graph import connected_components

EDGES_PER_BATCH = 1_000_000


def find_connected_components(
    edges: DataFrame, links_at_once: int = EDGES_PER_BATCH
) -> DataFrame:
    """Return (doc_id, root) for every non-root node in a checkpointed (src, dst) edge table.

    Each task first contracts batches of `links_at_once` edges into star graphs, which eliminates most
    iterations of the distributed algorithm.
    """

    def contract_partition(batches: Batches) -> Iterator[Columns]:
        buffer = []
        for batch in batches:
            buffer.append(batch)
            if sum(map(len, buffer)) >= links_at_once:
                yield _contract_to_stars(pa.concat_batches(buffer))
                buffer = []
        if buffer:
            yield _contract_to_stars(pa.concat_batches(buffer))

    coalesced_edges = edges.select("src", "dst").coalesce(
        edges.count() // links_at_once + 1
    )
    return connected_components(
        map_batches(coalesced_edges, contract_partition, "src long, dst long")
    ).withColumnRenamed("node", "doc_id")


def _contract_to_stars(edges: pa.RecordBatch) -> Columns:
    nodes, endpoints = np.unique(
        np.concatenate([edges["src"], edges["dst"]]), return_inverse=True
    )
    endpoints = endpoints.reshape(2, -1)
    roots = np.arange(len(nodes))
    while (endpoints := endpoints[:, endpoints[0] != endpoints[1]]).size:
        np.minimum.at(roots, endpoints.max(axis=0), endpoints.min(axis=0))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
        endpoints = roots[endpoints]
    return nodes, nodes[roots]
