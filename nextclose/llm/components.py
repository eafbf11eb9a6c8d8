"""Distributed connected components for graphs of any size and degree skew."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, min_by

from nextclose.llm.batches import mix64
from nextclose.operators.joins import MAX_BROADCAST_ROWS, adaptive_lookup
from nextclose.session import ship_package
from nextclose.sources.storage import materialize

EDGES_PER_BATCH = 500_000


def connected_components(
    links: DataFrame,
    edges_per_batch: int = EDGES_PER_BATCH,
    max_broadcast_rows: int = MAX_BROADCAST_ROWS,
) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by a representative node.

    ``links`` is an edge list with two long columns. Tasks contract bounded batches of edges into
    stars. A node in several stars connects their centres, and this contracted graph is solved
    recursively. Each centre is the lowest-ranked node in a fixed pseudo-random order, so even a
    path graph shrinks geometrically.
    """

    def contract_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        return map(contract_to_stars, _iter_edge_batches(batches, edges_per_batch))

    def left_join(
        df: DataFrame, lookup_df: DataFrame, join_key: str, salt_by: str
    ) -> DataFrame:
        return adaptive_lookup(
            df, lookup_df, join_key, salt_by, "left", max_broadcast_rows
        )

    ship_package(links.sparkSession)
    edges = materialize(links, "links")
    # Coalesce to fill the batches, since fuller batches contract more of the graph.
    coalesced = edges.coalesce(1 + edges.count() // edges_per_batch)
    stars = materialize(
        coalesced.mapInArrow(contract_partition, "node long, centre long, rank long"),
        "stars",
    )
    centres = stars.groupBy("node").agg(
        min_by("centre", "rank").alias("first"),
        (F.min("rank") < F.max("rank")).alias("is_link"),
    )
    centres = materialize(centres, "centres")
    if centres.where("is_link").isEmpty():
        return centres.select("node", col("first").alias("component"))

    cross_edges = left_join(stars, centres.where("is_link"), "node", "centre").where(
        "centre != first"
    )
    contracted_edges = cross_edges.select("centre", "first").distinct()
    centre_components = connected_components(
        contracted_edges, edges_per_batch, max_broadcast_rows
    )
    joined = left_join(
        centres, centre_components.withColumnRenamed("node", "first"), "first", "node"
    )
    components = joined.select(
        "node", coalesce("component", "first").alias("component")
    )
    return materialize(components, "components")


def _iter_edge_batches(
    batches: Iterator[pa.RecordBatch], batch_size: int
) -> Iterator[np.ndarray]:
    buffer = np.empty((0, 2), np.int64)
    for batch in batches:
        buffer = np.concatenate(
            [buffer, np.column_stack([column.to_numpy() for column in batch.columns])]
        )
        while len(buffer) >= batch_size:
            yield buffer[:batch_size]
            buffer = buffer[batch_size:]
    if len(buffer):
        yield buffer


def contract_to_stars(links: np.ndarray) -> pa.RecordBatch:
    """Map each node to its local component's lowest-ranked node by hooking and pointer jumping."""
    dict_array = pa.array(links.ravel()).dictionary_encode()
    unique_nodes = dict_array.dictionary.to_numpy()
    ranks, indices, inverse = np.unique(mix64(unique_nodes).view(np.int64), True, True)
    edges = inverse.astype(np.int32)[dict_array.indices.to_numpy()].reshape(-1, 2)
    nodes = unique_nodes[indices]
    parent = np.arange(len(ranks), dtype=np.int32)
    while len(edges := edges[edges[:, 0] != edges[:, 1]]):
        np.minimum.at(parent, edges.max(axis=1), edges.min(axis=1))
        while (parent[parent] != parent).any():
            parent = parent[parent]
        edges = parent[edges]
    return pa.record_batch(
        {"node": nodes, "centre": nodes[parent], "rank": ranks[parent]}
    )
