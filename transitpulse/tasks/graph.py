"""Compute connected components within bounded slices of an edge list."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa


def find_component_representatives(
    batches: Iterator[pa.RecordBatch], edges_per_slice: int
) -> Iterator[pa.RecordBatch]:
    """Within each slice, map every node to the node in its component with the lowest priority value (`*_lot`)."""
    for edges in _iter_slices(batches, edges_per_slice):
        endpoints = (
            pa.chunked_array(edges["src"].chunks + edges["dst"].chunks)
            .combine_chunks()
            .dictionary_encode()
        )
        node_indices = endpoints.indices.to_numpy()
        priorities = np.empty(len(endpoints.dictionary), dtype=np.int64)
        priorities[node_indices] = np.concatenate(
            [edges["src_lot"].to_numpy(), edges["dst_lot"].to_numpy()]
        )
        priority_order = np.argsort(priorities)
        src, dst = np.argsort(priority_order)[node_indices].reshape(2, -1)
        nodes = endpoints.dictionary.take(priority_order)
        yield pa.record_batch(
            {
                "node": nodes,
                "leader": nodes.take(_find_component_roots(len(nodes), src, dst)),
            }
        )


def _iter_slices(
    batches: Iterator[pa.RecordBatch], slice_size: int
) -> Iterator[pa.Table]:
    pending_batches = []
    for batch in batches:
        table = pa.Table.from_batches([*pending_batches, batch])
        while table.num_rows >= slice_size:
            yield table.slice(0, slice_size)
            table = table.slice(slice_size)
        pending_batches = [
            remainder for remainder in table.to_batches() if remainder.num_rows
        ]
    if pending_batches:
        yield pa.Table.from_batches(pending_batches)


def _find_component_roots(
    node_count: int, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Return the lowest node index in each node's component, using vectorized union-find with path compression."""
    root = np.arange(node_count)
    while (root[src] != root[dst]).any():
        np.minimum.at(
            root, np.maximum(root[src], root[dst]), np.minimum(root[src], root[dst])
        )
        while (root != root[root]).any():
            root = root[root]
    return root
