"""Connected components by iterative graph contraction.

Each iteration merges every node into the node with the lowest random priority in its neighbourhood.
This removes a constant fraction of the nodes, so even a long chain takes only O(log n) iterations
(Bögeholz, Brand and Todor, "In-database connected component analysis", 2020). The neighbourhood
is extended to all nodes reachable through a task's local edges, which saves most of the iterations.
"""

from collections.abc import Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from commitlake.operators.joins import join_aggregate
from commitlake.sources.scratch import materialize, materialize_with_metric

# A task processes edges in chunks of about this size to bound its memory use.
EDGES_PER_CHUNK = 2_000_000


def connected_components(
    edges: DataFrame, edges_per_chunk: int = EDGES_PER_CHUNK
) -> DataFrame:
    """Return a component `label` for every `node`, given undirected edges as two bigint columns.

    All nodes in a component share the same label, which is the id of an arbitrary node in it.
    """
    edges = edges.toDF("source", "target")
    label_mappings = []
    while True:
        priorities = [
            f"xxhash64({endpoint}, {len(label_mappings)}) AS {endpoint}_priority"
            for endpoint in edges.columns
        ]
        with_priorities = edges.selectExpr("*", *priorities)
        stars = materialize(
            with_priorities.mapInArrow(
                partial(_find_stars, edges_per_chunk),
                "node long, root long, priority long",
            )
        )
        node_labels, n_boundary_nodes = materialize_with_metric(
            stars.groupBy("node").agg(
                expr("min_by(root, priority) AS label"),
                expr("min(root) < max(root) AS bridges"),
            ),
            "count_if(bridges)",
        )
        label_mappings.append(node_labels.select("node", "label"))
        if not n_boundary_nodes:
            return resolve_final_labels(label_mappings)
        contracted = relabel(
            relabel(stars, "root", label_mappings[-1]), "node", label_mappings[-1]
        ).filter("node != root")
        edges = contracted.selectExpr(
            "least(node, root) AS source", "greatest(node, root) AS target"
        ).distinct()


def relabel(df: DataFrame, column: str, labels: DataFrame) -> DataFrame:
    """Replace each node in `column` with its label. Nodes missing from `labels` are left unchanged."""
    mapping = labels.selectExpr(f"node AS {column}", "label AS new_label")
    select_exprs = [
        f"nvl(new_label, {name}) AS {name}" if name == column else name
        for name in df.columns
    ]
    return join_aggregate(df, mapping, column, "left").selectExpr(*select_exprs)


def resolve_final_labels(label_mappings: Sequence[DataFrame]) -> DataFrame:
    """Compose the `node` to `label` mappings of all iterations, starting from the last and smallest one."""
    labels = label_mappings[-1]
    for mapping in reversed(label_mappings[:-1]):
        labels = relabel(mapping, "label", labels)
    return labels


def merge_roots(roots: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Merge the union-find sets of `left[i]` and `right[i]`. `roots` and the result map each node to its set's minimum."""
    while (is_disjoint := roots[left] != roots[right]).any():
        left = roots[left[is_disjoint]]
        right = roots[right[is_disjoint]]
        np.minimum.at(roots, np.maximum(left, right), np.minimum(left, right))
        while not np.array_equal(roots, grandparents := roots[roots]):
            roots = grandparents
    return roots


def _build_stars(batches: list[pa.RecordBatch]) -> pa.RecordBatch:
    source, target, *priorities = (
        column.to_numpy() for column in pa.Table.from_batches(batches).columns
    )
    # The hash of a bigint is one-to-one, so each distinct priority identifies exactly one node.
    priority, first_indices, endpoints = np.unique(
        np.concatenate(priorities), return_index=True, return_inverse=True
    )
    nodes = np.concatenate([source, target])[first_indices]
    roots = merge_roots(np.arange(len(nodes)), *endpoints.reshape(2, -1))
    return pa.record_batch(
        {"node": nodes, "root": nodes[roots], "priority": priority[roots]}
    )


def _find_stars(
    edges_per_chunk: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Convert a partition's edges into star graphs of (node, root) pairs, one chunk at a time."""
    chunk, n_edges = [], 0
    for batch in batches:
        chunk.append(batch)
        n_edges += batch.num_rows
        if n_edges >= edges_per_chunk:
            yield _build_stars(chunk)
            chunk, n_edges = [], 0
    if n_edges:
        yield _build_stars(chunk)
