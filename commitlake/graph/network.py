"""Bipartite contributor-repository graph, partitioned once for reuse by iterative algorithms.

Each edge is stored in both directions, partitioned and sorted by source node, so an iteration
shuffles only the active nodes. The edges of a hub (high-degree node) are salted into several
buckets (`lanes`) to avoid task skew.
"""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from commitlake.analytics.people import contributions
from commitlake.session import get_shuffle_partitions
from commitlake.sources.scratch import (
    materialize,
    materialize_with_metric,
    scratch_scope,
)

LINKS_PER_LANE = 20_000
# The node key, plus the number of salt buckets that its edges are spread over.
NODE = ["is_person", "node_id", "lanes"]

_SALTED_NODE_KEY = ["is_person", "node_id", "lane"]


@dataclass(frozen=True)
class Network:
    """Contributor-repository graph. `nodes` has the `NODE` columns and each node's commit count as `weight`."""

    nodes: DataFrame
    node_count: int
    mean_weight: float
    arcs: DataFrame

    def step(self, senders: DataFrame, *values: str) -> DataFrame:
        """Return one message per sender edge: the destination `NODE`, plus `values` from the sender and edge."""
        salted_senders = senders.selectExpr(
            "*", "explode(sequence(0, lanes - 1)) AS lane"
        )
        dst_columns = (
            "NOT is_person AS is_person",
            "neighbour AS node_id",
            "neighbour_lanes AS lanes",
        )
        return self.arcs.join(salted_senders, _SALTED_NODE_KEY).selectExpr(
            *dst_columns, *values
        )


@contextmanager
def open_network(commits: DataFrame, contributors: DataFrame) -> Iterator[Network]:
    """Yield the graph, excluding bots. It and anything materialized inside the context are released on exit.

    Edges are cached on top of a materialized table, so partitions can be recomputed after executor loss.
    """
    spark = commits.sparkSession
    with scratch_scope(spark):
        both_directions_expr = (
            "stack(2, true, contributor_id, repo_id, false, repo_id, contributor_id)"
        )
        edges = materialize(contributions(commits, contributors))
        arcs = edges.selectExpr(
            f"{both_directions_expr} AS (is_person, node_id, neighbour)", "commit_count"
        )
        nodes, (node_count, mean_weight, arc_count, has_hubs) = materialize_with_metric(
            arcs.groupBy("is_person", "node_id").agg(
                expr(f"int(ceil(count(*) / {LINKS_PER_LANE})) AS lanes"),
                expr("count(*) AS degree"),
                expr("sum(commit_count) AS weight"),
            ),
            "struct(count(*), nvl(avg(weight), 1D), nvl(sum(degree), 0), max(lanes) > 1)",
        )
        hubs = nodes.filter("lanes > 1" if has_hubs else "false")
        num_partitions = min(
            get_shuffle_partitions(spark), arc_count // LINKS_PER_LANE + 2
        )
        arcs = (
            _salt_edges(arcs, hubs)
            .repartition(num_partitions, *_SALTED_NODE_KEY)
            .sortWithinPartitions(*_SALTED_NODE_KEY)
            .persist()
        )
        try:
            yield Network(nodes.drop("degree"), node_count, mean_weight, arcs)
        finally:
            arcs.unpersist()


def _salt_edges(arcs: DataFrame, hubs: DataFrame) -> DataFrame:
    dst_hubs = hubs.selectExpr(
        "is_person AS reaches_person", "node_id AS neighbour", "lanes AS far_lanes"
    )
    return (
        arcs.selectExpr("*", "NOT is_person AS reaches_person")
        .join(hubs.select(NODE), ["is_person", "node_id"], "left")
        .join(dst_hubs, ["reaches_person", "neighbour"], "left")
        .selectExpr(
            *arcs.columns,
            "pmod(hash(neighbour), nvl(lanes, 1)) AS lane",
            "nvl(far_lanes, 1) AS neighbour_lanes",
        )
    )
