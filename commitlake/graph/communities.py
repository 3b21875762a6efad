"""Community detection on the contributor-repository graph using greedy modularity optimization."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from commitlake.analytics.people import contributions
from commitlake.operators.components import resolve_final_labels, relabel
from commitlake.operators.joins import join_aggregate
from commitlake.sources.scratch import (
    new_folder,
    materialize,
    materialize_with_metric,
    scratch_scope,
)


def collaboration_communities(
    commits: DataFrame, contributors: DataFrame, min_gain: float = 0.01
) -> DataFrame:
    """Assign every contributor and repository to a community, identified by one of its repository ids.

    Each contributor starts in the community of their smallest repository, which is the best single
    move. Each iteration then merges communities into the neighbour with the highest modularity gain
    and contracts the graph. The algorithm stops once an iteration gains no more than `min_gain`.
    """
    output_dir = new_folder(commits.sparkSession, "communities")
    with scratch_scope(commits.sparkSession):
        bipartite_edges, total_degree = materialize_with_metric(
            contributions(commits, contributors).drop("commit_count"), "2 * count(*)"
        )
        repo_sizes = bipartite_edges.groupBy("repo_id").agg(count("*").alias("people"))
        initial_labels = materialize(
            join_aggregate(bipartite_edges, repo_sizes, "repo_id")
            .groupBy("contributor_id")
            .agg(expr("min_by(repo_id, struct(people, xxhash64(repo_id))) AS home"))
        )
        edges = bipartite_edges.join(initial_labels, "contributor_id").selectExpr(
            "stack(2, home, repo_id, repo_id, home) AS (source, target)", "1L AS weight"
        )
        contributor_nodes = initial_labels.selectExpr(
            "'contributor' AS node_kind",
            "contributor_id AS node_id",
            "home AS community_id",
        )
        nodes = contributor_nodes.union(
            repo_sizes.selectExpr("'repository'", "repo_id", "repo_id AS community_id")
        )
        members = materialize(
            relabel(
                nodes, "community_id", _merge_communities(edges, total_degree, min_gain)
            ),
            output_dir,
        )

    community_sizes = members.groupBy("community_id").agg(
        count("*").alias("community_size")
    )
    return join_aggregate(members, community_sizes, "community_id").select(
        *members.columns, "community_size"
    )


def _merge_communities(
    edges: DataFrame, total_degree: int, min_gain: float
) -> DataFrame:
    """Merge communities iteratively and map each initial community (`node`) to its final `label`.

    `edges` holds each edge in both directions, with intra-community edges as self-loops.
    `total_degree` is the sum of their weights.
    """
    label_mappings = []
    while True:
        edges = materialize(
            edges.groupBy("source", "target").agg(F.sum("weight").alias("weight"))
        )
        labels, gain = materialize_with_metric(
            _resolve_merges(materialize(_propose_merges(edges, total_degree))),
            "nvl(sum(gain), 0)",
        )
        label_mappings.append(labels.drop("gain"))
        if gain <= min_gain * total_degree**2:
            return resolve_final_labels(label_mappings)
        edges = relabel(relabel(edges, "source", labels), "target", labels)


def _propose_merges(edges: DataFrame, total_degree: int) -> DataFrame:
    """Return each community's `volume`, proposed merge `target` (itself if none) and modularity `gain`.

    Volume is the sum of a community's node degrees. Gains are scaled by `total_degree` squared, so
    they are exact integers and the result does not depend on summation order.
    """
    volumes = edges.groupBy("source").agg(
        expr("cast(sum(weight) AS decimal(15,0)) AS volume")
    )
    candidates = join_aggregate(
        join_aggregate(edges, volumes.toDF("target", "target_volume"), "target"),
        volumes,
        "source",
    )
    gain_expr = f"if(source = target, 0, 2 * (cast(weight AS decimal(15,0)) * {total_degree} - volume * target_volume)) AS gain"
    # Only the smaller of two communities moves, which prevents them from swapping labels.
    should_merge = "gain > 0 AND (volume < target_volume OR volume = target_volume AND xxhash64(source) < xxhash64(target))"
    return (
        candidates.selectExpr("*", gain_expr)
        .groupBy("source", "volume")
        .agg(
            expr(
                "max_by(struct(target, target_volume, gain), struct(gain, xxhash64(target))) AS best"
            )
        )
        .select("source", "volume", "best.*")
        .selectExpr(
            "source", "volume", f"if({should_merge}, target, source) AS target", "gain"
        )
    )


def _resolve_merges(proposals: DataFrame) -> DataFrame:
    """Resolve merge proposals into this iteration's `label` and `gain` for each community (`node`).

    A community that proposes to move cannot be a merge target. Communities merging into the same
    target are penalized for each other's volume, so gains are additive and modularity never decreases.
    """
    target_stats = proposals.groupBy("target").agg(
        expr("bool_or(source = target) AS stays"),
        expr("cast(sum(if(source = target, 0, volume)) AS decimal(15,0)) AS crowd"),
    )
    net_gain_expr = "if(stays AND source != target, greatest(gain - volume * (crowd - volume), 0), 0) AS gain"
    net_gains = join_aggregate(proposals, target_stats, "target").selectExpr(
        "source", "target", net_gain_expr
    )
    return net_gains.selectExpr(
        "source AS node", "if(gain > 0, target, source) AS label", "gain"
    )
