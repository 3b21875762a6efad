"""Technology stacks: k-means clusters of the repositories' language mixes."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from commitlake.analytics.languages import language_mix
from commitlake.learning.kmeans import with_clusters
from commitlake.operators.joins import join_aggregate
from commitlake.operators.ordered import top_per_group
from commitlake.sources.scratch import materialize, materialize_with_metric


def cluster_repositories(languages: DataFrame, k: int = 8) -> DataFrame:
    """Return each repository's cluster and the squared distance from its language vector to the centroid."""
    vector_expr = F.expr("sort_array(collect_list(struct(language, share))) AS mix")
    vectors = materialize(language_mix(languages).groupBy("repo_id").agg(vector_expr))
    assignments, used_clusters = materialize_with_metric(
        with_clusters(vectors, k), "collect_set(cluster)"
    )
    if empty_clusters := sorted(set(range(k)).difference(used_clusters)):
        assignments = _fill_empty_clusters(assignments, empty_clusters, k)

    shares = assignments.selectExpr(
        "repo_id", "cluster", "mix[0].language AS first_language", "inline(mix)"
    )
    cluster_window = "OVER (PARTITION BY cluster)"
    centres = (
        shares.groupBy("cluster", "language")
        .agg(
            F.expr(f"{_deterministic_sum('share')} AS total"),
            F.expr("count_if(language = first_language) AS repositories"),
        )
        .selectExpr(
            "cluster",
            "language",
            f"total / sum(repositories) {cluster_window} AS centre",
        )
        .selectExpr(
            "*",
            f"{_deterministic_sum('centre * centre', cluster_window)} AS centre_norm",
        )
    )
    # A language missing from a repository contributes the centroid's squared share, which centre_norm already includes.
    distance_expr = f"round(greatest(max(centre_norm) + {_deterministic_sum('share * (share - 2 * centre)')}, 0D), 12) AS squared_distance"
    return (
        join_aggregate(shares, centres, ["cluster", "language"])
        .groupBy("repo_id", "cluster")
        .agg(F.expr(distance_expr))
    )


def _deterministic_sum(expr: str, window: str = "") -> str:
    """Build SQL that sums `expr` as decimals, so the result does not depend on row order."""
    return f"double(sum(cast({expr} AS decimal(28,16))) {window})"


def _fill_empty_clusters(
    assignments: DataFrame, empty_clusters: list[int], k: int
) -> DataFrame:
    """Fill each empty cluster by reassigning a vector from a cluster with more than one distinct vector."""
    vector_counts = assignments.groupBy(
        "cluster", F.expr("xxhash64(mix) AS mix_id")
    ).count()
    candidates = top_per_group(vector_counts, ["cluster"], "count, mix_id", k).select(
        "rank", "cluster", "mix_id"
    )
    candidates = sorted(candidates.take(k * k))
    last_rank = {row.cluster: row.rank for row in candidates}
    reassignable_ids = [
        row.mix_id for row in candidates if row.rank < last_rank[row.cluster]
    ]
    for cluster, mix_id in zip(empty_clusters, reassignable_ids):
        assignments = assignments.withColumn(
            "cluster", F.expr(f"if(xxhash64(mix) = {mix_id}, {cluster}, cluster)")
        )
    return assignments
