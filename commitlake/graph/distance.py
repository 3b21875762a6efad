"""Shortest-path distances between contributors connected by shared repositories."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, desc, expr, lit

from commitlake.graph.network import NODE, Network, open_network
from commitlake.operators.joins import union_all
from commitlake.sources.scratch import new_folder, materialize


def collaboration_distance(
    commits: DataFrame, contributors: DataFrame, origin: int | None = None
) -> DataFrame:
    """Compute each contributor's distance from `origin` in shared-repository hops; null if unreachable.

    The origin defaults to the contributor with the most commits. The breadth-first search traverses
    from contributors to repositories and back, so contributor pairs are never generated.
    """
    spark = commits.sparkSession
    output_dir = new_folder(spark, "distances")
    with open_network(commits, contributors) as network:
        contributor_nodes = network.nodes.filter("is_person")
        if origin is None:
            top_contributor = contributor_nodes.orderBy(
                desc("weight"), "node_id"
            ).first()
            origin = top_contributor.node_id if top_contributor else None

        frontiers_dir = new_folder(spark, "rings")
        next_frontier = contributor_nodes.select(NODE).filter(col("node_id") == origin)
        previous_frontier = next_frontier.limit(0)
        for distance in count():
            frontier = materialize(
                next_frontier, f"{frontiers_dir}/distance={distance}"
            )
            if frontier.isEmpty():
                break
            next_frontier, previous_frontier = (
                _expand_frontier(network, frontier, previous_frontier),
                frontier,
            )

        distances = spark.read.schema("node_id bigint, distance int").parquet(
            frontiers_dir
        )
        contributor_distances = contributor_nodes.join(
            distances, "node_id", "left"
        ).select(
            col("node_id").alias("contributor_id"),
            lit(origin).cast("bigint").alias("origin_id"),
            "distance",
        )
        return materialize(contributor_distances, output_dir)


def _expand_frontier(
    network: Network, frontier: DataFrame, previous_frontier: DataFrame
) -> DataFrame:
    """Return the unvisited contributors who share a repository with the current frontier.

    The graph is undirected, so any visited neighbour must be in one of the last two frontiers.
    """
    neighbours = network.step(network.step(frontier).distinct())
    visited = frontier.union(previous_frontier).selectExpr("*", "true AS is_known")
    visit_counts = (
        union_all([neighbours, visited])
        .groupBy(NODE)
        .agg(expr("count(is_known) AS earlier"))
    )
    return visit_counts.filter("earlier = 0").select(NODE)
