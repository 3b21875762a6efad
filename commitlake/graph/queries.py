"""Entry points that run the graph analyses on a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from commitlake.graph import communities, distance, identities, influence, overlap
from commitlake.sources.tables import open_tables


def author_identities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the accounts and email addresses that belong to the same author."""
    return identities.author_identities(open_tables(spark, data_dir)["commits"])


def fork_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group forks and repositories with merged histories by their shared commits."""
    tables = open_tables(spark, data_dir)
    return identities.fork_families(tables["commits"], tables["commit_pages"])


def influence_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the centrality of each node in the contributor-repository graph."""
    tables = open_tables(spark, data_dir)
    return influence.influence_rank(tables["commits"], tables["contributors"])


def collaboration_distance(
    spark: SparkSession, data_dir: str, origin: int | None = None
) -> DataFrame:
    """Count the shared-repository hops from `origin` (default: the most active contributor) to each contributor."""
    tables = open_tables(spark, data_dir)
    return distance.collaboration_distance(
        tables["commits"], tables["contributors"], origin
    )


def collaboration_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect communities of densely connected contributors and repositories."""
    tables = open_tables(spark, data_dir)
    return communities.collaboration_communities(
        tables["commits"], tables["contributors"]
    )


def related_repositories(spark: SparkSession, data_dir: str, n: int = 5) -> DataFrame:
    """Return the `n` most similar repositories for each repository by contributor overlap."""
    tables = open_tables(spark, data_dir)
    return overlap.related_repositories(tables["commits"], tables["contributors"], n)
