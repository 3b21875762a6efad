"""Entity resolution for author identities and repository fork families, using connected components."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from commitlake.functions.text import normalize_email
from commitlake.ingest.records import parse_commits, filter_valid
from commitlake.operators.components import connected_components, relabel
from commitlake.operators.joins import join_aggregate, semi_join_batch, union_all
from commitlake.sources.scratch import materialize


def author_identities(commits: DataFrame) -> DataFrame:
    """Resolve each author email to an identity covering all addresses and accounts linked to it by commits.

    Each identity is labelled with its lexicographically smallest address.
    """
    address_accounts = materialize(
        commits.groupBy(
            expr(f"{normalize_email('author_email')} AS address"), "contributor_id"
        )
        .agg(count("*").alias("commits"))
        .filter("address IS NOT NULL")
    )
    # Connect accounts that share an address to its lowest account id, rather than pairwise.
    addresses = address_accounts.groupBy("address").agg(
        F.min("contributor_id").alias("anchor"), F.sum("commits").alias("commits")
    )
    edges = (
        join_aggregate(address_accounts, addresses, "address")
        .filter("contributor_id != anchor")
        .select("contributor_id", "anchor")
    )
    components = connected_components(edges.distinct())

    linked_addresses = relabel(
        addresses.filter("anchor IS NOT NULL"), "anchor", components
    )
    accounts = relabel(
        address_accounts.selectExpr("contributor_id AS anchor").dropna().distinct(),
        "anchor",
        components,
    )
    identities = (
        union_all([linked_addresses, accounts])
        .groupBy("anchor")
        .agg(
            expr("min(address) AS identity"),
            expr("count(address) AS address_count"),
            expr("count_if(address IS NULL) AS account_count"),
            expr("sum(commits) AS commit_count"),
        )
    )
    unlinked_addresses = addresses.filter("anchor IS NULL").selectExpr(
        "address",
        "address AS identity",
        "1L AS address_count",
        "0L AS account_count",
        "commits AS commit_count",
    )
    return (
        join_aggregate(linked_addresses, identities, "anchor")
        .select(unlinked_addresses.columns)
        .union(unlinked_addresses)
    )


def fork_families(commits: DataFrame, commit_pages: DataFrame) -> DataFrame:
    """Group repositories linked by shared commits into families, each labelled with its lowest repository id.

    A stored SHA belongs to one repository, so only SHAs in the landed pages can create edges.
    Stored commits are used only for counts and owner lookups.
    """
    landed_shas = materialize(
        filter_valid(parse_commits(commit_pages)).select("sha", "repo_id").distinct()
    )
    owners = semi_join_batch(
        commits.selectExpr("sha", "repo_id AS owner"), landed_shas, ["sha"]
    )
    # Count each SHA under one anchor repository, and connect the other repositories containing it to that anchor.
    anchors = materialize(
        union_all([landed_shas, owners])
        .groupBy("sha")
        .agg(
            expr("nvl(min(owner), min(repo_id)) AS anchor"),
            expr("count(owner) > 0 AS is_stored"),
        )
    )
    edges = (
        landed_shas.join(anchors, "sha")
        .filter("repo_id != anchor")
        .select("repo_id", "anchor")
    )
    components = connected_components(edges.distinct())

    count_inputs = [
        commits.selectExpr("repo_id", "1 AS shas"),
        anchors.filter("NOT is_stored").selectExpr("anchor AS repo_id", "1 AS shas"),
        landed_shas.selectExpr("repo_id", "0 AS shas"),
    ]
    sha_counts = (
        union_all(count_inputs).groupBy("repo_id").agg(F.sum("shas").alias("shas"))
    )
    members = relabel(
        sha_counts.selectExpr("*", "repo_id AS family"), "family", components
    )
    families = members.groupBy("family").agg(
        F.min("repo_id").alias("family_id"),
        count("*").alias("family_size"),
        F.sum("shas").alias("family_commits"),
    )
    return join_aggregate(members, families, "family").drop("family", "shas")
