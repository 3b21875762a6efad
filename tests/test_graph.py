"""Tests that compare the graph algorithms with brute-force reference implementations."""

import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from commitlake.graph import network, overlap, queries
from commitlake.plain_sql import load_sql
from tests.samples import commit, commit_json, contributor, response
from tests.support import (
    LARGE_TABLE_SETTINGS,
    assert_same_rows,
    collect_sorted_rows,
    reference_components,
    get_data_folder,
    read_table,
    rows,
    run_sql,
    settings,
    table,
    write_folder,
)


@pytest.fixture(scope="module")
def shapes(tmp_path_factory):
    """Write a graph with a hub per node type, a chain, an isolated component, a shared bot and unattributed commits."""
    rng = random.Random(3)
    hub_edges = [(0, repo) for repo in range(40)] * 2 + [
        (account, 0) for account in range(30)
    ]
    random_edges = [(rng.randrange(60), rng.randrange(50)) for _ in range(150)]
    chain_edges = [(0, 100), (100, 100), (100, 101), (101, 101), (101, 102), (102, 102)]
    special_edges = [
        (-1, -1),
        (-2, -1),
        (999, -1),
        (999, 0),
        (999, 500),
        (None, 102),
        (None, -1),
        (None, 600),
    ]

    def random_email(account):
        return rng.choice(
            [f"{account}@mail.example"] * 20
            + [f" {rng.randrange(70)}@MAIL.example", "", None]
        )

    edges = hub_edges + random_edges + chain_edges + special_edges
    commits = [
        commit(f"s{n}", repo, account, author_email=random_email(account))
        for n, (account, repo) in enumerate(edges)
    ]
    pages = [
        response(
            [commit_json(f"s{rng.randrange(200, 320)}") for _ in range(2)]
            + [{"sha": "s1"}],
            repo_id=repo,
        )
        for repo in range(30, 70)
    ]
    tables = {
        "commits": commits,
        "commit_pages": pages * 2,
        "contributors": [contributor(999, "ci", "Bot")],
    }
    return write_folder(tmp_path_factory.mktemp("shapes"), tables)


@pytest.fixture
def small_lanes(monkeypatch):
    monkeypatch.setattr(network, "LINKS_PER_LANE", 8)


def read_weighted_edges(folder):
    counts = run_sql(folder, load_sql("contributions")).to_pylist()
    return {
        (("contributor", row["contributor_id"]), ("repository", row["repo_id"])): row[
            "n"
        ]
        for row in counts
    }


def test_author_identities_are_resolved_transitively(spark, shapes):
    commits = read_table(shapes, "commits")
    authors = [
        ((row["author_email"] or "").strip().lower(), row["contributor_id"])
        for row in commits
    ]
    commit_counts = Counter(email for email, _ in authors if email)
    components = reference_components(
        (email, email if account is None else account)
        for email, account in authors
        if email
    )
    expected = []
    for email in sorted(commit_counts):
        emails = [node for node in components[email] if isinstance(node, str)]
        num_accounts = len(components[email]) - len(emails)
        expected.append(
            (
                email,
                min(emails),
                len(emails),
                num_accounts,
                sum(commit_counts[node] for node in emails),
            )
        )
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert collect_sorted_rows(queries.author_identities(spark, shapes)) == expected


def test_fork_families_use_both_stored_and_landed_commits(spark, shapes):
    all_commits = (
        read_table(shapes, "commits")
        + run_sql(shapes, load_sql("parse_commits")).to_pylist()
    )
    components = reference_components(
        (row["repo_id"], row["sha"]) for row in all_commits
    )
    expected = []
    for repo_id in sorted({row["repo_id"] for row in all_commits}):
        members = [node for node in components[repo_id] if isinstance(node, int)]
        expected.append(
            (
                repo_id,
                min(members),
                len(members),
                len(components[repo_id]) - len(members),
            )
        )
    assert collect_sorted_rows(queries.fork_families(spark, shapes)) == expected


def test_hub_edges_are_distributed_across_partitions(spark, small_lanes):
    commits_df = table(
        spark, "commits", [commit(f"s{account}", 1, account) for account in range(400)]
    )
    contributors_df = table(spark, "contributors", [])
    with settings(spark, LARGE_TABLE_SETTINGS), network.open_network(
        commits_df, contributors_df
    ) as graph:
        neighbours_df = graph.step(
            graph.nodes.filter("NOT is_person"), "spark_partition_id() AS task"
        )
        contributor_ids, partition_ids = zip(
            *collect_sorted_rows(neighbours_df, "node_id", "task")
        )
    assert list(contributor_ids) == list(range(400))
    assert max(Counter(partition_ids).values()) < 400 / 3


def test_influence_scores_are_within_one_percent_of_exact_pagerank(
    spark, shapes, small_lanes
):
    edges = read_weighted_edges(shapes)
    nodes = sorted({node for edge in edges for node in edge})
    weights = np.zeros((len(nodes), len(nodes)))
    for (account, repo), count in edges.items():
        weights[nodes.index(account), nodes.index(repo)] = count
    weights += weights.T
    coefficients = np.eye(len(nodes)) - 0.85 * weights / weights.sum(axis=0)
    exact_scores = np.linalg.solve(coefficients, np.full(len(nodes), 0.15 / len(nodes)))
    scores = collect_sorted_rows(queries.influence_rank(spark, shapes))
    assert [row[:2] for row in scores] == nodes
    assert [row[2] for row in scores] == pytest.approx(list(exact_scores), rel=0.01)


@pytest.mark.parametrize(("origin", "start"), [(None, 0), (-2, -2)])
def test_collaboration_distance_matches_shortest_paths(
    spark, shapes, small_lanes, origin, start
):
    repos_by_account = defaultdict(set)
    for (_, account), repo in read_weighted_edges(shapes):
        repos_by_account[account].add(repo)
    distances, queue = {start: 0}, [start]
    for account in queue:
        for other in repos_by_account:
            if (
                other not in distances
                and repos_by_account[account] & repos_by_account[other]
            ):
                distances[other] = distances[account] + 1
                queue.append(other)
    expected = [
        (account, start, distances.get(account)) for account in sorted(repos_by_account)
    ]
    assert (
        collect_sorted_rows(queries.collaboration_distance(spark, shapes, origin))
        == expected
    )


def make_hub_edges(num_repos):
    """Generate edges for regular contributors and 20 hub accounts, each in repository 0 and about 30% of the rest."""
    rng = random.Random(num_repos)
    hub_edges = {
        (-hub, repo)
        for repo in range(num_repos)
        for hub in range(1, 21)
        if rng.random() < 0.3 or not repo
    }
    return hub_edges | {
        (rng.randrange(num_repos), repo)
        for repo in range(num_repos)
        for _ in range(repo % 5)
    }


def test_related_repositories_are_exact_with_hub_accounts(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(overlap, "REPOSITORIES_PER_SALT", 50)
    commits = [
        commit(f"{account} {repo}", repo, account)
        for account, repo in make_hub_edges(440)
    ]
    folder = write_folder(tmp_path, {"commits": commits})
    related = queries.related_repositories(spark, folder).toArrow()
    assert_same_rows(related, run_sql(folder, load_sql("related_repositories")))


def test_candidate_count_scales_linearly_with_hub_accounts_present(spark):
    def count_candidates(num_repos):
        edges_df = spark.createDataFrame(
            list(make_hub_edges(num_repos)), "contributor_id long, repo_id long"
        )
        members_df = overlap.with_prefixes(edges_df)
        by_prefix_df = overlap.find_candidates_by_prefix(
            members_df, overlap.build_shortlists(members_df, "prefix", 5)
        )
        return (
            by_prefix_df.count()
            + overlap.find_candidates_by_combination(members_df, 5).count()
        )

    # With an all-pairs join, doubling the repositories would quadruple the candidates.
    assert count_candidates(4000) < 2.5 * count_candidates(2000)


@pytest.mark.parametrize("hub_reach", [2, overlap.HUB_REACH])
def test_candidate_pruning_keeps_all_related_repositories(
    spark, shapes, monkeypatch, hub_reach
):
    monkeypatch.setattr(overlap, "HUB_REACH", hub_reach)
    with settings(spark, LARGE_TABLE_SETTINGS):
        related = queries.related_repositories(spark, shapes).toArrow()
    assert_same_rows(related, run_sql(shapes, load_sql("related_repositories")))


def check_modularity(assignments, edges):
    labels = {(kind, node): label for kind, node, label, _ in assignments}
    sizes = Counter(labels.values())
    components = reference_components(edges)
    assert len(assignments) == len(labels) and labels.keys() == components.keys()
    assert all(size == sizes[label] for _, _, label, size in assignments)
    assert len({(label, components[node]) for node, label in labels.items()}) == len(
        sizes
    )
    degree_sums = Counter(labels[node] for edge in edges for node in edge)
    num_internal_edges = sum(labels[account] == labels[repo] for account, repo in edges)
    return num_internal_edges / len(edges) - sum(
        (degree / degree_sums.total()) ** 2 for degree in degree_sums.values()
    )


def test_communities_have_high_modularity(spark):
    folder = get_data_folder("0.01")
    assert (
        check_modularity(
            rows(queries.collaboration_communities(spark, folder)),
            read_weighted_edges(folder),
        )
        > 0.6
    )


def test_communities_do_not_depend_on_partitioning(spark, shapes):
    assignments = collect_sorted_rows(queries.collaboration_communities(spark, shapes))
    assert check_modularity(assignments, read_weighted_edges(shapes)) > 0.3
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert (
            collect_sorted_rows(queries.collaboration_communities(spark, shapes))
            == assignments
        )


@pytest.mark.parametrize(
    "query",
    [
        queries.author_identities,
        queries.influence_rank,
        queries.collaboration_distance,
        queries.collaboration_communities,
    ],
)
def test_iterative_algorithms_terminate_on_empty_graph(spark, empty_folder, query):
    assert rows(query(spark, empty_folder)) == []
