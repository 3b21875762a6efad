"""Tests for the ML models: accuracy on held-out data and behaviour on edge cases.

All names and email addresses are synthetic.
"""

import random
from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pytest
from pyspark.sql.functions import col, concat, expr, lit, regexp_replace, trim, when

from commitlake import open_tables
from commitlake.functions.names import bigram_bitmask, likeness, likeness_at_most
from commitlake.learning import (
    bots,
    matching,
    outlook,
    queries,
    recommendations,
    similarity,
    stacks,
)
from tests import samples
from tests.samples import commit, contributor
from tests.support import (
    LARGE_TABLE_SETTINGS,
    at,
    collect_sorted_rows,
    get_data_folder,
    collect_dicts,
    rows,
    settings,
    table,
    written_frames,
)

CUTOFF = date(2025, 1, 1)


@pytest.fixture(scope="module")
def tables(spark):
    return open_tables(spark, get_data_folder("0.1"))


@pytest.fixture(scope="module")
def past_commits(tables):
    return tables["commits"].where(col("committed_at") < CUTOFF).repartition(3)


def compute_auc(scored):
    """Return the ROC AUC: the fraction of positive-negative pairs where the positive scores higher (ties count half)."""
    positives, negatives = (
        np.array([score for score, label in scored if label is target])
        for target in (True, False)
    )
    return (np.sign(positives[:, None] - negatives).mean() + 1) / 2


def build_language_bytes_matrix(languages):
    positive = languages.where("bytes > 0").toArrow().to_pandas()
    byte_counts = positive.pivot(index="repo_id", columns="language", values="bytes")
    return list(byte_counts.index), byte_counts.fillna(0).to_numpy(float)


def test_churn_model_meets_auc_threshold_without_data_leakage(tables, past_commits):
    scored = collect_sorted_rows(outlook.contributor_churn(tables["commits"], CUTOFF))
    assert compute_auc([row[1:] for row in scored]) >= 0.72
    pre_cutoff_scores = collect_sorted_rows(
        outlook.contributor_churn(past_commits, CUTOFF), "contributor_id", "churn_score"
    )
    assert pre_cutoff_scores == [row[:2] for row in scored]


def test_forecast_beats_naive_baseline_without_data_leakage(tables, past_commits):
    forecasts = collect_sorted_rows(
        outlook.repository_forecast(tables["commits"], CUTOFF)
    )
    _, previous, actual, forecast = np.log1p(np.array(forecasts)).T
    assert np.linalg.norm(forecast - actual) <= 0.97 * np.linalg.norm(previous - actual)
    pre_cutoff_forecasts = collect_sorted_rows(
        outlook.repository_forecast(past_commits, CUTOFF), "repo_id", "forecast_commits"
    )
    assert pre_cutoff_forecasts == [(row[0], row[3]) for row in forecasts]


def test_churn_labels_and_actual_commit_counts_match_reference(spark, odd_folder):
    commits = open_tables(spark, odd_folder)["commits"]
    dated_commits = collect_dicts(commits.where("committed_at IS NOT NULL"))

    def count_commits_by(key, start, end):
        return Counter(
            row[key]
            for row in dated_commits
            if at(start) <= row["committed_at"] < at(end) and row[key] is not None
        )

    retained = count_commits_by("contributor_id", "2025-01-01", "2025-07-01")
    expected_labels = [
        (account_id, account_id not in retained)
        for account_id in count_commits_by("contributor_id", "2024-01-01", "2025-01-01")
    ]
    assert collect_sorted_rows(
        queries.predict_contributor_churn(spark, odd_folder),
        "contributor_id",
        "churned",
    ) == sorted(expected_labels)
    before = count_commits_by("repo_id", "2024-07-01", "2025-01-01")
    after = count_commits_by("repo_id", "2025-01-01", "2025-07-01")
    expected_counts = [
        (repo, before[repo], after[repo])
        for repo in count_commits_by("repo_id", "1900-01-01", "2025-01-01")
    ]
    assert [
        row[:3]
        for row in collect_sorted_rows(queries.forecast_repo_commits(spark, odd_folder))
    ] == sorted(expected_counts)


def test_detects_held_out_bots_without_names_or_label_leakage(tables):
    scored = collect_sorted_rows(
        bots.classify_bot_accounts(tables["commits"], tables["contributors"])
    )
    assert (
        compute_auc(
            [(score, label) for _, label, held_out, score in scored if held_out]
        )
        >= 0.8
    )
    relabelled_accounts = tables["contributors"].selectExpr(
        "id", "if(id % 5 = 0, 'Bot', type) AS type"
    )
    anonymized_commits = (
        tables["commits"].drop("author_name", "author_email").repartition(3)
    )
    rescored = collect_sorted_rows(
        bots.classify_bot_accounts(anonymized_commits, relabelled_accounts),
        "contributor_id",
        "bot_score",
    )
    assert rescored == [(row[0], row[3]) for row in scored]


def test_detects_bots_from_rare_tokens(spark):
    common_tokens = " ".join(
        first + second for first in "abcdef" for second in "uvwxyz"
    )
    accounts = [
        contributor(account_id, f"n{account_id}", "Bot" if account_id % 2 else "User")
        for account_id in range(600)
    ]
    commits = [
        commit(f"s{n}", 1, n, message=f"{common_tokens} {chr(0x4E00 + n % 86)}")
        for n in range(600)
    ]
    scored = collect_sorted_rows(
        bots.classify_bot_accounts(
            table(spark, "commits", commits), table(spark, "contributors", accounts)
        )
    )
    assert (
        compute_auc(
            [(score, label) for _, label, held_out, score in scored if held_out]
        )
        == 1
    )


def test_every_account_with_a_commit_gets_a_bot_score(
    spark, odd_folder, example_folder
):
    for folder, expected_count in ((odd_folder, 7), (example_folder, 3)):
        scores = rows(queries.classify_bot_accounts(spark, folder), "bot_score")
        assert len(scores) == expected_count and all(
            0 <= score <= 1 for (score,) in scores
        )


def fit_and_check_clusters(languages, tightness=0.6):
    """Cluster the repositories, validate assignments and squared centroid distances, and return the sorted rows."""
    ids, byte_counts = build_language_bytes_matrix(languages)
    shares = byte_counts / byte_counts.sum(axis=1, keepdims=True)
    result = collect_sorted_rows(stacks.cluster_repositories(languages))
    repo_ids, clusters, distances = map(np.array, zip(*result))
    centroids = {
        cluster: shares[clusters == cluster].mean(axis=0) for cluster in set(clusters)
    }
    assert list(repo_ids) == ids and centroids.keys() <= set(range(8))
    assert distances == pytest.approx(
        ((shares - [centroids[cluster] for cluster in clusters]) ** 2).sum(axis=1),
        abs=1e-9,
    )
    min_distances = np.min(
        [((shares - centroid) ** 2).sum(axis=1) for centroid in centroids.values()],
        axis=0,
    )
    assert np.mean(distances <= min_distances + 1e-9) >= 0.98
    assert (
        distances.sum()
        <= tightness * ((shares - shares.mean(axis=0)) ** 2).sum() + 1e-9
    )
    return result


def test_clusters_are_compact_and_independent_of_partitioning(spark, tables):
    result = fit_and_check_clusters(tables["languages"])
    with settings(spark, LARGE_TABLE_SETTINGS):
        assert (
            collect_sorted_rows(
                stacks.cluster_repositories(tables["languages"].repartition(3))
            )
            == result
        )


@pytest.mark.parametrize("mixes", [1, 8])
def test_distinct_language_distributions_get_separate_clusters(spark, mixes):
    common = [(repo, "C", 5) for repo in range(200)] + [(0, "D", 0), (300, "D", None)]
    rare = [
        (-rank, name, size)
        for rank in range(1, mixes)
        for name, size in (("C", 10**rank), ("D", 1))
    ]
    result = fit_and_check_clusters(
        table(spark, "languages", samples.languages(*common, *rare))
    )
    assert len({cluster for _, cluster, _ in result}) == mixes


def test_clustering_uses_all_languages_at_high_cardinality(spark):
    rng, language_ids = random.Random(5), range(700)
    byte_counts = [
        (repo, f"L{language_id}", rng.randint(1, 99))
        for repo in range(6000)
        for language_id in rng.sample(language_ids, 2)
    ]
    fit_and_check_clusters(
        table(spark, "languages", samples.languages(*byte_counts)), tightness=1
    )


def compute_approximate_recall(languages, **options):
    ids, byte_counts = build_language_bytes_matrix(languages)
    unit_vectors = byte_counts / np.linalg.norm(byte_counts, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    np.fill_diagonal(cosines, -1)
    top_k = min(5, len(ids) - 1)
    repo_index = {repo: index for index, repo in enumerate(ids)}
    neighbours = collect_sorted_rows(
        similarity.similar_repositories(languages, **options)
    )
    assert [row[:2] for row in neighbours] == [
        (repo, rank + 1) for repo in ids for rank in range(top_k)
    ]
    assert len({(repo, neighbour) for repo, _, neighbour, _ in neighbours}) == len(
        neighbours
    )
    scores = np.array([row[3] for row in neighbours])
    assert np.allclose(
        scores,
        [
            cosines[repo_index[repo], repo_index[neighbour]]
            for repo, _, neighbour, _ in neighbours
        ],
    )
    return np.mean(scores >= -np.sort(-cosines)[:, :top_k].ravel() - 0.02)


def test_similarity_search_meets_recall_threshold(spark, tables, odd_folder):
    assert compute_approximate_recall(tables["languages"]) >= 0.99
    assert compute_approximate_recall(open_tables(spark, odd_folder)["languages"]) == 1


def test_similarity_search_handles_long_tail_languages_and_duplicate_vectors(spark):
    rng, language_ids = random.Random(4), range(300)
    byte_counts = [(-repo, "L0", 1) for repo in range(1, 2000)] + [
        (repo, f"L{language_id}", int(rng.lognormvariate(9, 1.5)) + 1)
        for repo in range(4000)
        for language_id in set(
            rng.choices(
                language_ids,
                [1 / (rank + 1) for rank in language_ids],
                k=rng.randint(1, 6),
            )
        )
    ]
    assert (
        compute_approximate_recall(
            table(spark, "languages", samples.languages(*byte_counts))
        )
        >= 0.95
    )


def build_and_check_recommendations(tables):
    """Return each contributor's validated recommendations, pre-cutoff repositories and post-cutoff repositories."""
    history = defaultdict(set)
    holdout = defaultdict(set)
    bot_ids = {
        bot_id for (bot_id,) in rows(tables["contributors"].where("type = 'Bot'"), "id")
    }
    for account_id, repo, committed_at in rows(
        tables["commits"].select("contributor_id", "repo_id", "committed_at").dropna()
    ):
        if account_id not in bot_ids:
            (history if committed_at.date() < CUTOFF else holdout)[account_id].add(repo)
    recommended = defaultdict(dict)
    known_repos = set().union(*history.values())
    for account_id, rank, repo, score in collect_sorted_rows(
        recommendations.recommend_repositories(
            tables["commits"], tables["contributors"], CUTOFF
        )
    ):
        assert rank == len(recommended[account_id]) + 1 and score <= min(
            recommended[account_id].values(), default=score
        )
        assert repo in known_repos and repo not in history[account_id]
        recommended[account_id][repo] = score
    assert all(
        len(recommended[account_id]) == min(5, len(known_repos) - len(seen_repos))
        for account_id, seen_repos in history.items()
    )
    return recommended, history, holdout


def test_recommendation_hit_rate_beats_popularity_baseline(tables):
    recommended, history, holdout = build_and_check_recommendations(tables)
    contributor_counts = Counter(
        repo for seen_repos in history.values() for repo in seen_repos
    )
    popular_repos = sorted(
        contributor_counts, key=lambda repo: (-contributor_counts[repo], repo)
    )
    hits = sum(
        bool(holdout[account_id] & recommended[account_id].keys())
        for account_id in history
    )
    baseline_hits = sum(
        bool(
            holdout[account_id]
            & set([repo for repo in popular_repos if repo not in seen_repos][:5])
        )
        for account_id, seen_repos in history.items()
    )
    assert hits > 2 * baseline_hits


def test_recommends_unseen_repositories_when_most_related_ones_are_already_seen(spark):
    related_edges = [
        (account_id, repo) for account_id in range(1, 6) for repo in range(20)
    ] + [(0, repo) for repo in range(15)]
    popular_edges = [
        (account_id, repo) for account_id in range(100, 108) for repo in range(100, 130)
    ]
    commits = [
        commit(f"{account_id} {repo}", repo, account_id, "2024-06-01")
        for account_id, repo in related_edges + popular_edges
    ]
    tables = {
        "commits": table(spark, "commits", commits),
        "contributors": table(spark, "contributors", []),
    }
    assert list(build_and_check_recommendations(tables)[0][0]) == [15, 16, 17, 18, 19]


@pytest.mark.parametrize("plan", [{}, LARGE_TABLE_SETTINGS])
def test_recommendation_scores_match_exact_random_walk_with_high_degree_nodes(
    spark, plan
):
    rng = random.Random(3)
    adjacency = np.zeros((420, 320), bool)
    adjacency[:400, 0] = adjacency[100:410, 1] = adjacency[0, :300] = adjacency[
        1, 300:319
    ] = adjacency[419, 319] = True
    for account_id in range(20, 419):
        adjacency[account_id, rng.sample(range(319), rng.randint(1, 3))] = True
    commits = [
        commit(f"{account_id} {repo}", repo, account_id, "2024-06-01")
        for account_id, repo in np.argwhere(adjacency).tolist()
    ]
    account_to_repo, repo_to_account = (
        matrix / matrix.sum(axis=1, keepdims=True)
        for matrix in (adjacency, adjacency.T)
    )
    prior = recommendations.PRIOR_WEIGHT * adjacency.sum(axis=0) / adjacency.sum()
    expected_scores = np.where(
        adjacency, -1, account_to_repo @ repo_to_account @ account_to_repo + prior
    )
    inputs = table(spark, "commits", commits), table(spark, "contributors", [])
    with settings(spark, plan):
        account_ids, _, repo_ids, actual_scores = zip(
            *collect_sorted_rows(
                recommendations.recommend_repositories(*inputs, CUTOFF)
            )
        )
    assert np.allclose(
        actual_scores, expected_scores[account_ids, repo_ids], rtol=0, atol=1e-11
    )
    assert np.allclose(
        actual_scores, -np.sort(-expected_scores)[:, :5].ravel(), rtol=0, atol=1e-11
    )


def test_recommendations_handle_too_few_candidates(spark, odd_folder):
    build_and_check_recommendations(open_tables(spark, odd_folder))


def test_author_matching_recovers_masked_contributor_ids(tables):
    is_masked = expr("pmod(hash(sha), 20) = 0 AND contributor_id IS NOT NULL")
    ground_truth = dict(
        rows(tables["commits"].where(is_masked).select("sha", "contributor_id"))
    )
    masked_email = regexp_replace("author_email", "@.*", "@elsewhere.example")
    commits = tables["commits"].withColumns(
        {
            "author_email": when(is_masked, masked_email).otherwise(
                col("author_email")
            ),
            "contributor_id": when(~is_masked, col("contributor_id")),
        }
    )
    matches = rows(
        matching.match_unattributed_authors(commits, tables["contributors"]),
        "sha",
        "contributor_id",
    )
    is_correct = [
        ground_truth[sha] == account_id
        for sha, account_id in matches
        if sha in ground_truth
    ]
    assert np.mean(is_correct) >= 0.95
    assert sum(is_correct) >= 0.9 * len(ground_truth)


def test_author_matching_handles_typos_and_name_collisions(spark, tables):
    """Mailed patches include typos, shortened names, and authors with no account who share an account holder's name."""
    mailed_commits = spark.read.parquet(
        f"{tables.folder}/mailed_commits.parquet"
    ).withColumnRenamed("patch_id", "sha")
    labelled_commits = mailed_commits.where("contributor_id IS NOT NULL").withColumn(
        "sha", col("sha").cast("string")
    )
    ground_truth = dict(rows(labelled_commits, "sha", "contributor_id"))
    known_ids = set(tables["contributors"].toArrow()["id"].to_pylist())
    masked_commits = labelled_commits.drop("contributor_id").withColumn(
        "author_email", concat(trim("author_email"), lit(".new"))
    )
    commits = tables["commits"].unionByName(masked_commits, allowMissingColumns=True)
    matches = rows(
        matching.match_unattributed_authors(commits, tables["contributors"]),
        "sha",
        "contributor_id",
    )
    is_correct = [
        ground_truth[sha] == account_id
        for sha, account_id in matches
        if sha in ground_truth
    ]
    assert np.mean(is_correct) >= 0.95
    assert sum(is_correct) >= 0.85 * sum(
        account_id in known_ids for account_id in ground_truth.values()
    )


@pytest.mark.parametrize("block_accounts", [2, matching.MAX_ACCOUNTS_PER_BLOCK])
def test_common_name_alone_is_not_a_match(spark, block_accounts):
    def make_commit(sha, repo_id, account_id, name, email):
        return commit(
            sha,
            repo_id,
            account_id,
            "2024-01-01 10:00",
            author_name=name,
            author_email=email,
        )

    commits = [
        make_commit("k1", 1, 1, "Zoë Marsh", "zmarsh@work.example"),
        make_commit("k2", 2, 2, "Zoë Marsh", "zoe@home.example"),
        *(
            make_commit(
                f"r{account_id}", 3, account_id, "root", f"root@{account_id}.example"
            )
            for account_id in range(3, 40)
        ),
        make_commit("k3", 4, 40, "Jonathan Smithers", "jsmithers@work.example"),
        *(
            make_commit(
                f"b{n}",
                5,
                41 + n % 3,
                "Jonathan Smithers",
                f"jsmithers@{n % 3}.example",
            )
            for n in range(30)
        ),
        make_commit(
            "misspelt", 4, None, "Jonathon Smithers", "jsmither@laptop.example"
        ),
        make_commit("respelled", 1, None, "MARSH, Zoe", "z.marsh+git@laptop.example"),
        make_commit("namesake", 2, None, "Zoë Marsh", None),
        make_commit("known address", 1, None, "Zoë Marsh", "ZMARSH@work.example"),
        make_commit("placeholder", 3, None, "root", "root@localhost"),
        make_commit("stranger", 1, None, "Ivo Brandt", "ivo@work.example"),
        make_commit("blank", 1, None, None, None),
    ]
    accounts = table(
        spark,
        "contributors",
        [contributor(account_id, f"user{account_id}") for account_id in range(44)],
    )
    matches = matching.match_unattributed_authors(
        table(spark, "commits", commits), accounts, 0.55, block_accounts
    )
    assert collect_sorted_rows(matches, "sha", "contributor_id") == [
        ("misspelt", 40),
        ("namesake", 2),
        ("respelled", 1),
    ]


@pytest.mark.parametrize("plan", [{}, LARGE_TABLE_SETTINGS])
def test_oversized_blocks_do_not_drop_candidate_accounts(spark, plan):
    def make_commit(sha, repo_id, account_id, name, local_part, hour=10):
        email = f"{local_part}@{sha}.example"
        return commit(
            sha,
            repo_id,
            account_id,
            f"2024-01-01 {hour}:00",
            author_name=name,
            author_email=email,
        )

    # The author identities and their typos are synthetic.
    commits = [
        *(
            make_commit(f"k{account_id}", 1, account_id, "John Smith", "quux")
            for account_id in range(60)
        ),
        *(
            make_commit(f"k{account_id}", 1, account_id, "Ivo Brandt", "admin")
            for account_id in range(60, 120)
        ),
        make_commit("k120", 2, 120, "John Smith", "admin"),
        make_commit("k121", 3, 121, "John Smith", "elsewhere"),
        make_commit("k122", 4, 122, "John Smith", "blackbird"),
        make_commit("k123", 4, 123, "John Smyth", "quux", hour=22),
        make_commit("both", 9, None, "John Smith", "admin"),
        make_commit("beside-a-namesake", 3, None, "John Smith", "admin"),
        make_commit("misspelt", 9, None, "John Smitt", "admins"),
        make_commit("two-typos", 9, None, "John Smith", "bleckberd"),
        make_commit("hours-of-the-crowd", 9, None, "John Smith", "quux"),
        make_commit("own-hours", 9, None, "John Smith", "quux", hour=22),
        make_commit("within-the-crowd", 1, None, "John Smith", "quux", hour=22),
    ]
    accounts = table(
        spark,
        "contributors",
        [contributor(account_id, f"user{account_id}") for account_id in range(124)],
    )
    with settings(spark, plan):
        matches = matching.match_unattributed_authors(
            table(spark, "commits", commits), accounts
        )
        actual = collect_sorted_rows(matches, "sha", "contributor_id")
    expected = {
        "both": 120,
        "beside-a-namesake": 120,
        "misspelt": 120,
        "two-typos": 122,
        "own-hours": 123,
    }
    assert actual == sorted(expected.items())


def commit_with_author(sha, repo_id, account_id, name, local_part):
    email = f"{local_part}@{sha}.example"
    return commit(
        sha,
        repo_id,
        account_id,
        "2024-01-01 10:00",
        author_name=name,
        author_email=email,
    )


@pytest.mark.parametrize(
    "name, local_part", [("Johanna {0}", "{1}"), ("{0} {1}", "admin")]
)
def test_pairs_sharing_only_a_first_name_or_handle_are_not_materialized(
    spark, name, local_part
):
    num_accounts = 200
    rng = random.Random(1)
    commits = []
    for account_id in range(num_accounts):
        # The names and handles are synthetic.
        words = [
            "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(2)
        ]
        identity = name.format(*words), local_part.format(*words)
        commits.append(
            commit_with_author(f"k{account_id}", account_id, account_id, *identity)
        )
        commits.append(
            commit_with_author(
                f"u{account_id}", num_accounts + account_id, None, *identity
            )
        )
    accounts = table(
        spark,
        "contributors",
        [
            contributor(account_id, f"user{account_id}")
            for account_id in range(num_accounts)
        ],
    )
    with written_frames() as written_dfs:
        matches = matching.match_unattributed_authors(
            table(spark, "commits", commits), accounts
        )
    assert collect_sorted_rows(matches, "contributor_id", "sha") == [
        (account_id, f"u{account_id}") for account_id in range(num_accounts)
    ]
    assert max(df.count() for df in written_dfs) <= 80 * num_accounts


def test_author_matching_covers_rare_aliases_and_authors_in_many_repositories(spark):
    # The author identities are synthetic.
    rng = random.Random(2)
    aliases = [
        "".join(rng.choices("abcdefghijklmnopqrstuvwxyz", k=12)) for _ in range(50)
    ]
    commits = [
        *(
            commit_with_author(f"usual{n}", 1, 1 + n % 2, "Ivo Brandt", "quux")
            for n in range(4)
        ),
        commit_with_author("rare", 1, 1, "Zoë Marsh", "blackbird"),
        commit_with_author("rare-among-many", 1, 2, "Petra Lindqvist", "kingfisher"),
        *(commit_with_author(f"k{alias}", 1, 2, alias, "quux") for alias in aliases),
        *(commit_with_author(f"u{alias}", 2, None, alias, "0") for alias in aliases),
        *(
            commit_with_author(f"k{repo_id}", repo_id, 3, "Omar Haddad", "wren")
            for repo_id in range(100, 220)
        ),
        *(
            commit_with_author(f"u{repo_id}", repo_id, None, "Omar Haddad", "0")
            for repo_id in range(219, 340)
        ),
        commit_with_author("second-signature", 2, None, "Zoë Marsh", "blackbird"),
        commit_with_author(
            "one-of-many-signatures", 2, None, "Petra Lindqvist", "kingfisher"
        ),
    ]
    accounts = table(
        spark,
        "contributors",
        [contributor(account_id, f"user{account_id}") for account_id in range(4)],
    )
    matches = matching.match_unattributed_authors(
        table(spark, "commits", commits), accounts
    )
    assert collect_sorted_rows(
        matches,
        "sha",
        "contributor_id",
        "name_similarity",
        "handle_similarity",
        "same_repository",
    ) == [
        ("one-of-many-signatures", 2, 1, 1, 0),
        ("second-signature", 1, 1, 1, 0),
        ("u219", 3, 1, 0, 1),
    ]


def test_similarity_upper_bound_is_never_below_exact_similarity(spark):
    rng = random.Random(3)
    texts = [
        (None,),
        *(("".join(rng.choices("aab éя𠀀", k=rng.randrange(12))),) for _ in range(400)),
    ]
    left_df, right_df = (
        spark.createDataFrame(texts, f"{side} string").selectExpr(
            "*", f"{bigram_bitmask(side)} AS {side}_pairs"
        )
        for side in ("one", "other")
    )
    upper_bound = likeness_at_most("one", "other")
    exact = likeness("one", "other")
    comparison_df = left_df.crossJoin(right_df).selectExpr(
        f"count_if({upper_bound} >= {exact}) AS held", f"min({upper_bound}) AS lowest"
    )
    assert rows(comparison_df) == [(len(texts) ** 2, 0)]


@pytest.mark.parametrize(
    "query",
    [
        queries.predict_contributor_churn,
        queries.forecast_repo_commits,
        queries.classify_bot_accounts,
        queries.cluster_repos_by_language,
        queries.approx_similar_repositories,
    ],
)
def test_models_return_no_rows_for_empty_warehouse(spark, empty_folder, query):
    assert rows(query(spark, empty_folder)) == []
