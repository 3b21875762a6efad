"""Compute each repository's exact nearest neighbours by Jaccard similarity of contributor sets.

A self-join on contributor would be quadratic for contributors active in many repositories. Instead, a
repository is compared only with *shortlists*: the n + 1 smallest repositories (ties broken by id) that
contain a given contributor set. If that set includes every contributor shared by A and B, and B is not
on its shortlist, then n repositories other than A are, each no larger than B and sharing at least as
many contributors with A. B is therefore not in A's top n, so pruning is lossless. Two kinds of set are used.

*Prefixes.* Each repository's contributors are sorted in one global order, by descending repository count.
A prefix is a contributor plus all preceding ones. A is compared with the shortlists of all prefixes that
end in one of its contributors. A typical contributor has few prefixes, and repositories with the same
prefix yield at most n + 1 candidates.

*Hub combinations.* Hubs (high-degree contributors) with varying co-contributors have about as many prefixes
as repositories. Each repository therefore enumerates every combination of its hubs and is compared only
with their shortlists, at a cost independent of the number of repositories. A repository with so many hubs
that pairing is cheaper falls back to prefixes for them too, and its pairs are salted across tasks.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr

from commitlake.analytics.people import contributions
from commitlake.operators.joins import join_aggregate, union_all
from commitlake.operators.ordered import with_running_columns, sum_before, top_per_group
from commitlake.sources.scratch import materialize

# A contributor in more repositories than this is a hub. Like the limits below, this affects performance, not results.
HUB_REACH = 128
MAX_COMBINED_HUBS = 20
REPOSITORIES_PER_SALT = 1024

_EDGE_KEY = ["repo_id", "contributor_id"]
_PAIR_COLUMNS = ["repo_id", "people", "related_repo_id", "related_people"]
_RELATED_ALIASES = ["repo_id AS related_repo_id", "people AS related_people"]
# Number of buckets used to parallelize sorting a repository's contributors that have equal reach.
_SALT_BUCKETS = 1024


def related_repositories(
    commits: DataFrame, contributors: DataFrame, n: int = 5
) -> DataFrame:
    """Return each repository's `n` most similar repositories by contributor overlap, excluding bots.

    Results are ranked by descending similarity, then descending shared contributor count, then ascending id.
    """
    edges = with_prefixes(
        materialize(contributions(commits, contributors).select(_EDGE_KEY))
    )
    shortlists = materialize(build_shortlists(edges, "prefix", n))
    exact_overlaps = _count_shared_contributors(
        find_candidates_by_prefix(edges, shortlists), edges, shortlists
    )
    # A hub combination can undercount a pair's overlap, but the pair also appears with its full count, so take the max.
    overlaps = (
        union_all([exact_overlaps, find_candidates_by_combination(edges, n)])
        .groupBy(_PAIR_COLUMNS)
        .agg(F.max("shared").alias("shared_contributors"))
        .selectExpr(
            "*",
            "shared_contributors / (people + related_people - shared_contributors) AS similarity",
        )
    )
    top_related = top_per_group(
        overlaps,
        ["repo_id"],
        "similarity DESC, shared_contributors DESC, related_repo_id",
        n,
    )
    return top_related.select(
        "repo_id", "rank", "related_repo_id", "shared_contributors", "similarity"
    )


def with_prefixes(edges: DataFrame) -> DataFrame:
    """Add prefixes to the edges of contributors with multiple repositories and materialize the result.

    Each edge has `reach` (the contributor's repository count), `people` (the repository's contributor
    count), its `prefix`, and `combined` (true for a hub whose combinations the repository enumerates).
    A prefix is identified by its last contributor and two sums of independent 64-bit hashes of the others.
    """
    repo_counts = edges.groupBy("contributor_id").agg(count("*").alias("reach"))
    edges_with_reach = materialize(join_aggregate(edges, repo_counts, "contributor_id"))
    is_hub = f"reach > {HUB_REACH}"
    uses_combinations = f"power(2, count_if({is_hub})) <= least(sum(if({is_hub}, reach, 0)), {2**MAX_COMBINED_HUBS})"
    repo_sizes = edges_with_reach.groupBy("repo_id").agg(
        count("*").alias("people"), expr(f"{uses_combinations} AS combines")
    )
    shared_edges = join_aggregate(
        edges_with_reach.filter("reach > 1"), repo_sizes, "repo_id"
    ).selectExpr(
        "*",
        f"combines AND {is_hub} AS combined",
        f"pmod(xxhash64(contributor_id), {_SALT_BUCKETS}) - reach * {_SALT_BUCKETS} AS slice",
    )
    hash_sums = {
        f"sum_{seed}": sum_before(
            f"cast(xxhash64({seed}, contributor_id) AS decimal(19,0))"
        )
        for seed in (1, 2)
    }
    prefix_expr = f"struct(contributor_id, {', '.join(hash_sums)}) AS prefix"
    return materialize(
        with_running_columns(shared_edges, ["repo_id"], ["contributor_id"], **hash_sums)
        .selectExpr("*", prefix_expr)
        .drop("slice", *hash_sums)
    )


def build_shortlists(rows: DataFrame, group_col: str, n: int) -> DataFrame:
    """Return the rows of the `n` + 1 smallest repositories for each contributor set in `group_col`."""
    return top_per_group(rows, [group_col], "people, repo_id", n + 1)


def find_candidates_by_prefix(edges: DataFrame, shortlists: DataFrame) -> DataFrame:
    """Return one row per candidate pair and shared contributor under whom the related repository is shortlisted.

    Hubs for which both repositories enumerate combinations are skipped.
    """
    num_salts = f"ceil(reach / {REPOSITORIES_PER_SALT})"
    hashed_salt = f"pmod(xxhash64(repo_id), {num_salts}) AS salt"
    exploded_salt = f"explode(sequence(0, {num_salts} - 1)) AS salt"

    def join_with_salt(
        left: DataFrame, left_salt: str, right: DataFrame, right_salt: str
    ) -> DataFrame:
        related = right.selectExpr("contributor_id", right_salt, *_RELATED_ALIASES)
        return (
            left.selectExpr("*", left_salt)
            .join(related, ["contributor_id", "salt"])
            .select(*_PAIR_COLUMNS, "combines")
        )

    return union_all(
        [
            join_with_salt(
                edges.filter("NOT combined"), exploded_salt, shortlists, hashed_salt
            ),
            join_with_salt(
                edges.filter("combined"),
                hashed_salt,
                shortlists.filter("NOT combined"),
                exploded_salt,
            ),
        ]
    ).filter("repo_id != related_repo_id")


def find_candidates_by_combination(edges: DataFrame, n: int) -> DataFrame:
    """Return one row per candidate pair and hub combination whose shortlist contains the related repository.

    `shared` is the size of the combination.
    """
    sorted_hubs = expr("sort_array(collect_list(contributor_id)) AS hubs")
    combinations = (
        edges.filter("combined")
        .groupBy("repo_id", "people")
        .agg(sorted_hubs)
        .selectExpr("*", "explode(sequence(1, shiftleft(1, size(hubs)) - 1)) AS choice")
        .selectExpr(
            "repo_id",
            "people",
            "filter(hubs, (hub, place) -> getbit(choice, place) = 1) AS hubs",
        )
    )
    candidates = join_aggregate(
        combinations,
        build_shortlists(combinations, "hubs", n).selectExpr("hubs", *_RELATED_ALIASES),
        "hubs",
    )
    return candidates.filter("repo_id != related_repo_id").selectExpr(
        *_PAIR_COLUMNS, "bigint(size(hubs)) AS shared"
    )


def _count_shared_contributors(
    candidates: DataFrame, edges: DataFrame, shortlists: DataFrame
) -> DataFrame:
    """Count all `shared` contributors of each prefix candidate pair, including those the prefix join did not match."""
    matched_counts = candidates.groupBy(*_PAIR_COLUMNS, "combines").agg(
        count("*").alias("shared")
    )
    pruned_edges = edges.join(shortlists, _EDGE_KEY, "left_anti").selectExpr(
        *_EDGE_KEY, "explode(array(true, false)) AS combines"
    )
    uncounted_edges = union_all(
        [pruned_edges, shortlists.filter("combined").select(*_EDGE_KEY, "combines")]
    )
    possible_matches = matched_counts.join(
        uncounted_edges.withColumnRenamed("repo_id", "related_repo_id"),
        ["related_repo_id", "combines"],
    )
    extra_matches = possible_matches.join(edges, _EDGE_KEY, "left_semi").selectExpr(
        *_PAIR_COLUMNS, "1L AS shared"
    )
    return (
        union_all([matched_counts, extra_matches])
        .groupBy(_PAIR_COLUMNS)
        .agg(F.sum("shared").alias("shared"))
    )
