"""Record linkage for commits that cannot be attributed to an account by login or email.

An *author* is a distinct (repository, email, name) among these commits. Authors and accounts each have
name *variants* (the `spelling` column): their names, their handles, and likely handles derived from the names.
Each variant and its single-character deletions are used as *blocking keys*, so two variants that differ
by a typo share a block. All accounts in an author's blocks are scored on names, handles,
repositories and working hours.

Names and handles are compared once per *signature*, a (name, handle) pair, regardless of how many repositories
it occurs in. Skewed blocks, such as "root", are salted across tasks, which does not affect the result.
Pairs that cannot reach the minimum score are pruned inside the join task, so pairs that
share only a first name or a handle are never shuffled or materialized.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from commitlake.functions.names import (
    extract_handle,
    bigram_bitmask,
    likeness,
    likeness_at_most,
    name_variants,
    normalize_name,
    deletion_variants,
)
from commitlake.functions.text import normalize_email
from commitlake.operators.joins import (
    broadcast_if_small,
    salted_join,
    join_aggregate,
    semi_join_batch,
    union_all,
)
from commitlake.operators.ordered import top_per_group
from commitlake.sources.scratch import materialize

WEIGHTS = {
    "name_similarity": 0.35,
    "handle_similarity": 0.35,
    "same_repository": 0.2,
    "hours_similarity": 0.1,
}
# A name or handle match alone stays below this threshold, even with matching working hours.
MIN_SCORE = 0.55
# Blocks with more accounts than this are split by salting.
MAX_ACCOUNTS_PER_BLOCK = 50
# Number of time-of-day buckets in the commit histogram used to compare working hours.
DAY_PARTS = 8

_AUTHOR_KEY = ["repo_id", "address", "signed_as"]
_SIGNATURE_KEY = ["signed_as", "handle"]
_SIMILARITY_COLUMNS = ["name_similarity", "handle_similarity"]
# Above this many repositories, the list is omitted and pruning assumes a shared repository with everyone.
_MAX_LISTED_REPOSITORIES = 100
# Accounts with more block entries than this are not replicated per alias, and their pairs are never pruned.
_MAX_ALIAS_BLOCKS = 500


def match_unattributed_authors(
    commits: DataFrame,
    contributors: DataFrame,
    min_score: float = MIN_SCORE,
    max_block_size: int = MAX_ACCOUNTS_PER_BLOCK,
) -> DataFrame:
    """Find the most likely contributor for each unattributed commit whose email is on no attributed commit.

    Returns the commit, the account, a `score` from 0 to 1 and its four components. A commit is omitted if its
    best candidate scores below `min_score`, or differs from two or more other candidates only in working hours.
    """
    keyed_commits = commits.selectExpr(
        "*",
        f"nvl({normalize_email('author_email')}, '') AS address",
        "nvl(author_name, '') AS signed_as",
    )
    activity = materialize(_aggregate_activity(keyed_commits))
    attributed_emails = (
        activity.filter("contributor_id IS NOT NULL AND address != ''")
        .select("address")
        .distinct()
    )
    unattributed = activity.filter("contributor_id IS NULL").drop("contributor_id")
    authors = materialize(
        join_aggregate(unattributed, attributed_emails, "address", "left_anti")
    )
    logins = contributors.selectExpr(
        "id AS contributor_id", "login", f"{extract_handle('login')} AS login_handle"
    )
    account_activity = activity.join(logins, "contributor_id")

    candidates = materialize(
        _generate_candidates(authors, account_activity, min_score, max_block_size)
    )
    tie_key = [*_SIGNATURE_KEY, *_SIMILARITY_COLUMNS]
    with_tie_counts = join_aggregate(
        candidates, candidates.groupBy(tie_key).agg(count("*").alias("equals")), tie_key
    )
    # Any account can be scored as a cross-repository candidate. If it shares the repository, its same-repository score is higher.
    cross_repo_candidates = materialize(
        with_tie_counts.filter(
            F.expr(_score_expr(same_repository="0D", hours_similarity="1D"))
            >= min_score
        )
    )
    cross_repo_scores = _score_pairs(
        authors.join(cross_repo_candidates.filter("equals <= 2"), _SIGNATURE_KEY),
        same_repository=False,
    )
    scored = union_all(
        [
            _score_same_repo_candidates(authors, candidates, account_activity),
            cross_repo_scores,
        ]
    ).filter(col("score") >= min_score)
    top_matches = materialize(
        top_per_group(scored, _AUTHOR_KEY, "score DESC, contributor_id", 1).filter(
            "equals <= 2"
        )
    )
    matches = _filter_unambiguous_matches(
        top_matches, cross_repo_candidates.filter("equals > 2"), max_block_size
    )
    return join_aggregate(
        keyed_commits.filter("contributor_id IS NULL").drop("contributor_id"),
        matches,
        _AUTHOR_KEY,
    ).select(
        "sha",
        "repo_id",
        "author_name",
        "author_email",
        "contributor_id",
        "login",
        "score",
        *WEIGHTS,
    )


def _aggregate_activity(commits: DataFrame) -> DataFrame:
    """Compute the `commits` count and `hours` histogram per account, repository, email and name."""
    bucket_counts = ", ".join(
        f"count_if(day_part = {bucket})" for bucket in range(DAY_PARTS)
    )
    return (
        commits.selectExpr("*", f"hour(committed_at) * {DAY_PARTS} div 24 AS day_part")
        .groupBy("contributor_id", *_AUTHOR_KEY)
        .agg(F.expr("count(*) AS commits"), F.expr(f"array({bucket_counts}) AS hours"))
        .selectExpr(
            "*",
            f"{normalize_name('signed_as')} AS name",
            f"{name_variants('signed_as')} AS name_spellings",
            f"{extract_handle('address')} AS handle",
        )
    )


def _generate_candidates(
    authors: DataFrame,
    account_activity: DataFrame,
    min_score: float,
    max_block_size: int,
) -> DataFrame:
    """Return the accounts in each signature's blocks that may reach `min_score`, with similarities and working hours."""
    signatures = authors.select(*_SIGNATURE_KEY, "name", "name_spellings").distinct()
    author_blocks = materialize(
        _explode_blocking_keys(
            _explode_name_variants(
                _with_pruning_features(
                    signatures, authors, _SIGNATURE_KEY, ["name", "handle"]
                ),
                "handle",
            )
        )
    )
    account_variants = (
        _explode_name_variants(account_activity, "handle, login_handle")
        .select("contributor_id", "spelling")
        .distinct()
    )
    shared_blocks = _explode_blocking_keys(account_variants).join(
        broadcast_if_small(author_blocks.select("block").distinct()),
        "block",
        "left_semi",
    )
    account_blocks = materialize(
        shared_blocks.withColumnRenamed("spelling", "known_spelling")
    )
    skip_pruning_flags = account_blocks.groupBy("contributor_id").agg(
        F.expr(f"count(*) > {_MAX_ALIAS_BLOCKS} AS keeps_all")
    )
    profiles = _build_account_profiles(account_activity).join(
        skip_pruning_flags, "contributor_id"
    )
    profiles = materialize(
        _with_pruning_features(
            profiles,
            account_activity,
            ["contributor_id"],
            ["usual_name", "usual_handle", "login_handle"],
        )
    )

    author_blocks, account_blocks = _with_aliases(
        author_blocks, account_blocks, profiles
    )
    accounts = profiles.withColumnsRenamed(
        {"places": "known_places", "place_bits": "known_place_bits"}
    )
    account_blocks = account_blocks.join(
        accounts.drop("login", "usual_hours"), "contributor_id"
    )
    variant_similarity = f"{likeness('spelling', 'known_spelling')} * worth"
    # Check the cheap upper bound first to skip the edit distance computation for nearly all pairs.
    is_viable = _can_reach_min_score(
        min_score, "worth", likeness_at_most
    ) & _can_reach_min_score(min_score, variant_similarity, likeness)
    by_name, by_handle = _block_similarities(variant_similarity)
    pairs = (
        salted_join(author_blocks, account_blocks, ["block", "alias"], max_block_size)
        .filter(col("keeps_all") | is_viable)
        .groupBy(*_SIGNATURE_KEY, "name", "contributor_id")
        .agg(
            F.expr(f"max({by_name}) AS by_name"),
            F.expr(f"max({by_handle}) AS by_handle"),
        )
    )
    similarities = [
        f"{expr} AS {component}"
        for component, expr in _similarities("by_name", "by_handle", likeness).items()
    ]
    return join_aggregate(pairs, profiles, "contributor_id").selectExpr(
        *_SIGNATURE_KEY, "contributor_id", "login", "usual_hours", *similarities
    )


def _explode_name_variants(activity: DataFrame, handle_columns: str) -> DataFrame:
    """Explode to one row per name or handle variant. Initial-plus-surname variants get a lower weight (`worth`)."""
    variants_expr = f"""concat(
        transform(name_spellings, (spelling, place) -> struct(spelling, true AS of_name, if(place < 2, 1D, 0.6D))),
        transform(array_distinct(array({handle_columns})), spelling -> struct(spelling, false AS of_name, 1D))
    )"""
    variants = activity.selectExpr(
        "*", f"inline({variants_expr}) AS (spelling, of_name, worth)"
    )
    return variants.filter("spelling != ''").drop("name_spellings")


def _explode_blocking_keys(variants: DataFrame) -> DataFrame:
    """Explode each variant to one row per blocking key (`block`)."""
    keys_expr = f"transform({deletion_variants('spelling')}, text -> xxhash64(text))"
    return variants.selectExpr("*", f"explode({keys_expr}) AS block")


def _with_pruning_features(
    identities: DataFrame, activity: DataFrame, key: list[str], text_columns: list[str]
) -> DataFrame:
    """Add features that bound the score: bigram bitmasks of `text_columns` and repository hashes (`places`, `place_bits`)."""
    repo_hashes = activity.selectExpr(*key, "hash(repo_id) AS place").distinct()
    capped_hashes = top_per_group(
        repo_hashes, key, "place", _MAX_LISTED_REPOSITORIES + 1
    ).groupBy(key)
    within_limit = f"count(*) <= {_MAX_LISTED_REPOSITORIES}"
    repo_features = capped_hashes.agg(
        F.expr(f"if({within_limit}, sort_array(collect_list(place)), NULL) AS places"),
        F.expr(
            f"if({within_limit}, bit_or(shiftleft(1L, place & 63)), -1L) AS place_bits"
        ),
    )
    return identities.join(repo_features, key).selectExpr(
        "*", *(f"{bigram_bitmask(column)} AS {column}_pairs" for column in text_columns)
    )


def _with_aliases(
    author_blocks: DataFrame, account_blocks: DataFrame, profiles: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Replicate both join sides per `alias`, so that at least one joined row per pair carries both similarities.

    A handle is an alias of an account if it matches another of the account's variants (`by_alias`) better than
    its primary handle or login. Joining on a name block alone would miss that similarity.
    """
    handles = author_blocks.filter("NOT of_name").select("handle", "block").distinct()
    max_similarity = F.expr(f"max({likeness('handle', 'known_spelling')}) AS by_alias")
    handle_matches = (
        join_aggregate(account_blocks, handles, "block")
        .groupBy("handle", "contributor_id")
        .agg(max_similarity)
    )
    profile_similarity = _similarities("0D", "0D", likeness)["handle_similarity"]
    alias_matches = join_aggregate(handle_matches, profiles, "contributor_id").filter(
        f"NOT keeps_all AND by_alias > {profile_similarity}"
    )
    aliases = materialize(
        alias_matches.selectExpr(
            "handle AS alias", "contributor_id", "by_alias"
        ).distinct()
    )
    aliased_name_blocks = semi_join_batch(
        author_blocks.filter("of_name").selectExpr("*", "handle AS alias"),
        aliases,
        ["alias"],
    )
    return (
        union_all([author_blocks.selectExpr("*", "'' AS alias"), aliased_name_blocks]),
        union_all(
            [
                account_blocks.selectExpr("*", "'' AS alias", "0D AS by_alias"),
                account_blocks.join(aliases, "contributor_id"),
            ]
        ),
    )


def _can_reach_min_score(
    min_score: float, variant_similarity: str, similarity_fn: Callable[[str, str], str]
) -> Column:
    """Check whether a pair with this `variant_similarity` can reach `min_score`, assuming identical working hours."""
    may_share_repo = "place_bits & known_place_bits != 0 AND nvl(arrays_overlap(places, known_places), true)"
    overrides = {
        "same_repository": f"if({may_share_repo}, 1D, 0D)",
        "hours_similarity": "1D",
    }
    return (
        F.expr(
            _score_expr(
                **_similarities(
                    *_block_similarities(variant_similarity), similarity_fn
                ),
                **overrides,
            )
        )
        >= min_score
    )


def _block_similarities(variant_similarity: str) -> tuple[str, str]:
    """Build SQL for the name and handle similarities of two variants joined on a blocking key."""
    return (
        f"if(of_name, {variant_similarity}, 0D)",
        f"if(of_name, by_alias, {variant_similarity})",
    )


def _similarities(
    by_name: str, by_handle: str, similarity_fn: Callable[[str, str], str]
) -> dict[str, str]:
    """Build SQL for name and handle similarity, each the greater of the block and account profile similarities."""
    handle_similarities = f"{similarity_fn('handle', 'usual_handle')}, {similarity_fn('handle', 'login_handle')}"
    return {
        "name_similarity": f"greatest({by_name}, {similarity_fn('name', 'usual_name')})",
        "handle_similarity": f"greatest({by_handle}, {handle_similarities})",
    }


def _score_same_repo_candidates(
    authors: DataFrame, candidates: DataFrame, account_activity: DataFrame
) -> DataFrame:
    """Score candidates active in the author's repository. `equals` counts those tied on all but working hours."""
    candidate_repos = join_aggregate(
        candidates,
        account_activity.select("contributor_id", "repo_id").distinct(),
        "contributor_id",
    )
    scored = _score_pairs(
        authors.join(candidate_repos, [*_SIGNATURE_KEY, "repo_id"]),
        same_repository=True,
    )
    return scored.selectExpr(
        "*",
        f"count(*) OVER (PARTITION BY {', '.join(_AUTHOR_KEY + _SIMILARITY_COLUMNS)}) AS equals",
    )


def _filter_unambiguous_matches(
    top_matches: DataFrame, tied_candidates: DataFrame, max_block_size: int
) -> DataFrame:
    """Keep the top matches that outrank all tied cross-repository candidates.

    Tied candidates are too ambiguous to match, so they are only scored individually when working hours decide the rank.
    """
    score_bounds = tied_candidates.groupBy(_SIGNATURE_KEY).agg(
        F.expr(
            f"max({_score_expr(same_repository='0D', hours_similarity='0D')}) AS at_least"
        ),
        F.expr(
            f"max({_score_expr(same_repository='0D', hours_similarity='1D')}) AS at_most"
        ),
    )
    viable_matches = join_aggregate(
        top_matches, score_bounds, _SIGNATURE_KEY, "left"
    ).filter("at_least IS NULL OR score >= at_least")
    borderline_matches = viable_matches.filter("score <= at_most").selectExpr(
        *_AUTHOR_KEY, "handle", "hours", "score AS to_beat", "contributor_id AS leader"
    )
    competing_scores = _score_pairs(
        salted_join(
            borderline_matches, tied_candidates, _SIGNATURE_KEY, max_block_size
        ),
        same_repository=False,
    )
    outranked = competing_scores.filter(
        "score > to_beat OR score = to_beat AND contributor_id < leader"
    )
    return viable_matches.join(
        outranked.select(_AUTHOR_KEY).distinct(), _AUTHOR_KEY, "left_anti"
    )


def _score_pairs(pairs: DataFrame, same_repository: bool) -> DataFrame:
    components = (
        f"{same_repository:d}D AS same_repository",
        f"{_cosine('hours', 'usual_hours')} AS hours_similarity",
    )
    return pairs.selectExpr("*", *components).selectExpr(
        "*", f"{_score_expr()} AS score"
    )


def _score_expr(**overrides: str) -> str:
    """Build SQL for the weighted sum of the four score components, substituting any `overrides`."""
    return " + ".join(
        f"{weight}D * {overrides.get(component, component)}"
        for component, weight in WEIGHTS.items()
    )


def _build_account_profiles(account_activity: DataFrame) -> DataFrame:
    """Return each account's primary name, primary handle and working-hours histogram."""
    primary_exprs = [
        f"max_by({column}, struct({column} != '', commits, {column})) AS usual_{column}"
        for column in ("name", "handle")
    ]
    bucket_sums = ", ".join(f"sum(hours[{bucket}])" for bucket in range(DAY_PARTS))
    accounts = account_activity.groupBy("contributor_id", "login", "login_handle")
    return accounts.agg(
        *map(F.expr, primary_exprs), F.expr(f"array({bucket_sums}) AS usual_hours")
    )


def _cosine(left: str, right: str) -> str:
    def dot(a: str, b: str) -> str:
        return " + ".join(
            f"double({a}[{bucket}]) * {b}[{bucket}]" for bucket in range(DAY_PARTS)
        )

    return f"least(nvl(try_divide({dot(left, right)}, sqrt(({dot(left, left)}) * ({dot(right, right)}))), 0D), 1D)"
