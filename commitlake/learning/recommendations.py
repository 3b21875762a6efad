"""Repository recommendations from a random walk with a popularity prior.

The walk takes three hops: contributor -> repository -> co-contributor -> repository
(Eksombatchai et al., "Pixie", 2018). Its probabilities are summed over all edges.
The last two hops do not depend on the starting contributor, so they are aggregated once per repository.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import count, expr

from commitlake.analytics.people import exclude_bots
from commitlake.functions.dates import TimestampLike, timestamp_literal
from commitlake.operators.joins import salted_join, join_aggregate, union_all
from commitlake.operators.ordered import with_global_row_number, top_per_group
from commitlake.session import run_concurrently
from commitlake.sources.scratch import materialize, materialize_with_metric

# Total weight of the popularity prior across all repositories. The random walk has a total weight of 1.
PRIOR_WEIGHT = 0.5
# A contributor's interest in a repository decays by a factor of e over this many days without a commit.
DECAY_DAYS = 365

_EDGE_KEY = ["contributor_id", "repo_id"]
_RANKS_PER_ROW = 10_000
_REPOSITORIES_PER_PART = 200
# Scores are summed as decimals, so summation order cannot affect the ranking.
_SCORE_TYPE = "decimal(24,15)"


def recommend_repositories(
    commits: DataFrame, contributors: DataFrame, cutoff: TimestampLike, n: int = 5
) -> DataFrame:
    """For each contributor with a commit before the cutoff, return the top `n` repositories they had not joined.

    The score is the exact probability that the contributor's walk ends at the repository, plus a
    recent-popularity prior. Repositories the walk cannot reach are ranked by the prior alone.
    """
    interest = f"exp(date_diff(date(max(committed_at)), date({timestamp_literal(cutoff)})) / {DECAY_DAYS})"
    history = commits.filter(f"committed_at < {timestamp_literal(cutoff)}").groupBy(
        _EDGE_KEY
    )
    history = history.agg(expr(f"cast({interest} AS {_SCORE_TYPE}) AS interest"))
    edges, total_interest = materialize_with_metric(
        exclude_bots(history, contributors), "double(sum(interest))"
    )

    prior = f"cast(double(sum(interest)) * {PRIOR_WEIGHT / (total_interest or 1)}D AS {_SCORE_TYPE}) AS prior"
    popularity, edges_with_degree = run_concurrently(
        commits.sparkSession,
        lambda: materialize(
            with_global_row_number(
                edges.groupBy("repo_id").agg(expr(prior)),
                ["-prior", "repo_id"],
                "place",
            )
        ),
        lambda: materialize(
            join_aggregate(
                edges.select(_EDGE_KEY),
                _degrees(edges, "contributor_id"),
                "contributor_id",
            )
        ),
    )
    popular_candidates = (
        _required_popularity_ranks(edges, n).join(popularity, "place").select(_EDGE_KEY)
    )
    affinity_terms = _compute_affinity_terms(
        edges_with_degree,
        materialize(_transition_probabilities(edges_with_degree)),
        popularity,
        n,
    )

    scored = (
        union_all(
            [
                affinity_terms,
                popular_candidates,
                edges.selectExpr(*_EDGE_KEY, "true AS is_own"),
            ]
        )
        .groupBy(_EDGE_KEY)
        .agg(
            expr("nvl(sum(affinity), 0) AS affinity"),
            expr("count(is_own) = 0 AS is_new"),
        )
        .filter("is_new")
        .join(popularity, "repo_id")
        .selectExpr(*_EDGE_KEY, "double(affinity + prior) AS score")
    )
    top_n = top_per_group(scored, ["contributor_id"], "score DESC, repo_id", n)
    return top_n.select("contributor_id", "rank", "repo_id", "score")


def _degrees(edges: DataFrame, vertex_column: str) -> DataFrame:
    return edges.groupBy(vertex_column).agg(count("*").alias("degree"))


def _transition_probabilities(edges: DataFrame) -> DataFrame:
    """Compute the two-hop transition probability (`chance`) from each `origin` repository to other repositories."""
    origin_edges = edges.selectExpr("contributor_id", "repo_id AS origin")
    pair_weights = (
        salted_join(origin_edges, edges, ["contributor_id"], _REPOSITORIES_PER_PART)
        .filter("origin != repo_id")
        .groupBy("origin", "repo_id")
        .agg(expr(f"sum(cast(1D / degree AS {_SCORE_TYPE})) AS shares"))
    )
    with_origin_degree = join_aggregate(
        pair_weights, _degrees(origin_edges, "origin"), "origin"
    )
    return with_origin_degree.selectExpr(
        "origin", "repo_id", "double(shares) / degree AS chance"
    )


def _compute_affinity_terms(
    edges: DataFrame, transitions: DataFrame, popularity: DataFrame, n: int
) -> DataFrame:
    """Return all `affinity` terms for the repositories that can rank in each contributor's top `n`.

    A contributor's highest-fan-out origin (their hub) is not expanded per contributor. A destination reachable
    only from the hub scores the same for all its contributors of degree h, so it cannot reach the top n unless it
    is in the hub's top h + n. Only those destinations and the destinations of the other origins are looked up.
    """
    affinity = f"cast(chance / degree AS {_SCORE_TYPE}) AS affinity"
    origins = edges.withColumnRenamed("repo_id", "origin")
    with_fanout = join_aggregate(
        origins, transitions.groupBy("origin").agg(count("*").alias("reach")), "origin"
    )
    hubs = materialize(
        top_per_group(with_fanout, ["contributor_id"], "reach DESC, origin", 1).select(
            origins.columns
        )
    )
    non_hubs = origins.join(hubs, ["contributor_id", "origin"], "left_anti")
    non_hub_terms = salted_join(
        non_hubs, transitions, ["origin"], _REPOSITORIES_PER_PART
    ).selectExpr(*_EDGE_KEY, affinity)
    non_hub_terms = materialize(
        non_hub_terms.groupBy(_EDGE_KEY).agg(
            expr(f"cast(sum(affinity) AS {_SCORE_TYPE}) AS affinity")
        )
    )

    group_key = ["origin", "degree"]
    hub_destinations = salted_join(
        hubs.select(group_key).distinct(),
        transitions,
        ["origin"],
        _REPOSITORIES_PER_PART,
    )
    rank = "row_number() OVER (PARTITION BY origin, degree ORDER BY affinity + prior DESC, repo_id) AS rank"
    ranked = (
        hub_destinations.join(popularity, "repo_id")
        .selectExpr("*", affinity)
        .selectExpr(*group_key, "repo_id", rank)
    )
    top_destinations = hubs.join(ranked.filter(f"rank <= degree + {n:d}"), group_key)
    candidates = (
        top_destinations.select(_EDGE_KEY)
        .union(non_hub_terms.select(_EDGE_KEY))
        .distinct()
        .join(hubs, "contributor_id")
    )
    return non_hub_terms.union(
        candidates.join(transitions, ["origin", "repo_id"]).selectExpr(
            *_EDGE_KEY, affinity
        )
    )


def _required_popularity_ranks(edges: DataFrame, n: int) -> DataFrame:
    """Generate the popularity ranks (`place`) to look up for each contributor.

    For a contributor in h repositories, the top h + n contain at least n new ones. Ranks are generated
    in chunks and repartitioned, so that high-degree contributors are spread across tasks.
    """
    return (
        edges.groupBy("contributor_id")
        .agg(expr(f"count(*) + {n:d} AS needed"))
        .selectExpr("*", f"explode(sequence(1, needed, {_RANKS_PER_ROW})) AS start")
        .repartition("contributor_id", "start")
        .selectExpr(
            "*",
            f"explode(sequence(start, least(start + {_RANKS_PER_ROW - 1}, needed))) AS place",
        )
    )
