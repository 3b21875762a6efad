"""PageRank over the bipartite contributor-repository graph."""

from collections.abc import Iterator

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from commitlake.graph.network import NODE, Network, open_network
from commitlake.operators.joins import union_all
from commitlake.sources.scratch import new_folder, materialize

DAMPING = 0.85

# Teleportation term for each node. Scores are scaled to a mean of 1 until the final normalization.
_TELEPORT = f"{1 - DAMPING}D"


def influence_rank(
    commits: DataFrame, contributors: DataFrame, tolerance: float = 0.01
) -> DataFrame:
    """Compute PageRank for every contributor and repository, with edges weighted by commit count.

    Each iteration propagates contributor scores to repositories and back. Chebyshev acceleration
    scales the error by 0.31 per iteration, compared with 0.72 for plain power iteration.

    Every score converges to within `tolerance` of its exact value. To guarantee this, each iteration
    also computes each contributor's `floor`: their new score if every contributor had only the
    teleportation term. Propagated indefinitely, the floors sum to at most twice the exact scores,
    and an iteration's residuals sum to the error. It is therefore safe to stop once no score changes
    by more than half the tolerance times its floor.
    """
    output_dir = new_folder(commits.sparkSession, "influence")
    with open_network(commits, contributors) as network:
        initial_score = (
            f"{_TELEPORT} + {DAMPING}D * weight / {network.mean_weight}D AS score"
        )
        contributor_scores = network.nodes.filter("is_person").selectExpr(
            "*", initial_score, "0D AS step"
        )
        for step_size, momentum in _chebyshev_steps():
            updated_scores = materialize(_run_iteration(network, contributor_scores))
            if updated_scores.filter(
                f"abs(score - before) > {tolerance / 2}D * floor"
            ).isEmpty():
                break
            step = f"{step_size}D * (score - before) + {momentum}D * step"
            contributor_scores = updated_scores.selectExpr(
                *NODE, "weight", f"before + {step} AS score", f"{step} AS step"
            )

        scores = union_all(
            [updated_scores, _repository_scores(network, updated_scores.drop("floor"))]
        ).selectExpr(
            "if(is_person, 'contributor', 'repository') AS node_kind",
            "node_id",
            f"score / {network.node_count} AS score",
        )
        return materialize(scores, output_dir)


def _run_iteration(network: Network, contributor_scores: DataFrame) -> DataFrame:
    """Compute each contributor's new `score` and `floor`, keeping the previous score (`before`) and its `step`."""
    messages = _propagate_scores(
        network, _repository_scores(network, contributor_scores)
    )
    passthrough_aggs = [
        expr(f"max({column}) AS {column}") for column in ("weight", "before", "step")
    ]
    combined = union_all(
        [
            messages,
            contributor_scores.selectExpr(*NODE, "weight", "score AS before", "step"),
        ]
    )
    return combined.groupBy(NODE).agg(*_score_aggregates(), *passthrough_aggs)


def _repository_scores(network: Network, contributor_scores: DataFrame) -> DataFrame:
    messages = _propagate_scores(
        network, contributor_scores.selectExpr("*", f"{_TELEPORT} AS floor")
    )
    return messages.groupBy(NODE).agg(
        *_score_aggregates(), expr("sum(commit_count) AS weight")
    )


def _propagate_scores(network: Network, source_nodes: DataFrame) -> DataFrame:
    weighted_exprs = [
        f"{column} * commit_count / weight AS {column}" for column in ("score", "floor")
    ]
    return network.step(source_nodes, "commit_count", *weighted_exprs)


def _score_aggregates() -> list[Column]:
    return [
        expr(f"{_TELEPORT} + {DAMPING}D * sum({column}) AS {column}")
        for column in ("score", "floor")
    ]


def _chebyshev_steps() -> Iterator[tuple[float, float]]:
    """Yield the step size and momentum for each iteration, assuming eigenvalues between 0 and DAMPING squared."""
    radius = DAMPING**2 / 2
    centre = 1 - radius
    ratio = radius / centre
    yield 1 / centre, 0.0
    while True:
        previous_ratio = ratio
        ratio = 1 / (2 * centre / radius - ratio)
        yield 2 * ratio / radius, ratio * previous_ratio
