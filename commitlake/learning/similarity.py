"""Approximate nearest neighbours by cosine similarity of language vectors, linear in the number of repositories.

This is a sorted-neighbourhood search. Each repository gets one sort key per main language: that
language followed by the others with their quantised weights, so that similar vectors sort together.
The sorted rows are split into fixed-size blocks, regardless of how many repositories share a vector,
and each repository's neighbours are selected within its blocks by exact cosine similarity of the full vectors.
"""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from commitlake.operators.ordered import with_global_row_number, top_per_group

MAIN_LANGUAGES = 3
# Weights in the sort key are quantised in steps of 1 / WEIGHT_STEPS.
WEIGHT_STEPS = 4
BLOCK_SIZE = 1024


def similar_repositories(
    languages: DataFrame, n: int = 5, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return `n` approximate nearest neighbours by language mix for each repository with code."""
    # This minimum size guarantees that a full block has more than n distinct repositories.
    block_size = max(block_size, MAIN_LANGUAGES * (n + 1))
    numbered = with_global_row_number(
        _explode_blocking_keys(_normalize_language_vectors(languages)),
        ["heading", "repo_id"],
        "place",
    )
    last_block = max(numbered.count() // block_size - 1, 0)
    neighbours = (
        numbered.selectExpr(
            "repo_id",
            "mix",
            f"least((place - 1) div {block_size}, {last_block}) AS block",
        )
        .groupBy("block")
        .applyInArrow(
            _make_neighbour_finder(n),
            "repo_id bigint, similar_repo_id bigint, similarity double",
        )
        .repartition("repo_id")
        .groupBy("repo_id", "similar_repo_id")
        .agg(expr("least(max(similarity), 1D) AS similarity"))
    )
    top_n = top_per_group(
        neighbours, ["repo_id"], "similarity DESC, similar_repo_id", n
    )
    return top_n.select("repo_id", "rank", "similar_repo_id", "similarity")


def _normalize_language_vectors(languages: DataFrame) -> DataFrame:
    """Build each repository's L2-normalised language vector (`mix`), sorted by descending weight."""
    return (
        languages.filter("bytes > 0")
        .groupBy("repo_id")
        .agg(
            expr(
                "sort_array(collect_list(struct(double(bytes) AS size, language)), false) AS sizes"
            )
        )
        .selectExpr(
            "*",
            "sqrt(aggregate(sizes, 0D, (total, one) -> total + one.size * one.size)) AS norm",
        )
        .selectExpr(
            "repo_id",
            "transform(sizes, one -> struct(one.language, one.size / norm AS weight)) AS mix",
        )
    )


def _explode_blocking_keys(vectors: DataFrame) -> DataFrame:
    """Explode to one row per repository and main language, with its sort key (`heading`)."""
    other_languages = (
        f"slice(filter(mix, one -> one.language != main.language), 1, {MAIN_LANGUAGES})"
    )
    key_parts = f"transform({other_languages}, one -> concat(one.language, '/', int(one.weight * {WEIGHT_STEPS})))"
    return vectors.selectExpr(
        "*", f"explode_outer(slice(mix, 1, {MAIN_LANGUAGES})) AS main"
    ).selectExpr(
        "repo_id", "mix", f"concat_ws('/', main.language, {key_parts}) AS heading"
    )


def _make_neighbour_finder(n: int) -> Callable[[pa.Table], pa.Table]:
    """Build a UDF that finds each repository's top `n` neighbours in a block. It is nested so that it is pickled by value."""

    def find_neighbours(block: pa.Table) -> pa.Table:
        ids, first_rows = np.unique(block["repo_id"].to_numpy(), return_index=True)
        sparse_vectors = block["mix"].take(first_rows).combine_chunks()
        names, weights = sparse_vectors.flatten().flatten()
        names = names.dictionary_encode()
        vectors = np.zeros((len(ids), len(names.dictionary)))
        vectors[
            sparse_vectors.value_parent_indices().to_numpy(), names.indices.to_numpy()
        ] = weights.to_numpy()

        cosines = vectors @ vectors.T
        np.fill_diagonal(cosines, -1)
        row_indices = np.arange(len(ids))
        num_neighbours = min(n, len(ids) - 1)
        neighbours = np.empty((num_neighbours, len(ids)), int)
        similarities = np.empty((num_neighbours, len(ids)))
        for rank in range(num_neighbours):
            neighbours[rank] = cosines.argmax(axis=1)
            similarities[rank] = cosines[row_indices, neighbours[rank]]
            cosines[row_indices, neighbours[rank]] = -1
        columns = [
            np.tile(ids, num_neighbours),
            ids[neighbours].ravel(),
            similarities.ravel(),
        ]
        return pa.table(columns, names=["repo_id", "similar_repo_id", "similarity"])

    return find_neighbours
