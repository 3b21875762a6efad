"""K-means over sparse vectors with any number of named dimensions.

Each vector (`mix`) is an array of (language, share) structs. Each iteration of Lloyd's algorithm is one scan,
in which tasks compute partial sums per cluster and language. The sums use fixed-point integers and the
initialisation sample is chosen by hash, so the clustering is deterministic for any table size or partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, explode, lit, xxhash64

# Centroid initialisation: the number of distinct vectors to sample, and the number of runs to pick the best from.
START_MIXES, START_ATTEMPTS = 4096, 4
# Stop iterating once at most this fraction of rows would be reassigned to another cluster.
TOLERANCE = 0.005
_FIXED_POINT_SCALE = 1 << 24


@dataclass(frozen=True)
class Centroids:
    """Cluster centroids. `shares` has one row per cluster and one column per entry in `languages`."""

    languages: pa.Array
    shares: np.ndarray

    def nearest(self, vectors: pa.Array) -> np.ndarray:
        return _squared_distances(
            self.shares, *_to_sparse_entries(vectors, self.languages)
        ).argmin(axis=0)


def with_clusters(df: DataFrame, k: int) -> DataFrame:
    """Cluster rows by their `mix` column and add a `cluster` ID in the range [0, k)."""
    vector_counts = df.groupBy("mix").count()
    sample = (
        vector_counts.orderBy(F.abs(xxhash64("mix") / col("count")), "mix")
        .limit(START_MIXES)
        .toArrow()
    )
    if not len(sample):
        return df.withColumn("cluster", lit(0))
    languages = (
        df.select(explode("mix.language"))
        .distinct()
        .toArrow()[0]
        .combine_chunks()
        .sort()
    )
    centres = Centroids(
        languages,
        _init_centroids(
            sample["mix"].combine_chunks(), sample["count"].to_numpy(), languages, k
        ),
    )
    means, _ = _update_centroids(df, centres, centres)
    while True:
        next_means, reassigned_fraction = _update_centroids(df, centres, means)
        if reassigned_fraction <= TOLERANCE:
            break
        centres, means = means, next_means

    def assign_clusters(vectors: pa.Array) -> pa.Array:
        return pa.array(centres.nearest(vectors), pa.int32())

    return df.withColumn("cluster", arrow_udf(assign_clusters, "int")("mix"))


def _update_centroids(
    df: DataFrame, earlier: Centroids, centres: Centroids
) -> tuple[Centroids, float]:
    """Return the updated centroids and the fraction of rows reassigned between `earlier` and `centres`."""
    partial_sums = df.select("mix").mapInArrow(
        partial(_partial_sums, earlier, centres), "cell long, total long"
    )
    flat_indices, totals = partial_sums.groupBy("cell").sum("total").toArrow().columns
    stats = np.zeros((len(centres.shares), len(centres.languages) + 2))
    stats.flat[flat_indices.to_numpy()] = totals.to_numpy()
    sums, sizes, reassigned = np.split(stats, [-2, -1], axis=1)
    means = np.where(
        sizes > 0, sums / _FIXED_POINT_SCALE / sizes.clip(1), centres.shares
    )
    return Centroids(centres.languages, means), reassigned.sum() / sizes.sum()


def _partial_sums(
    earlier: Centroids, centres: Centroids, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the non-zero entries of a matrix of per-cluster language sums, row counts and reassignment counts."""
    stats = np.zeros((len(centres.shares), len(centres.languages) + 2), np.int64)
    for batch in batches:
        row, column, share = _to_sparse_entries(batch["mix"], centres.languages)
        clusters = centres.nearest(batch["mix"])
        np.add.at(
            stats,
            (clusters[row], column),
            np.rint(share * _FIXED_POINT_SCALE).astype(np.int64),
        )
        np.add.at(stats, (clusters, -2), 1)
        np.add.at(stats, (clusters, -1), clusters != earlier.nearest(batch["mix"]))
    yield pa.record_batch({"cell": np.flatnonzero(stats), "total": stats[stats != 0]})


def _init_centroids(
    vectors: pa.Array, weights: np.ndarray, languages: pa.Array, k: int
) -> np.ndarray:
    """Fit initial centroids on a bounded, weighted sample using k-means++ (Arthur and Vassilvitskii, 2007)."""
    rng, (row, column, share) = np.random.default_rng(1), _to_sparse_entries(
        vectors, languages
    )

    def fit_once() -> tuple[float, np.ndarray]:
        centres = np.zeros((0, len(languages)))
        sampling_weights = weights.astype(float)
        while len(centres) < k and sampling_weights.sum() > 0:
            seed_mask = row == rng.choice(
                len(sampling_weights), p=sampling_weights / sampling_weights.sum()
            )
            centres = np.vstack(
                [
                    centres,
                    np.bincount(column[seed_mask], share[seed_mask], len(languages)),
                ]
            )
            sampling_weights = weights * _squared_distances(
                centres, row, column, share
            ).min(axis=0).clip(0)
        for _ in range(30):
            clusters = _squared_distances(centres, row, column, share).argmin(axis=0)
            sums = np.zeros_like(centres)
            sizes = np.bincount(clusters, weights, len(centres))[:, None]
            np.add.at(sums, (clusters[row], column), share * weights[row])
            centres = np.where(sizes > 0, sums / sizes.clip(1), centres)
        return (
            weights @ _squared_distances(centres, row, column, share).min(axis=0),
            centres,
        )

    return min(
        (fit_once() for _ in range(START_ATTEMPTS)), key=lambda result: result[0]
    )[1]


def _to_sparse_entries(
    vectors: pa.Array, languages: pa.Array
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    names, shares = vectors.flatten().flatten()
    return (
        pc.list_parent_indices(vectors).to_numpy(),
        pc.index_in(names, languages).to_numpy(),
        shares.to_numpy(),
    )


def _squared_distances(
    centres: np.ndarray, row: np.ndarray, column: np.ndarray, share: np.ndarray
) -> np.ndarray:
    """Return the squared Euclidean distance from each centroid to each sparse vector."""
    return np.array(
        [
            np.bincount(row, share * (share - 2 * centre[column])) + centre @ centre
            for centre in centres
        ]
    )
