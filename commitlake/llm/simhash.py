"""Near-duplicate detection using SimHash (Charikar, 2002) and pivot distance tables.

The table stores each fingerprint's Hamming distance to fixed reference fingerprints, the *pivots*.
By the triangle inequality, the largest difference in pivot distances is a lower bound on the distance
between two fingerprints. Candidate pairs are pruned by that bound, and the rest are verified exactly.

A table must fit in one task, so the distinct fingerprints are first assigned to *buckets*. If the
bits that vary within a bucket are split into d + 1 *bands*, any two members within distance d match
on at least one band. An oversized bucket is therefore split into one bucket per band and value,
recursively, until none is oversized. No matching pair is missed, even in dense near-duplicate clusters.
"""

from collections.abc import Iterator
from functools import partial
from itertools import count, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_repeat,
    bit_and,
    bit_or,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    min_by,
    sequence,
    sha2,
    size,
    to_json,
    when,
    xxhash64,
)
from xxhash import xxh64_intdigest

from commitlake.llm.arrays import list_offsets, parent_indices, slice_by_size, text_udf
from commitlake.llm.corpus import wrap_in_struct
from commitlake.operators.components import connected_components, merge_roots
from commitlake.operators.joins import broadcast_if_small, join_aggregate, union_all
from commitlake.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 3
SEED = 42
NUM_PIVOTS = 24
BUCKET_SIZE = 512
# Number of shingle hashes, or approximate number of bucketed fingerprints, that a task processes at a time.
SEARCH_BLOCK_SIZE = 1 << 17


def fingerprint(text: Column, shingle_size: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of the full text as a bigint.

    A bit is set if it is set in the XXH64 of more than half the word shingles, after ASCII lowercasing.
    A text shorter than `shingle_size` words is one shingle. Null, empty or blank text has fingerprint 0.
    """

    def compute_fingerprints(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                _simhash(raw, shingle_size)
                for raw in texts.cast(pa.binary()).to_pylist()
            ],
            pa.int64(),
        )

    return text_udf(compute_fingerprints, "long")(text)


def _simhash(text: bytes, shingle_size: int) -> int:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(*(words[offset:] for offset in range(min(shingle_size, len(words))))),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), SEARCH_BLOCK_SIZE):
        bit_counts += (
            np.unpackbits(hashes[start : start + SEARCH_BLOCK_SIZE].view(np.uint8))
            .reshape(-1, 64)
            .sum(0, np.int32)
        )
    return int(np.packbits(2 * bit_counts > len(hashes)).view(np.int64)[0])


def find_near_duplicates(
    docs: DataFrame,
    shingle_size: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Return each row's `doc_id`, `fingerprint` and `component_id`, the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most `max_distance`; texts without words
    get no special handling. Duplicate rows are preserved. `component_id` is null only if every id in
    the component is null.
    """
    fingerprints = materialize(
        docs.select(
            "doc_id", fingerprint(col("text"), shingle_size).alias("fingerprint")
        )
    )
    return group_fingerprints(fingerprints, max_distance, cell_size)


def drop_near_duplicates(
    docs: DataFrame, shingle_size: int = SHINGLE_WORDS, max_distance: int = MAX_DISTANCE
) -> DataFrame:
    """Return the rows, unchanged, whose id is a `component_id` in `find_near_duplicates`.

    Rows that share such an id, including null, are deduplicated to one row per distinct text.
    """
    is_canonical = col("doc_id").eqNullSafe(col("component_id"))
    id_stats = (
        find_near_duplicates(docs, shingle_size, max_distance)
        .groupBy(col("doc_id").alias("listed_id"))
        .agg(bool_or(is_canonical).alias("stays"), F.count("*").alias("rows"))
    )
    flagged_ids = broadcast_if_small(
        id_stats.filter("NOT stays OR rows > 1").drop("rows")
    )
    rows = wrap_in_struct(docs, doc_id=col("doc_id"))
    same_id = col("doc_id").eqNullSafe(col("listed_id"))
    deduplicated = rows.join(flagged_ids, same_id, "left_anti").select("row")
    repeated_ids = flagged_ids.filter("stays")
    if not repeated_ids.isEmpty():
        by_text = rows.join(repeated_ids, same_id, "left_semi").groupBy(
            "doc_id", sha2("row.text", 256)
        )
        deduplicated = deduplicated.union(
            by_text.agg(min_by("row", sha2(to_json("row"), 256)).alias("row")).select(
                "row"
            )
        )
    return deduplicated.select("row.*")


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    cell_size: int = BUCKET_SIZE,
) -> DataFrame:
    """Add `component_id` to rows of `doc_id` and `fingerprint`. Fingerprints are deduplicated before the search."""
    distinct = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id"))
    )
    buckets = _build_buckets(distinct.select("fingerprint"), max_distance, cell_size)
    # Without materialising, each task would need a second Python worker for the components, which stays alive on its executor.
    edges = materialize(
        buckets.mapInArrow(
            partial(_search_buckets, max_distance), "source long, target long"
        )
    )
    labels = connected_components(edges).toDF("fingerprint", "label")
    with_labels = distinct.join(labels, "fingerprint")
    component_ids = join_aggregate(
        with_labels,
        with_labels.groupBy("label").agg(F.min("first_id").alias("component_id")),
        "label",
    )
    components = distinct.join(
        component_ids.select("fingerprint", "component_id"), "fingerprint", "left"
    )
    return join_aggregate(fingerprints, components, "fingerprint").select(
        "doc_id",
        "fingerprint",
        coalesce("component_id", "first_id").alias("component_id"),
    )


def _build_buckets(
    distinct_fingerprints: DataFrame, max_distance: int, cell_size: int
) -> DataFrame:
    """Build size-bounded buckets of `members`, such that any two fingerprints within `max_distance` bits share one."""
    # Buckets above this size vary in more than `max_distance` bits, so no band is empty and splitting terminates.
    max_size = max(cell_size, 2**max_distance)
    initial_masks = (
        distinct_fingerprints.sparkSession.range(1)
        .select(_build_band_masks(lit(-1).cast("long"), max_distance))
        .first()[0]
    )
    members = _split_buckets(
        distinct_fingerprints.withColumns({"cell": lit(0), "parts": lit(initial_masks)})
    )
    completed = []
    while True:
        varying_bits = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        bucket_stats = members.groupBy("cell").agg(
            F.count("*").alias("size"), varying_bits.alias("varying")
        )
        band_masks = _build_band_masks(col("varying"), max_distance).alias("parts")
        oversized = broadcast_if_small(
            bucket_stats.filter(col("size") > max_size).select("cell", band_masks)
        )
        if oversized.isEmpty():
            break
        completed.append(members.join(oversized, "cell", "left_anti"))
        members = _split_buckets(materialize(members.join(oversized, "cell")))
    buckets = (
        union_all([*completed, members])
        .groupBy("cell")
        .agg(collect_list("fingerprint").alias("members"))
    )
    return buckets.filter(size("members") > 1).select("members")


def _build_band_masks(bits: Column, max_distance: int) -> Column:
    """Distribute the set bits of `bits` round-robin across `max_distance` + 1 band masks."""

    def assign_bit(masks: Column, position: Column) -> Column:
        bit = call_function("shiftleft", lit(1).cast("long"), position)
        rotated = array_append(F.slice(masks, 2, max_distance), masks[0].bitwiseOR(bit))
        return when(bits.bitwiseAND(bit) != 0, rotated).otherwise(masks)

    return aggregate(
        sequence(lit(0), lit(63)),
        array_repeat(lit(0).cast("long"), max_distance + 1),
        assign_bit,
    )


def _split_buckets(members: DataFrame) -> DataFrame:
    """Assign each fingerprint to one sub-bucket per band mask in `parts`, keyed by its bits in that band."""
    return members.select("cell", "fingerprint", explode("parts").alias("part")).select(
        xxhash64("cell", "part", col("fingerprint").bitwiseAND(col("part"))).alias(
            "cell"
        ),
        "fingerprint",
    )


def _search_buckets(
    max_distance: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    pivots = np.random.default_rng(SEED).integers(0, 2**64, NUM_PIVOTS, np.uint64)
    for batch in batches:
        buckets = batch["members"]
        for block in slice_by_size(np.diff(list_offsets(buckets)), SEARCH_BLOCK_SIZE):
            source, target = _find_spanning_edges(buckets[block], pivots, max_distance)
            yield pa.record_batch(
                {"source": source.view(np.int64), "target": target.view(np.int64)}
            )


def _find_spanning_edges(
    buckets: pa.ListArray, pivots: np.ndarray, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the near-duplicate pairs within each bucket, with at most one edge per member.

    Members are sorted by bucket and distance to the first pivot, so each is compared only with the few
    that follow it within `max_distance`. The remaining pivots then prune nearly all of those candidates.
    """
    fingerprints = buckets.flatten().to_numpy().view(np.uint64)
    sort_key = parent_indices(list_offsets(buckets)) * (
        65 + max_distance
    ) + np.bitwise_count(fingerprints ^ pivots[0])
    order = np.argsort(sort_key)
    fingerprints, sort_key = fingerprints[order], sort_key[order]
    pivot_distances = [
        np.bitwise_count(fingerprints ^ pivot).astype(np.int8) for pivot in pivots[1:]
    ]

    roots = np.arange(len(fingerprints))
    active = np.arange(len(fingerprints))
    for lag in count(1):
        active = active[active < len(fingerprints) - lag]
        active = active[sort_key[active + lag] - sort_key[active] <= max_distance]
        if not len(active):
            break
        candidates = active[roots[active] != roots[active + lag]]
        for distances in pivot_distances:
            candidates = candidates[
                np.abs(distances[candidates] - distances[candidates + lag])
                <= max_distance
            ]
        candidates = candidates[
            np.bitwise_count(fingerprints[candidates] ^ fingerprints[candidates + lag])
            <= max_distance
        ]
        roots = merge_roots(roots, candidates, candidates + lag)
    is_non_root = roots != np.arange(len(fingerprints))
    return fingerprints[is_non_root], fingerprints[roots[is_non_root]]
