"""Skew-resistant exact deduplication, using only DataFrame functions.

Two texts are duplicates if they are identical after removing ASCII whitespace. The longest original
text in each group is kept, with ties broken by the smallest id.

Duplicates are aggregated in three stages, each grouping by the full content as well as its digest:

1. each task partially aggregates the duplicates in its partition;
2. the partial results are merged by digest and *salt*, which spreads a hot key over many tasks;
3. the per-salt results, at most `SALT_BUCKETS` per group, are merged.

A text with a unique digest cannot have a duplicate, so only its id and digest are ever shuffled.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    min_by,
    regexp_replace,
    sha2,
    spark_partition_id,
    struct,
    unhex,
    when,
    xxhash64,
)

from commitlake.llm.corpus import (
    WHITE_SPACE,
    wrap_in_struct,
    ids_and_texts,
    text_or_empty,
)
from commitlake.operators.joins import broadcast_if_small, join_aggregate, union_all
from commitlake.sources.scratch import materialize

SALT_BUCKETS = 256

Digest = Callable[[Column], Column]


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


def exact_duplicates(
    docs: DataFrame, salts: int = SALT_BUCKETS, digest: Digest = sha256
) -> DataFrame:
    """Return `doc_id`, the group's `keep_id`, `group_size`, `kept` and the binary `digest` for every row.

    Null, empty and blank texts are all equal. Null ids rank last in tie-breaks. A repeated row is
    counted and reported once per occurrence, and `kept` is true if its id is the group's `keep_id`.
    Hash collisions never cause different texts to be treated as duplicates.
    """
    docs = ids_and_texts(docs)
    digests, candidate_ids = _find_duplicate_candidates(docs, digest)
    candidates = _rank_candidates(docs, candidate_ids, salts, digest)
    groups = _deduplicate_by_content(candidates, "doc_id").withColumnRenamed(
        "winner", "keep_id"
    )
    group_lookup = broadcast_if_small(groups.drop("content"))
    if group_lookup.groupBy("digest").count().filter("count > 1").isEmpty():
        # No hash collisions were found, so the digest alone is a sufficient join key.
        members = digests.join(group_lookup, "digest", "left")
    else:
        unique_docs = digests.join(
            candidate_ids, xxhash64("doc_id") == col("id_hash"), "left_anti"
        )
        members = union_all(
            [unique_docs, join_aggregate(candidates, groups, ["digest", "content"])]
        )

    keep_id = when(col("group_size").isNull(), col("doc_id")).otherwise(col("keep_id"))
    return members.select(
        "doc_id",
        keep_id.alias("keep_id"),
        coalesce("group_size", lit(1)).alias("group_size"),
        col("doc_id").eqNullSafe(keep_id).alias("kept"),
        "digest",
    )


def drop_exact_duplicates(
    docs: DataFrame, salts: int = SALT_BUCKETS, digest: Digest = sha256
) -> DataFrame:
    """Keep exactly one unchanged row per group found by `exact_duplicates`, even if rows are fully identical."""
    _, candidate_ids = _find_duplicate_candidates(docs, digest)
    deduplicated = _deduplicate_by_content(
        _rank_candidates(docs, candidate_ids, salts, digest), "row"
    ).select("winner.*")
    return (
        _with_id_hash(docs)
        .join(candidate_ids, "id_hash", "left_anti")
        .select("row.*")
        .union(deduplicated)
    )


def _remove_whitespace(text: Column) -> Column:
    return regexp_replace(text, f"[{WHITE_SPACE}]+", "")


def _with_id_hash(docs: DataFrame) -> DataFrame:
    return wrap_in_struct(
        docs, doc_id=col("doc_id"), text=text_or_empty(), id_hash=xxhash64("doc_id")
    )


def _find_duplicate_candidates(
    docs: DataFrame, digest: Digest
) -> tuple[DataFrame, DataFrame]:
    """Return each row's digest, and the `id_hash` of rows that share a digest. Hashing ids makes joins null-safe."""
    digests = materialize(
        docs.select(
            "doc_id", digest(_remove_whitespace(text_or_empty())).alias("digest")
        )
    )
    duplicate_digests = (
        digests.groupBy("digest").count().filter("count > 1").select("digest")
    )
    candidate_ids = join_aggregate(
        digests, duplicate_digests, "digest", "left_semi"
    ).select(xxhash64("doc_id").alias("id_hash"))
    return digests, broadcast_if_small(candidate_ids.distinct())


def _rank_candidates(
    docs: DataFrame, candidate_ids: DataFrame, salts: int, digest: Digest
) -> DataFrame:
    """Return the duplicate candidates with their content and a `rank` that is lowest for the row to keep.

    All rows in a partition get the same salt, so each task emits a single row per distinct content.
    """
    rank = struct(
        (-length("text")).alias("shortness"),
        col("doc_id").isNull().alias("unnamed"),
        "doc_id",
    )
    return (
        _with_id_hash(docs)
        .join(candidate_ids, "id_hash", "left_semi")
        .select(
            "row",
            "doc_id",
            rank.alias("rank"),
            _remove_whitespace(col("text")).alias("content"),
        )
        .withColumns(
            {"digest": digest(col("content")), "salt": spark_partition_id() % salts}
        )
    )


def _deduplicate_by_content(candidates: DataFrame, payload_col: str) -> DataFrame:
    """For each distinct content, return the `group_size` and, as `winner`, `payload_col` of the lowest-`rank` row.

    The first stage is the partial aggregation that Spark runs in each task before the first shuffle.
    """
    per_salt = candidates.groupBy("digest", "salt", "content").agg(
        min_by(payload_col, "rank").alias("winner"),
        F.min("rank").alias("rank"),
        count("*").alias("group_size"),
    )
    return per_salt.groupBy("digest", "content").agg(
        min_by("winner", "rank").alias("winner"),
        F.sum("group_size").alias("group_size"),
    )
