"""Tests for SimHash near-duplicate grouping against a brute-force pairwise comparison."""

import random
from functools import reduce

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import size
from xxhash import xxh64_intdigest

from commitlake.llm import queries, simhash
from tests.llm.corpora import (
    parametrize_join_strategies,
    make_documents,
    sort_records,
    make_edge_case_records,
    use_join_strategy,
    generate_text,
)
from tests.support import collect_sorted_rows, reference_components


def reference_fingerprint(text):
    words = (text or "").encode().lower().split()
    shingles = (
        [words[start : start + 3] for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = [xxh64_intdigest(b" ".join(shingle), 42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def reference_component_ids(doc_ids, fingerprints, max_distance=3):
    fingerprints = np.array(fingerprints, np.uint64)
    components = reference_components(
        np.argwhere(
            np.bitwise_count(fingerprints[:, None] ^ fingerprints) <= max_distance
        ).tolist()
    )
    component_ids = {
        component: min(
            (doc_ids[i] for i in component if doc_ids[i] is not None), default=None
        )
        for component in set(components.values())
    }
    return [component_ids[components[index]] for index in range(len(doc_ids))]


def signed(value):
    return value - (value >> 63 << 64)


def flip_bits(value, bits):
    return reduce(lambda acc, bit: acc ^ 1 << bit, bits, value)


def test_sample_matches_reference(spark, sample_folder, sample_records):
    doc_ids, fingerprints = zip(
        *((doc_id, reference_fingerprint(text)) for doc_id, text in sample_records)
    )
    expected = zip(
        doc_ids,
        (f"{value:016x}" for value in fingerprints),
        reference_component_ids(doc_ids, fingerprints),
    )
    assert collect_sorted_rows(queries.near_duplicates(spark, sample_folder)) == sorted(
        expected
    )


def test_edge_cases_match_reference(spark):
    records = make_edge_case_records()
    doc_ids, fingerprints = zip(
        *((doc_id, reference_fingerprint(text)) for doc_id, text in records)
    )
    expected = zip(
        doc_ids,
        map(signed, fingerprints),
        reference_component_ids(doc_ids, fingerprints),
    )
    assert collect_sorted_rows(
        simhash.find_near_duplicates(make_documents(spark, records))
    ) == sort_records(expected)


@pytest.mark.parametrize(
    ("large", "max_distance"), [(False, 3), (True, 3), (False, 1), (False, 0)]
)
def test_bucket_splitting_preserves_connectivity_of_dense_clusters_and_chains(
    spark, large, max_distance
):
    rng = random.Random(1)
    cluster_center = rng.getrandbits(64)
    variable_bits = rng.sample(range(64), 26)
    fingerprints = [
        flip_bits(cluster_center, rng.sample(variable_bits, rng.randint(2, 7)))
        for _ in range(1500)
    ]
    fingerprints += [rng.getrandbits(64) for _ in range(300)]
    for _ in range(300):
        fingerprints.append(
            flip_bits(
                fingerprints[-1], rng.sample(range(64), rng.choice([1, 3, 3, 3, 4]))
            )
        )
    fingerprints += [cluster_center] * 200
    fingerprints_df = spark.createDataFrame(
        list(enumerate(map(signed, fingerprints))), "doc_id long, fingerprint long"
    )
    with use_join_strategy(spark, large):
        actual = collect_sorted_rows(
            simhash.group_fingerprints(fingerprints_df, max_distance, cell_size=60),
            "doc_id",
            "component_id",
        )
    assert actual == list(
        enumerate(
            reference_component_ids(
                range(len(fingerprints)), fingerprints, max_distance
            )
        )
    )


def test_buckets_respect_size_limit(spark):
    buckets_df = simhash._build_buckets(
        spark.range(1 << 11).toDF("fingerprint"), 3, 100
    )
    assert buckets_df.agg(F.max(size("members"))).first()[0] <= 100


@parametrize_join_strategies
def test_drop_near_duplicates_keeps_one_document_per_group(spark, large):
    long_text = generate_text(1, 3000)
    records = [
        (7, long_text),
        (3, long_text + " more"),
        (9, "Ba " + long_text),
        (None, long_text),
    ]
    records += [
        (4, generate_text(2)),
        (4, generate_text(2)),
        (5, generate_text(3)),
        (6, None),
        (8, " "),
    ]
    docs_df = make_documents(spark, records)
    with use_join_strategy(spark, large):
        deduplicated_df = simhash.drop_near_duplicates(docs_df)
        assert deduplicated_df.dtypes == docs_df.dtypes
        assert collect_sorted_rows(deduplicated_df, "doc_id", "text") == [
            records[1],
            records[4],
            records[6],
            records[7],
        ]


def test_empty_input(spark):
    assert simhash.drop_near_duplicates(make_documents(spark, [])).count() == 0
