"""Tests for exact deduplication against a dict-based reference implementation."""

import re
from collections import defaultdict
from hashlib import sha256

import pytest
from pyspark.sql.functions import length

from commitlake.llm import exact_dedup, queries
from commitlake.plain_sql import load_sql
from tests.llm.corpora import (
    parametrize_join_strategies,
    make_documents,
    sort_records,
    make_edge_case_records,
    use_join_strategy,
)
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    get_executed_plan,
    run_sql,
)

DUPLICATE_RECORDS = [
    (5, "a b c"),
    (3, "abc  "),
    (9, "a\tb\nc"),
    (1, "abc"),
    (None, "ab  c"),
    (2, "ABC"),
    (4, "a bc"),
]
COLUMNS = ("doc_id", "keep_id", "group_size", "kept")


def content(text):
    return re.sub(r"[ \t-\r]", "", text or "")


def group_duplicates(records):
    """Group records by normalized text, with the record to keep first in each group."""
    groups = defaultdict(list)
    for record in sorted(
        records,
        key=lambda record: (-len(record[1] or ""), record[0] is None, record[0] or 0),
    ):
        groups[content(record[1])].append(record)
    return groups.values()


def compute_expected_rows(records):
    return sort_records(
        (doc_id, group[0][0], len(group), doc_id == group[0][0])
        for group in group_duplicates(records)
        for doc_id, _ in group
    )


def test_sample_matches_reference_without_python_udfs(
    spark, sample_folder, sample_records
):
    result_df = queries.exact_duplicates(spark, sample_folder)
    digests = {
        doc_id: sha256(content(text).encode()).hexdigest()
        for doc_id, text in sample_records
    }
    assert collect_sorted_rows(result_df) == [
        (*row, digests[row[0]]) for row in compute_expected_rows(sample_records)
    ]
    assert_same_rows(
        result_df.toArrow(), run_sql(sample_folder, load_sql("exact_duplicates"))
    )
    assert not re.search("Python|Arrow|Pandas", get_executed_plan(result_df))


@parametrize_join_strategies
def test_handles_edge_cases_ties_and_skewed_group(spark, large):
    records = (
        DUPLICATE_RECORDS
        + make_edge_case_records()
        + [(doc_id, "the  same" + " " * (doc_id % 3)) for doc_id in range(2000, 5000)]
    )
    with use_join_strategy(spark, large):
        assert collect_sorted_rows(
            exact_dedup.exact_duplicates(make_documents(spark, records), salts=2),
            *COLUMNS
        ) == compute_expected_rows(records)


def test_hash_collisions_do_not_merge_different_texts(spark):
    records = DUPLICATE_RECORDS + [(20, "xyz"), (21, "x y z")]
    assert collect_sorted_rows(
        exact_dedup.exact_duplicates(make_documents(spark, records), digest=length),
        *COLUMNS
    ) == compute_expected_rows(records)


@parametrize_join_strategies
def test_drop_exact_duplicates_keeps_one_full_row_per_group(spark, large):
    records = (
        DUPLICATE_RECORDS
        + make_edge_case_records()
        + [(1, "another text under a repeated id")]
    )
    docs_df = make_documents(spark, records)
    with use_join_strategy(spark, large):
        deduplicated_df = exact_dedup.drop_exact_duplicates(docs_df)
        assert deduplicated_df.dtypes == docs_df.dtypes
        assert collect_sorted_rows(
            deduplicated_df, "doc_id", "text", "rank"
        ) == sort_records((*group[0], "rank") for group in group_duplicates(records))


@pytest.mark.parametrize(
    "operator", [exact_dedup.exact_duplicates, exact_dedup.drop_exact_duplicates]
)
def test_empty_input(spark, operator):
    assert operator(make_documents(spark, [])).count() == 0
