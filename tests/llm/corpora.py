"""Small synthetic corpora for tests."""

import random
from contextlib import nullcontext

import pyarrow as pa
import pytest

from tests.support import LARGE_TABLE_SETTINGS, settings

SYLLABLES = "ba be ko lu mi na or pe ra si tu ve zo ché ñu".split()

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "Two  Words\n",
    "no break wide　spaces \u0085 and \x1c separators  x    y",
    "İstanbul ΟΔΟΣ Straße K é ́ 😀👩‍👩‍👧 漢字かな \x00 �",
    "it's we'll I'M 'tis ''s <|endoftext|> 12345 6.7   \n\n  indented\n",
    "a" * 30_000,
    " ".join(f"w{number % 997}" for number in range(40_000)),
]

# Intermediate column names used by the operators, added to their input to test for name collisions.
CONFLICTING_COLUMNS = "row content digest salt rank score spans fingerprint key words line at copy host group label kept".split()

parametrize_join_strategies = pytest.mark.parametrize(
    "large", [False, True], ids=["broadcast", "shuffled"]
)


def use_join_strategy(spark, large):
    return settings(spark, LARGE_TABLE_SETTINGS) if large else nullcontext()


def generate_text(seed, num_words=60):
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    )


def make_documents(spark, records):
    """Build a multi-partition DataFrame with conflicting columns from (doc_id, text) or (doc_id, text, source) tuples."""
    schema = pa.schema(
        {"doc_id": pa.int64(), "text": pa.string(), "source": pa.string()}
    )
    table = pa.Table.from_pylist(
        [dict(zip(schema.names, record)) for record in records], schema
    )
    conflicting_exprs = (f"'{name}' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(table)
        .repartition(3)
        .selectExpr("*", "bigint(length(text)) AS n_chars", *conflicting_exprs)
    )


def make_edge_case_records(first_id=1000):
    """The odd texts, a repeated row, and a row without an id."""
    return [
        *enumerate(EDGE_CASE_TEXTS, first_id),
        *[(first_id - 1, generate_text(-1))] * 2,
        (None, generate_text(-2, 70)),
    ]


def sort_records(records):
    """Sort records in the same order as `collect_sorted_rows`, with nulls first."""
    return sorted(
        records, key=lambda record: [(value is not None, value) for value in record]
    )
