"""Helpers for building small test tables and comparing results."""

import json
import os
import re
from collections import Counter
from contextlib import contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrameWriter

from commitlake.schema import TABLES

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "timestamp": pa.timestamp("us", "UTC"),
}

# Disable auto-broadcast and partition coalescing so small tables are shuffled across tasks like large ones.
LARGE_TABLE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def get_data_folder(scale_factor):
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / f"sf{scale_factor}")


def at(iso_string):
    return datetime.fromisoformat(iso_string).replace(tzinfo=UTC)


def _arrow_table(name, records):
    schema = pa.schema(
        [(field.name, _ARROW_TYPES[field.type]) for field in TABLES[name].fields]
    )
    return pa.Table.from_pylist(list(records), schema)


def table(spark, name, records):
    """Create a DataFrame from dicts using the named table's schema. Missing columns are null."""
    return spark.createDataFrame(_arrow_table(name, records))


def write_table(path, name, records):
    pq.write_table(_arrow_table(name, records), path)


def write_folder(folder, tables):
    """Write every input table to a data folder. Tables that are not provided are written empty."""
    folder.mkdir(exist_ok=True)
    for name in TABLES.keys() - {"contributor_summary"}:
        write_table(folder / f"{name}.parquet", name, tables.get(name, []))
    return str(folder)


def read_table(folder, name):
    return pq.read_table(f"{folder}/{name}.parquet").to_pylist()


def collect_dicts(df):
    return df.toArrow().to_pylist()


def rows(df, *columns):
    """Collect rows as tuples, in the order Spark returns them."""
    return [
        tuple(row[column] for column in columns or row) for row in collect_dicts(df)
    ]


def collect_sorted_rows(df, *columns):
    """Collect rows as tuples, sorted with nulls first."""
    return sorted(
        rows(df, *columns),
        key=lambda row: [(value is not None, value) for value in row],
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def get_final_plan(df):
    """Run the query and return its final physical plan, including subqueries but not AQE's initial plans."""
    df.collect()
    lines, skipped_depth = [], None
    # A newline inside a literal does not start a new plan node.
    for line in re.split(r"\n(?=[ :+])", get_executed_plan(df)):
        depth = len(line) - len(line.lstrip(" :+-"))
        if "== Initial Plan ==" in line and skipped_depth is None:
            skipped_depth = depth
        elif skipped_depth is None or depth < skipped_depth:
            skipped_depth = depth if "== Initial Plan ==" in line else None
            lines.append(line)
    return "\n".join(lines)


@contextmanager
def written_frames():
    """Capture every DataFrame written or materialized inside the block, since that is where jobs execute."""
    captured_dfs = []
    original_init = DataFrameWriter.__init__

    def capturing_init(writer, df):
        captured_dfs.append(df)
        original_init(writer, df)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "__init__", capturing_init)
        yield captured_dfs


@contextmanager
def settings(spark, values):
    original_values = {name: spark.conf.get(name) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            spark.conf.set(name, value)


def run_sql(folder, statement):
    """Run a DuckDB statement against the tables in a data folder and return an Arrow table."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for path in Path(folder).glob("*.parquet"):
            connection.execute(f"CREATE VIEW {path.stem} AS FROM '{path}'")
        return pa.table(connection.sql(statement))


def assert_same_rows(actual, expected):
    """Assert that two Arrow tables have the same columns, types and rows, ignoring row order."""
    assert [(field.name, field.type) for field in actual.schema] == [
        (f.name, f.type) for f in expected.schema
    ]
    actual_rows, expected_rows = (
        Counter(map(_normalize_row, result.to_pylist()))
        for result in (actual, expected)
    )
    assert (
        actual_rows == expected_rows
    ), f"unexpected: {list(actual_rows - expected_rows)[:3]}, missing: {list(expected_rows - actual_rows)[:3]}"


def _normalize_row(row):
    if "record" in row:
        row["record"] = json.dumps(json.loads(row["record"]), sort_keys=True)
    return tuple(
        round(value, 7) if isinstance(value, float) else value for value in row.values()
    )


def reference_components(edges):
    """Map each node to its connected component using breadth-first search."""
    neighbours = {}
    for src, dst in edges:
        neighbours.setdefault(src, set()).add(dst)
        neighbours.setdefault(dst, set()).add(src)
    components = {}
    for start in neighbours:
        if start not in components:
            members, frontier = {start}, {start}
            while frontier:
                frontier = (
                    set().union(*(neighbours[node] for node in frontier)) - members
                )
                members |= frontier
            components |= dict.fromkeys(members, frozenset(members))
    return components
