"""Tests comparing the operators with brute-force references, with hot keys split across tasks."""

import random
from itertools import groupby

import pyarrow as pa
import pytest

from commitlake.operators import ordered
from commitlake.operators.components import connected_components
from commitlake.operators.joins import salted_join, join_aggregate, filter_new_rows
from commitlake.operators.merge import MergeRule, upsert, assign_surrogate_ids
from tests.support import (
    LARGE_TABLE_SETTINGS,
    collect_sorted_rows,
    reference_components,
    get_executed_plan,
    rows,
    settings,
)


@pytest.fixture(autouse=True)
def spread_over_tasks(spark):
    with settings(spark, LARGE_TABLE_SETTINGS):
        yield


def make_bigint_df(spark, records, *column_names):
    return spark.createDataFrame(
        pa.table(
            [pa.array(column, pa.int64()) for column in zip(*records)],
            names=column_names,
        )
    )


@pytest.fixture(scope="module")
def events():
    """Return sorted (key, time, value) tuples, skewed towards one key that has a long run of null values."""
    rng = random.Random(1)
    values = [
        None if 60 < time < 180 else rng.choice([None, 1, 1, 2]) for time in range(300)
    ]
    return sorted(
        (rng.choice([0, 0, 0, 0, 1, 2]), time, value)
        for time, value in enumerate(values)
    )


@pytest.mark.parametrize("rows_per_window", [ordered.ROWS_PER_WINDOW, 10])
def test_running_values_carry_across_slices(
    spark, monkeypatch, events, rows_per_window
):
    monkeypatch.setattr(ordered, "ROWS_PER_WINDOW", rows_per_window)
    sliced_df = ordered.slice_hot_keys(
        make_bigint_df(spark, events, "key", "time", "value"), ["key"], ["time"]
    )
    if rows_per_window < len(events):
        assert sliced_df.filter("key = 0").select("slice").distinct().count() > 3
    window_funcs = (
        ordered.sum_before,
        ordered.max_so_far,
        ordered.previous,
        ordered.following,
    )
    result_df = ordered.with_running_columns(
        sliced_df,
        ["key"],
        ["time"],
        **{func.__name__: func("value") for func in window_funcs},
    )

    expected = []
    for key, time, value in events:
        non_null_events = [
            (ts, val)
            for event_key, ts, val in events
            if event_key == key and val is not None
        ]
        preceding = [val for ts, val in non_null_events if ts < time]
        running_max = max(
            (val for ts, val in non_null_events if ts <= time), default=None
        )
        following = next((val for ts, val in non_null_events if ts > time), None)
        expected.append(
            (
                key,
                time,
                value,
                sum(preceding),
                running_max,
                preceding[-1] if preceding else None,
                following,
            )
        )
    assert collect_sorted_rows(result_df.drop("slice")) == expected


@pytest.mark.parametrize("rows_per_window", [ordered.ROWS_PER_WINDOW, 10])
def test_numbers_consecutive_runs_of_equal_values(
    spark, monkeypatch, events, rows_per_window
):
    monkeypatch.setattr(ordered, "ROWS_PER_WINDOW", rows_per_window)
    expected = [
        (key, time, run_number)
        for key, key_events in groupby(events, lambda event: event[0])
        for run_number, (_, run_events) in enumerate(
            groupby(key_events, lambda event: event[2]), 1
        )
        for _, time, _ in run_events
    ]
    runs_df = ordered.number_consecutive_runs(
        make_bigint_df(spark, events, "key", "time", "value"),
        ["key"],
        ["time"],
        ["value"],
    )
    assert collect_sorted_rows(runs_df, "key", "time", "spell") == expected


@pytest.mark.parametrize("count", [0, 3, 500])
def test_rows_are_numbered_without_gaps(spark, count):
    numbered_df = ordered.with_global_row_number(spark.range(count), ["-id"], "place")
    assert collect_sorted_rows(numbered_df) == [
        (row_id, count - row_id) for row_id in range(count)
    ]


def test_upsert_matches_row_by_row_reference(spark, events):
    expected = {1: (1, None, 7), 9: (9, 7, 7)}
    target_df = make_bigint_df(spark, expected.values(), "key", "frozen", "updated")
    source_df = make_bigint_df(spark, events, "key", "time", "updated").selectExpr(
        "*", "updated AS frozen"
    )
    for key, _, value in events:
        expected[key] = (key, expected[key][1] if key in expected else value, value)
    assert collect_sorted_rows(
        upsert(target_df, source_df, MergeRule(["key"], ["time"], ["frozen"]))
    ) == sorted(expected.values())


def test_surrogate_ids_are_unique_and_independent_of_partitioning(spark):
    keys_df = spark.range(20_000).toDF("key")
    existing_df = spark.range(-5, 100)
    assigned = collect_sorted_rows(assign_surrogate_ids(keys_df, existing_df, ["key"]))
    assert len({new_id for _, new_id in assigned if new_id >= 100}) == 20_000
    assert (
        collect_sorted_rows(
            assign_surrogate_ids(keys_df.repartition(3), existing_df, ["key"])
        )
        == assigned
    )


def test_join_aggregate_triggers_aqe_skew_join_unlike_plain_join(spark):
    facts = spark.range(60_000, numPartitions=8).selectExpr(
        "if(id % 2 = 0, 0, id) AS key", "xxhash64(id) AS payload"
    )
    counts = facts.groupBy("key").count()
    skew_join_settings = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_settings):
        skew_join_df = join_aggregate(facts, counts, "key")
        plain_join_df = facts.join(counts, "key")
        assert collect_sorted_rows(skew_join_df) == collect_sorted_rows(plain_join_df)
    assert "skew=true" in get_executed_plan(skew_join_df)
    assert "skew=true" not in get_executed_plan(plain_join_df)


@pytest.mark.parametrize(
    ("threshold", "narrows"), [("-1", False), ("10k", True), ("10m", False)]
)
def test_small_batch_prefilters_large_table_before_shuffle(spark, threshold, narrows):
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}):
        new_rows_df = filter_new_rows(spark.range(-2, 3), spark.range(100_000), ["id"])
        assert ("key_hash" in get_executed_plan(new_rows_df)) == narrows
        assert collect_sorted_rows(new_rows_df) == [(-2,), (-1,)]


def test_connected_components_handles_long_chains_and_star_graphs(spark):
    rng = random.Random(2)
    chain = [(node, node + 1) for node in range(-300, 300)]
    star = [(1000, node) for node in range(1000, 1200)]
    random_edges = [
        (rng.randrange(2000, 2400), rng.randrange(2000, 2400)) for _ in range(200)
    ]
    edges = rng.sample(chain + star + random_edges, 1000)
    labels = dict(
        rows(
            connected_components(
                make_bigint_df(spark, edges, "one", "other"), edges_per_chunk=50
            )
        )
    )
    expected = reference_components(edges)
    assert labels.keys() == expected.keys()
    assert all(label in expected[node] for node, label in labels.items())
    assert len(set(labels.values())) == len(set(expected.values()))


@pytest.mark.parametrize("keys, is_cut", [(1, True), (40, False)])
def test_salted_join_splits_only_skewed_keys_across_tasks(spark, keys, is_cut):
    left_df = make_bigint_df(
        spark,
        [(key, left_id) for key in range(keys) for left_id in range(3)],
        "key",
        "asker",
    )
    right_df = make_bigint_df(
        spark,
        [(key, right_id) for key in range(keys) for right_id in range(50)],
        "key",
        "member",
    )
    joined_df = salted_join(left_df, right_df, ["key"], 5).selectExpr(
        "*", "spark_partition_id() AS task"
    )
    actual = collect_sorted_rows(joined_df, "key", "asker", "member", "task")
    assert [row[:3] for row in actual] == collect_sorted_rows(
        left_df.join(right_df, "key"), "key", "asker", "member"
    )
    assert (len({(key, task) for key, _, _, task in actual}) > keys) == is_cut
