"""Streaming tests for late data and restarts. Each delivery runs one micro-batch, then stops the query."""

from datetime import timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from commitlake import Warehouse
from commitlake.plans.derived import COMMIT_HOOKS
from commitlake.schema import RESPONSES, TABLES
from commitlake.streaming import bursts, commits, health, pages, repositories
from tests.samples import (
    RUN_1,
    RUN_2,
    RUN_3,
    feed_row,
    full_page,
    repository_json,
    response,
    run,
)
from tests.support import collect_sorted_rows, write_table, written_frames


class StreamInputFolders:
    """Manage the input directories for file-based streaming sources."""

    def __init__(self, spark, folder):
        self.spark = spark
        self.folder = folder
        self.numbers = count()
        self.checkpoint = str(folder / "checkpoint")

    def stream(self, table_name):
        (self.folder / table_name).mkdir(exist_ok=True)
        return self.spark.readStream.schema(TABLES[table_name].ddl).parquet(
            str(self.folder / table_name)
        )

    def responses(self):
        return {kind: self.stream(table.name) for kind, table in RESPONSES.items()}

    def deliver(self, writer, **tables):
        for table_name, records in tables.items():
            write_table(
                self.folder / table_name / f"{next(self.numbers)}.parquet",
                table_name,
                records,
            )
        writer.trigger(availableNow=True).start().awaitTermination()


class CrashAfterPublish(Warehouse):
    """Simulate a crash after a batch is published but before Spark commits it to the checkpoint."""

    def _record(self, update):
        super()._record(update)
        raise InterruptedError


@pytest.fixture
def inbox(spark, tmp_path):
    return StreamInputFolders(spark, tmp_path)


def get_new_commits(warehouse):
    return warehouse["commits"].filter("sha LIKE 'd%'")


def get_input_files(dfs, table_name):
    return {path for df in dfs for path in df.inputFiles() if f"/{table_name}/" in path}


def test_batch_is_applied_exactly_once_across_crashes(spark, inbox, warehouse):
    def crash_before_publish(update, inserted_df):
        raise InterruptedError

    def build_writer(target, *extra_hooks):
        hooks = [*COMMIT_HOOKS, commits.update_monthly_commits, *extra_hooks]
        return commits.stream_commits(
            inbox.stream("commit_feed"), target, inbox.checkpoint, hooks
        )

    with pytest.raises(StreamingQueryException):
        inbox.deliver(
            build_writer(warehouse, crash_before_publish),
            commit_feed=[feed_row(1, "d1", 3, 13, "2024-01-05")],
        )
    assert warehouse["commits"].count() == 9
    with pytest.raises(StreamingQueryException):
        inbox.deliver(
            build_writer(CrashAfterPublish(spark, warehouse.path, warehouse.initial))
        )
    inbox.deliver(
        build_writer(warehouse),
        commit_feed=[
            feed_row(2, "d1", 1, 10),
            feed_row(3, "d2", 3, 13, "2024-01-06", RUN_2),
        ],
    )

    assert warehouse.current().batch == 3
    assert collect_sorted_rows(get_new_commits(warehouse), "sha", "repo_id") == [
        ("d1", 3),
        ("d2", 3),
    ]
    assert collect_sorted_rows(warehouse["contributor_summary"], "total_commits") == [
        (1,),
        (2,),
        (2,),
        (4,),
    ]
    assert collect_sorted_rows(warehouse["repositories"], "id", "last_synced_at")[
        -1
    ] == (3, RUN_2)
    assert collect_sorted_rows(warehouse[commits.MONTHLY_COMMITS])[0] == (
        "2024-01",
        4,
        2,
        2,
    )


def test_fetch_health_state_survives_batch_replay(spark, inbox, warehouse):
    def build_writer(target):
        return health.stream_fetch_health(
            {"commits": inbox.stream("commit_pages")}, target, inbox.checkpoint
        )

    failed_response = response(None, status=502)
    with pytest.raises(StreamingQueryException):
        inbox.deliver(
            build_writer(CrashAfterPublish(spark, warehouse.path)),
            commit_pages=[failed_response],
        )
    inbox.deliver(
        build_writer(warehouse),
        commit_pages=[failed_response, response(None, 2, status=500, landed_at=RUN_3)],
    )
    assert collect_sorted_rows(warehouse[health.FETCH_HEALTH]) == [
        ("commits", RUN_1, 2, 2, 1, 1)
    ]


def test_late_row_merges_two_bursts(inbox, warehouse):
    def at_minute(minute):
        return RUN_1 + timedelta(minutes=minute)

    def make_feed_rows(*minutes):
        return [
            feed_row(minute, "sha", received_at=at_minute(minute)) for minute in minutes
        ]

    writer = bursts.stream_push_bursts(
        inbox.stream("commit_feed"), warehouse, inbox.checkpoint
    )
    inbox.deliver(writer, commit_feed=make_feed_rows(0, 60, 91))
    assert bursts.get_current_bursts(warehouse).count() == 3
    inbox.deliver(writer, commit_feed=make_feed_rows(30, 60, -30))
    assert collect_sorted_rows(bursts.get_current_bursts(warehouse)) == [
        (1, at_minute(-30), at_minute(60), 4, 1, 0),
        (1, at_minute(91), at_minute(91), 1, 1, 0),
    ]


def test_batch_reads_only_day_partitions_of_affected_bursts(inbox, warehouse):
    writer = bursts.stream_push_bursts(
        inbox.stream("commit_feed"), warehouse, inbox.checkpoint
    )
    before_run_2 = RUN_2 - timedelta(minutes=1)
    inbox.deliver(
        writer,
        commit_feed=[
            feed_row(i, "sha", received_at=ts)
            for i, ts in enumerate([RUN_1, before_run_2, RUN_3])
        ],
    )
    with written_frames() as written_dfs:
        inbox.deliver(writer, commit_feed=[feed_row(3, "sha", received_at=RUN_2)])
    for table_name in ("burst_deliveries", "bursts"):
        assert {
            path.split("/")[-2] for path in get_input_files(written_dfs, table_name)
        } <= {"day=20331", "day=20332"}
    assert collect_sorted_rows(
        bursts.get_current_bursts(warehouse), "burst_start", "deliveries"
    ) == [(RUN_1, 1), (before_run_2, 2), (RUN_3, 1)]


def test_late_response_does_not_overwrite_newer_record(inbox, warehouse):
    writer = repositories.stream_repository_upserts(
        inbox.stream("repo_responses"), warehouse, inbox.checkpoint
    )
    inbox.deliver(
        writer, repo_responses=[response(repository_json(stars=None), run_at=RUN_2)]
    )
    inbox.deliver(
        writer,
        repo_responses=[
            response(repository_json(stars=8)),
            response({"id": 1}, run_at=RUN_3),
        ],
    )
    assert collect_sorted_rows(
        warehouse[repositories.COUNTERS], "repo_id", "stars"
    ) == [(1, None), (2, 5), (3, 0)]
    assert collect_sorted_rows(
        warehouse["quarantine/repositories"], "run_at", "reason"
    ) == [(RUN_3, "missing")]


def test_out_of_order_page_is_buffered_and_released_once(inbox, warehouse):
    writer = pages.stream_commit_pages(
        inbox.stream("commit_pages"), warehouse, inbox.checkpoint
    )
    first_page = response(full_page("a"), 1, landed_at=RUN_2)
    second_page = response(full_page("b", 2), 2)
    inbox.deliver(writer, commit_pages=[second_page])
    assert warehouse[pages.RELEASED_PAGES].isEmpty()
    for _ in range(2):
        inbox.deliver(writer, commit_pages=[first_page, second_page])
        assert collect_sorted_rows(warehouse[pages.RELEASED_PAGES]) == [
            (1, RUN_1, 1, 100, 0, RUN_2),
            (1, RUN_1, 2, 2, 100, RUN_2),
        ]
        assert collect_sorted_rows(warehouse[pages.RELEASED_RECORDS], "seq") == [
            (seq,) for seq in range(1, 103)
        ]
        assert warehouse[pages.WAITING_PAGES].isEmpty()


def test_buffered_body_is_not_reread_and_is_dropped_when_earlier_page_fails(
    inbox, warehouse
):
    writer = pages.stream_commit_pages(
        inbox.stream("commit_pages"), warehouse, inbox.checkpoint
    )
    inbox.deliver(writer, commit_pages=[response(full_page("c"), 3)])
    with written_frames() as written_dfs:
        inbox.deliver(writer, commit_pages=[response(full_page("a"), 1)])
    assert collect_sorted_rows(warehouse[pages.WAITING_PAGES], "page") == [
        (3,)
    ] and not get_input_files(written_dfs, "waiting_pages_bodies")

    for page_response in (response(None, 2, status=500), response(full_page("d"), 4)):
        inbox.deliver(writer, commit_pages=[page_response])
        assert warehouse[pages.WAITING_PAGES].isEmpty() and not any(
            "bodies" in table_name for table_name in warehouse
        )
    assert collect_sorted_rows(warehouse[pages.RELEASED_PAGES], "page") == [(1,)]
