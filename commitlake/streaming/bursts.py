"""Sessionize incoming commits into bursts per repository, staying exact when late rows merge two bursts.

Spark's session windows require a watermark, which would drop late rows, and hold a session's distinct
values in a single task. Instead, time is bucketed into slots as long as the session gap. All rows in
a slot belong to the same burst, so sessionization runs over slots, whose count is bounded by the
time range.
"""

from datetime import timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from commitlake.operators.joins import join_aggregate, semi_join_batch
from commitlake.schema import BURST_DELIVERIES, BURSTS, Table, Tables
from commitlake.sources.layout import prune_partitions, read_folders
from commitlake.sources.scratch import materialize
from commitlake.sources.store import TableStore, Update
from commitlake.streaming.sink import into_store

SESSION_GAP = timedelta(minutes=30)

_BURST_KEY = ["repo_id", "burst_start"]
_SLOT_KEY = ["repo_id", "slot"]


def stream_push_bursts(
    feed: DataFrame, store: TableStore, checkpoint: str, gap: timedelta = SESSION_GAP
) -> DataStreamWriter:
    """Maintain each repository's bursts: sessions of consecutive rows received at most `gap` apart.

    Rows and bursts are partitioned by day. Each batch recomputes only the affected bursts, and reads
    and writes only the partitions they span.
    """
    return into_store(
        feed,
        store,
        checkpoint,
        partial(_merge_bursts, gap=gap // timedelta(microseconds=1)),
    )


def get_current_bursts(tables: Tables) -> DataFrame:
    """Return the current bursts, one row per burst."""
    return tables[BURSTS.name].filter("listed_on = date(burst_start)").drop("listed_on")


def _merge_bursts(update: Update, feed: DataFrame, gap: int) -> None:
    valid_df = feed.filter("repo_id IS NOT NULL AND sha IS NOT NULL")
    slotted_df = valid_df.selectExpr(
        "*", f"{_time_slot_sql('received_at', gap)} AS slot"
    )
    new_df = update.append(
        BURST_DELIVERIES.name, slotted_df.select(BURST_DELIVERIES.columns)
    )

    def read_partitions(table: Table, days: set[int]) -> tuple[list[str], DataFrame]:
        folders = prune_partitions(update.folders.get(table.name, []), days)
        return folders, read_folders(update.spark, table.name, folders)

    gap_sql = f"INTERVAL {gap} MICROSECONDS"
    _, candidates_df = read_partitions(
        BURSTS,
        _get_covered_days(
            new_df.selectExpr(f"received_at - {gap_sql}", f"received_at + {gap_sql}")
        ),
    )
    first_slot = _time_slot_sql("burst_start", gap)
    last_slot = _time_slot_sql("burst_end", gap)
    intervals_df = candidates_df.select(*_BURST_KEY, "burst_end").distinct()
    candidate_slots_df = intervals_df.selectExpr(
        "*", f"explode(sequence({first_slot} - 1, {last_slot} + 1)) AS slot"
    )
    affected_df = materialize(
        semi_join_batch(candidate_slots_df, new_df, _SLOT_KEY)
        .select(intervals_df.columns)
        .distinct()
    )

    days = _get_covered_days(
        affected_df.select("burst_start", "burst_end").union(
            new_df.select("received_at", "received_at")
        )
    )
    slots_df = affected_df.selectExpr(
        "repo_id", f"explode(sequence({first_slot}, {last_slot})) AS slot"
    ).union(new_df.select(_SLOT_KEY))
    recomputed_df = _sessionize_deliveries(
        materialize(
            semi_join_batch(
                read_partitions(BURST_DELIVERIES, days)[1], slots_df, _SLOT_KEY
            )
        ),
        gap,
    )
    burst_days_df = recomputed_df.selectExpr(
        "*", "explode(sequence(date(burst_start), date(burst_end))) AS listed_on"
    )
    folders, existing_df = read_partitions(BURSTS, days)
    update.append(
        BURSTS.name,
        existing_df.join(affected_df, _BURST_KEY, "left_anti").union(burst_days_df),
        instead_of=folders,
    )


def _get_covered_days(intervals_df: DataFrame) -> set[int]:
    """Collect the epoch days covered by (start, end) intervals. The result size is bounded by the date range."""
    bounds_df = intervals_df.toDF("start", "end").selectExpr(
        "unix_date(date(start)) AS first", "unix_date(date(end)) AS last"
    )
    return {
        row.day
        for row in bounds_df.selectExpr("explode(sequence(first, last)) AS day")
        .distinct()
        .collect()
    }


def _sessionize_deliveries(deliveries_df: DataFrame, gap: int) -> DataFrame:
    window_sql = "OVER (PARTITION BY repo_id ORDER BY slot)"
    burst_starts_df = (
        deliveries_df.groupBy(_SLOT_KEY)
        .agg(
            F.min("received_at").alias("earliest"), F.max("received_at").alias("latest")
        )
        .selectExpr(
            "*",
            f"unix_micros(earliest) - unix_micros(lag(latest) {window_sql}) AS silence",
        )
        .selectExpr(
            *_SLOT_KEY,
            f"max(if(silence <= {gap}, NULL, earliest)) {window_sql} AS burst_start",
        )
    )
    return (
        join_aggregate(deliveries_df, burst_starts_df, _SLOT_KEY)
        .groupBy(_BURST_KEY)
        .agg(
            expr("max(received_at) AS burst_end"),
            expr("count(DISTINCT feed_id) AS deliveries"),
            expr("count(DISTINCT sha) AS commit_count"),
            expr("count(DISTINCT contributor_id) AS contributor_count"),
        )
    )


def _time_slot_sql(timestamp: str, gap: int) -> str:
    return f"((unix_micros({timestamp}) - pmod(unix_micros({timestamp}), {gap})) div {gap})"
