"""Run the streaming jobs against a data folder.

Each query replays its input in arrival order, split into `deliveries` chunks, stopping and restarting
the stream after each chunk. It returns the table that the job maintains in `target`.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from commitlake.plans.derived import COMMIT_HOOKS, SUMMARY, CommitHook, refresh_summary
from commitlake.sources.warehouse import (
    Warehouse,
    read_appended_rows,
    copy_initial_tables,
    open_working_copy,
)
from commitlake.streaming import bursts, commits, health, pages, repositories

_LANDING_ORDER = "unix_micros(landed_at)"
