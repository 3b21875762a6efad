"""Entry points that run the batch jobs on a folder containing both the existing tables and new input.

The input folder is never modified. Each job writes to `target`, which defaults to a new folder under
`spark.checkpoint.dir`, and returns a DataFrame describing its output.
"""

from contextlib import suppress

from pyspark.sql import DataFrame, SparkSession

from commitlake.functions.dates import TimestampLike
from commitlake.ingest.paging import MAX_COMMITS
from commitlake.plans import (
    changes,
    compaction,
    derived,
    feed,
    maintenance,
    publishing,
    quarantine,
)
from commitlake.sources.scratch import new_output_folder
from commitlake.sources.tables import open_tables
from commitlake.sources.warehouse import (
    Warehouse,
    read_appended_rows,
    copy_initial_tables,
    open_working_copy,
)


def quarantine_bad_records(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Quarantine all invalid landed records and return them with their rejection reasons."""
    tables, warehouse = open_working_copy(spark, data_dir, target)
    quarantine.quarantine_bad_records(warehouse, tables.responses())
    return quarantine.read_quarantined_records(warehouse)


def insert_commits(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Merge the commit feed into the commits table, skipping the hooks, and return each row's outcome."""
    tables, warehouse = open_working_copy(spark, data_dir, target)
    copy_initial_tables(
        warehouse,
        ["commits"],
        lambda: feed.insert_commits(warehouse, tables["commit_feed"], (), account=True),
    )
    return warehouse["feed_outcomes"]


def backfill_contributor_summary(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Backfill the contributor summary from all stored commits and return it."""
    _, warehouse = open_working_copy(spark, data_dir, target)
    derived.backfill_contributor_summary(warehouse)
    return warehouse[derived.SUMMARY]


def export_summary_feed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the first repository's summary as JSON, then read it back and return it."""
    return _publish(spark, data_dir, target, "summary_feed")["summary_feed"]


def export_contributors_feed(
    spark: SparkSession, data_dir: str, target: str | None = None
) -> DataFrame:
    """Export the 20 most active contributors as JSON, then read them back and return them."""
    return _publish(spark, data_dir, target, "contributors_feed")["contributors_feed"]


def _publish(
    spark: SparkSession, data_dir: str, report: str | None, *names: str
) -> dict[str, DataFrame]:
    return publishing.publish(
        open_tables(spark, data_dir),
        report or new_output_folder(spark, "report"),
        names,
    )
