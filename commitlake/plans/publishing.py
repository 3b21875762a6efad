"""Publish analytics to downstream consumers as a SQL layer and as JSON reports."""

from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame

from commitlake.analytics import dashboard, views
from commitlake.ingest.paging import MAX_COMMITS
from commitlake.plans.derived import backfill_contributor_summary
from commitlake.plans.sync import sync_warehouse
from commitlake.schema import Responses, Tables
from commitlake.session import run_concurrently
from commitlake.sources.reports import export
from commitlake.sources.scratch import scratch_scope
from commitlake.sources.warehouse import Warehouse

# Maps each dataset name to its builder function and input tables.
DATASETS: dict[str, tuple[Callable[..., DataFrame], list[str]]] = {
    "cards": (dashboard.summary_cards, ["repositories", "commits", "languages"]),
    "leaderboard": (dashboard.contributor_leaderboard, ["contributors", "commits"]),
    "months": (dashboard.recent_monthly_commits, ["commits"]),
    "languages": (dashboard.language_shares, ["languages"]),
    "summary_feed": (dashboard.summary_feed, ["repositories", "commits"]),
    "contributors_feed": (dashboard.contributors_feed, ["contributors", "commits"]),
}
DASHBOARD = ("cards", "leaderboard", "months", "languages")


def build_analytics_layer(warehouse: Warehouse) -> None:
    """Backfill the summary and register the tables, five views and three reports for use in `spark.sql`."""
    backfill_contributor_summary(warehouse)
    warehouse.expose()
    views.register_sql(warehouse.spark)


def publish(
    tables: Tables, report_dir: str, names: Iterable[str] = tuple(DATASETS)
) -> dict[str, DataFrame]:
    """Overwrite `<report_dir>/<name>` with each named dataset, then read them back and return them."""
    input_tables = {
        table: tables[table] for name in names for table in DATASETS[name][1]
    }
    spark = next(iter(input_tables.values())).sparkSession

    def export_dataset(name: str) -> DataFrame:
        build_dataset, required_tables = DATASETS[name]
        return export(
            build_dataset(*(input_tables[table] for table in required_tables)),
            report_dir,
            name,
        )

    with scratch_scope(spark):
        return dict(
            zip(
                names,
                run_concurrently(
                    spark, *(partial(export_dataset, name) for name in names)
                ),
            )
        )


def sync_and_publish(
    warehouse: Warehouse,
    responses: Responses,
    report_dir: str,
    max_commits: int | None = MAX_COMMITS,
) -> dict[str, DataFrame]:
    """Merge landed responses into the warehouse, then `publish` all six datasets from the updated tables."""
    sync_warehouse(warehouse, responses, max_commits)
    return publish(warehouse.current(), report_dir)
