"""The warehouse: a store of the six core tables, which can be registered as SQL views."""

from collections.abc import Callable, Sequence
from functools import partial
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from commitlake.schema import WAREHOUSE_TABLES, Tables
from commitlake.session import run_concurrently
from commitlake.sources.layout import read_folders, write_folders
from commitlake.sources.scratch import new_output_folder
from commitlake.sources.store import TableStore, Update
from commitlake.sources.tables import TableFolder, open_tables


class Warehouse(TableStore):
    """A store whose tables can be queried by name."""

    _exposed = False

    def expose(self) -> None:
        """Register the tables as temporary views, and refresh them after every update made through this object."""
        self._exposed = True
        register_tables(self.current())

    def _record(self, update: Update) -> None:
        super()._record(update)
        if self._exposed:
            register_tables(update)


def register_tables(tables: Tables) -> None:
    """Register a temporary view for each warehouse table in `tables`."""
    for name in WAREHOUSE_TABLES:
        if name in tables:
            tables[name].createOrReplaceTempView(name)


def create_tables(update: Update) -> None:
    """Reset the warehouse to six empty tables with their declared schemas."""
    update.folders = {name: [] for name in WAREHOUSE_TABLES}
    update.jobs.clear()


def replace_tables(update: Update, tables: Tables) -> None:
    """Overwrite several tables concurrently."""
    run_concurrently(
        update.spark,
        *(partial(update.replace, name, df) for name, df in tables.items())
    )


def read_appended_rows(before: Update, after: Update, name: str) -> DataFrame:
    """Read the rows in the folders added to a table between two snapshots."""
    previous_folders = set(before.folders[name])
    return read_folders(
        after.spark,
        name,
        [folder for folder in after.folders[name] if folder not in previous_folders],
    )


def open_working_copy(
    spark: SparkSession, data_dir: str, path: str | None = None
) -> tuple[TableFolder, Warehouse]:
    """Open a data folder and a warehouse initialized from it. `path` defaults to a new output folder.

    The warehouse reads each source table in place until a job rewrites it or calls `copy_initial_tables`.
    """
    tables = open_tables(spark, data_dir)
    initial = {
        name: tables.folders(name) for name in WAREHOUSE_TABLES if name in tables
    }
    return tables, Warehouse(
        spark, path or new_output_folder(spark, "warehouse"), initial
    )


def copy_initial_tables(
    warehouse: Warehouse,
    names: Sequence[str],
    concurrent_job: Callable[[], Any] = lambda: None,
) -> Any:
    """Copy the initial data of the named tables into the warehouse, in a layout optimized for lookups.

    `concurrent_job` runs during the copy and may modify these tables only by appending. Its result is returned.
    """
    spark = warehouse.spark
    initial = warehouse.initial
    snapshot = warehouse.current()
    external_folders = {
        name: initial[name]
        for name in names
        if set(initial[name]) & set(snapshot.folders[name])
    }

    def copy_table(name: str) -> list[str]:
        return write_folders(
            read_folders(spark, name, external_folders[name]),
            name,
            snapshot.new_folder(name),
        )

    result, *copies = run_concurrently(
        spark, concurrent_job, *(partial(copy_table, name) for name in external_folders)
    )
    with warehouse.update() as update:
        for name, new_folders in zip(external_folders, copies):
            update.folders[name] = new_folders + [
                folder
                for folder in update.folders[name]
                if folder not in external_folders[name]
            ]
    return result
