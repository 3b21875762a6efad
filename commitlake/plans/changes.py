"""Change data capture (CDC) of the rows a sync inserted or updated, for auditing and replication."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, to_json

from commitlake.operators.joins import union_all
from commitlake.schema import WAREHOUSE_TABLES, Tables
from commitlake.session import run_concurrently
from commitlake.sources.layout import read_folders
from commitlake.sources.reports import JSON_OPTIONS, export
from commitlake.sources.store import Update
from commitlake.sources.warehouse import read_appended_rows

# These tables' surrogate ids are local to one warehouse, so their rows are identified by natural key.
NATURAL_KEYS = {
    "languages": "repo_id, language",
    "sync_log": "repo_id, unix_micros(synced_at)",
}


def get_table_changes(before: Update, after: Update, name: str) -> DataFrame:
    """Return the inserted and updated rows of a warehouse table, with `old_row` and `new_row` structs.

    Folders shared by both snapshots are skipped, so diffing commits scans only the appended data.
    """
    table = WAREHOUSE_TABLES[name]
    current_folders = set(after.folders[name])
    replaced_df = read_folders(
        before.spark,
        name,
        [folder for folder in before.folders[name] if folder not in current_folders],
    )
    old_df = replaced_df.selectExpr(f"{table.row_key} AS key", "struct(*) AS old_row")
    new_df = read_appended_rows(before, after, name).selectExpr(
        f"{table.row_key} AS key",
        f"concat_ws(',', {NATURAL_KEYS.get(name, table.row_key)}) AS row_key",
        "struct(*) AS new_row",
    )
    changed_columns_sql = ", ".join(
        f"if(old_row.{column} <=> new_row.{column}, NULL, '{column}')"
        for column in table.columns
    )
    return (
        new_df.join(old_df, "key", "left")
        .filter("NOT old_row <=> new_row")
        .selectExpr(
            "row_key",
            "nvl2(old_row, 'update', 'insert') AS change",
            f"nvl2(old_row, concat_ws(',', {changed_columns_sql}), NULL) AS changed_columns",
            "old_row",
            "new_row",
        )
    )


def export_changes(
    before: Update, after: Update, output_dir: str
) -> dict[str, DataFrame]:
    """Overwrite `<output_dir>/<table>` with each table's changes, then read them back and return them."""

    def export_table(name: str) -> DataFrame:
        return export(get_table_changes(before, after, name), output_dir, name)

    return dict(
        zip(
            WAREHOUSE_TABLES,
            run_concurrently(
                after.spark, *(partial(export_table, name) for name in WAREHOUSE_TABLES)
            ),
        )
    )


def union_changes(changes: Tables) -> DataFrame:
    """Union the changes from all tables, serializing the old and new rows as JSON objects."""
    json_columns = [
        to_json(column, JSON_OPTIONS).alias(column) for column in ("old_row", "new_row")
    ]
    return union_all(
        changes_df.select(
            lit(name).alias("table_name"),
            "row_key",
            "change",
            "changed_columns",
            *json_columns,
        )
        for name, changes_df in changes.items()
    )
