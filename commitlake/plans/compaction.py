"""Compaction of the small files left by incremental loads. Preserves all rows and is safe to interrupt."""

from collections import defaultdict
from collections.abc import Mapping
from math import ceil
from urllib.parse import unquote

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, expr, lit

from commitlake.functions.dates import month_number
from commitlake.operators.joins import union_all
from commitlake.schema import COMMITS
from commitlake.sources import files
from commitlake.sources.layout import read_folders, write_folders
from commitlake.sources.store import Update
from commitlake.sources.warehouse import Warehouse, replace_tables

TARGET_BYTES = 128 << 20

_MONTH = month_number("committed_at")
# The last three path segments uniquely identify a file within its table, regardless of the prefix format.
_FILE = "substring_index(_metadata.file_path, '/', -3)"


def list_commit_files(commits: DataFrame) -> DataFrame:
    """Return each distinct `month` number and `file` in a scan of commits, with the file size in `bytes`."""
    return commits.selectExpr(
        f"{_MONTH} AS month", f"{_FILE} AS file", "_metadata.file_size AS bytes"
    ).distinct()


def compact_commits(warehouse: Warehouse, target_bytes: int = TARGET_BYTES) -> int:
    """Compact each month that has more files than needed and return the number of files rewritten.

    A month that fits within `target_bytes` is compacted into one file. For larger months, only files
    under half that size are compacted. Other files are left in place, so a rerun is a no-op.
    """
    rewritten_count = 0
    # Compacted files are smaller than their combined inputs, which may allow another pass.
    while plan := _plan_compaction(warehouse["commits"], target_bytes):
        with warehouse.update() as update:
            rewritten_count += _compact_files(update, plan)
    return rewritten_count


def compact_logs(warehouse: Warehouse) -> None:
    """Compact the sync log and quarantine tables, which gain a folder per batch, into one folder each."""
    tables = warehouse.current()
    log_names = [
        name for name in tables if name == "sync_log" or name.startswith("quarantine/")
    ]
    if fragmented_tables := {
        name: tables[name] for name in log_names if len(tables.folders[name]) > 1
    }:
        with warehouse.update() as update:
            replace_tables(update, fragmented_tables)


def _plan_compaction(
    commits: DataFrame, target_bytes: int
) -> dict[int | None, tuple[set[str], int]]:
    """Map each month with rows in a file to be rewritten to its input files and output file count.

    Like Spark's own file index, this holds about one entry per file in driver memory.
    """
    sizes_by_month = defaultdict(dict)
    for month, file, size in list_commit_files(commits).collect():
        sizes_by_month[month][unquote(file)] = size

    def estimate_file_count(sizes: Mapping[str, int]) -> int:
        return min(len(sizes), ceil(sum(sizes.values()) / target_bytes))

    files_to_compact = set()
    for sizes in sizes_by_month.values():
        candidates = (
            sizes
            if estimate_file_count(sizes) == 1
            else {file: size for file, size in sizes.items() if size < target_bytes / 2}
        )
        if estimate_file_count(candidates) < len(candidates):
            files_to_compact |= candidates.keys()
    inputs_by_month = {
        month: {file: sizes[file] for file in sizes.keys() & files_to_compact}
        for month, sizes in sizes_by_month.items()
    }
    return {
        month: (set(sizes), estimate_file_count(sizes))
        for month, sizes in inputs_by_month.items()
        if sizes
    }


def _compact_files(
    update: Update, plan: Mapping[int | None, tuple[set[str], int]]
) -> int:
    files_to_compact = set().union(*(input_files for input_files, _ in plan.values()))
    retained_paths, paths_by_file = [], {}
    for folder in update.folders["commits"]:
        listed_paths = list(files.glob_paths(update.spark, f"{folder}/[^_.]*")) or [
            folder
        ]
        folder_files = {"/".join(path.split("/")[-3:]): path for path in listed_paths}
        unchanged_paths = [
            f"{folder}/{file.rpartition('/')[2]}"
            for file in sorted(folder_files.keys() - files_to_compact)
        ]
        retained_paths += (
            [folder] if files_to_compact.isdisjoint(folder_files) else unchanged_paths
        )
        paths_by_file |= folder_files

    def read_months(months: list[int | None]) -> DataFrame:
        """Read the rows to rewrite for `months`, with each row's month index in that list as `place`."""
        input_paths = sorted(
            {paths_by_file[file] for month in months for file in plan[month][0]}
        )
        month_index = (
            array_position(
                lit(list(map(str, months))), expr(f"nvl(string({_MONTH}), 'None')")
            )
            - 1
        )
        return (
            read_folders(update.spark, "commits", input_paths)
            .withColumn("place", month_index.cast("int"))
            .filter("place >= 0")
        )

    sort_keys = [expr(expression) for expression in COMMITS.layout]
    partitioned_dfs = [
        read_months([month]).repartitionByRange(file_count, *sort_keys)
        for month, (_, file_count) in plan.items()
        if file_count > 1
    ]
    if single_file_months := [
        month for month, (_, file_count) in plan.items() if file_count == 1
    ]:
        partitioned_dfs.append(
            read_months(single_file_months).repartitionById(
                len(single_file_months), "place"
            )
        )
    new_folders = write_folders(
        union_all(partitioned_dfs).drop("place"),
        "commits",
        update.new_folder("commits"),
        dealt=True,
    )
    update.folders["commits"] = retained_paths + new_folders
    return len(files_to_compact)
