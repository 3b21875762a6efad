"""A store of Parquet tables with a manifest for each committed batch.

Spark cannot overwrite a table that it is reading, so each batch writes to new folders and then
commits a manifest listing every table's folders. A batch that fails before committing leaves the
tables unchanged.

    <path>/<table>/<batch>-<random>/...
    <path>/_finished/<batch>.json
"""

import json
from collections.abc import Iterator, Mapping, Sequence
from contextlib import contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from commitlake.operators.merge import MergeRule, upsert_with_changes
from commitlake.session import configure
from commitlake.sources import files
from commitlake.sources.layout import read_folders, write_folders
from commitlake.sources.scratch import scratch_scope

Folders = Mapping[str, Sequence[str]]


class TableStore(Mapping[str, DataFrame]):
    """Maps table names to DataFrames as of the last committed batch, or of the `initial` folders if there is none."""

    def __init__(self, spark: SparkSession, path: str, initial: Folders | None = None):
        self.spark = configure(spark)
        self.path = str(path).rstrip("/")
        self.initial = initial or {}

    def __getitem__(self, name: str) -> DataFrame:
        return self.current()[name]

    def __contains__(self, name: object) -> bool:
        return name in self.current()

    def __iter__(self) -> Iterator[str]:
        return iter(self.current())

    def __len__(self) -> int:
        return len(self.current())

    def current(self) -> "Update":
        """Return the current snapshot of the tables, from which the next batch starts."""
        manifest_path = next(
            files.glob_paths(self.spark, f"{self.path}/_finished/*.json"), None
        )
        if manifest_path is None:
            return Update(self, 1, self.initial, {})
        manifest = json.loads(files.read_text(self.spark, manifest_path))
        return Update(
            self,
            manifest["batch"] + 1,
            _rebase_folders(manifest["folders"], "./", f"{self.path}/"),
            manifest["jobs"],
        )

    def has_finished(self, job: str, batch: int) -> bool:
        """Return whether `job` has committed `batch` or a later one, using the job's own batch IDs."""
        return self.current().jobs.get(job, -1) >= batch

    @contextmanager
    def update(self) -> Iterator["Update"]:
        """Begin a batch and commit it if the block succeeds. Scratch tables created inside are deleted on exit."""
        update = self.current()
        with scratch_scope(self.spark):
            yield update
        self._record(update)

    def _record(self, update: "Update") -> None:
        manifest = {
            "batch": update.batch,
            "folders": _rebase_folders(update.folders, f"{self.path}/", "./"),
            "jobs": update.jobs,
        }
        staging_path = f"{self.path}/_finished/{uuid4().hex}.draft"
        files.write_text(self.spark, staging_path, json.dumps(manifest, indent=1))
        files.move(
            self.spark, staging_path, f"{self.path}/_finished/{update.batch:010d}.json"
        )


class Update(Mapping[str, DataFrame]):
    """An uncommitted batch. It reads its own writes, and different tables may be written concurrently.

    `jobs` maps each job to its last completed batch, using the job's own batch IDs. `touched` maps each
    table to a superset of the rows inserted or updated by its last append or upsert.
    """

    def __init__(
        self, store: TableStore, batch: int, folders: Folders, jobs: dict[str, int]
    ):
        self.spark = store.spark
        self.path = store.path
        self.batch = batch
        self.jobs = jobs
        self.folders = {name: list(paths) for name, paths in folders.items()}
        self.touched: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        return read_folders(self.spark, name, self.folders[name])

    def __contains__(self, name: object) -> bool:
        return name in self.folders

    def __iter__(self) -> Iterator[str]:
        return iter(list(self.folders))

    def __len__(self) -> int:
        return len(self.folders)

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with `df`."""
        self.folders[name] = write_folders(df, name, self.new_folder(name))

    def append(
        self, name: str, df: DataFrame, instead_of: Sequence[str] = ()
    ) -> DataFrame:
        """Append `df` to the table, replacing any folders in `instead_of`, and return a scan of the appended rows."""
        new_folders = write_folders(df, name, self.new_folder(name))
        replaced = set(instead_of)
        self.folders[name] = [
            folder for folder in self.folders.get(name, []) if folder not in replaced
        ] + new_folders
        self.touched[name] = read_folders(self.spark, name, new_folders)
        return self.touched[name]

    def upsert(self, name: str, batch: DataFrame, rule: MergeRule) -> None:
        """Upsert a batch by rewriting the whole table. A new table takes the batch's schema."""
        merged_df, changed_df = upsert_with_changes(
            self[name] if name in self else batch.limit(0), batch, rule
        )
        self.replace(name, merged_df)
        self.touched[name] = self[name] if changed_df is None else changed_df

    def new_folder(self, name: str) -> str:
        """Return a unique path for a new data folder of the table."""
        return f"{self.path}/{name}/{self.batch:010d}-{uuid4().hex[:12]}"


def _rebase_folders(folders: Folders, old_prefix: str, new_prefix: str) -> Folders:
    """Replace a path prefix. Manifests use relative paths for the store's own folders so the store is relocatable."""
    return {
        name: [
            (
                new_prefix + folder.removeprefix(old_prefix)
                if folder.startswith(old_prefix)
                else folder
            )
            for folder in paths
        ]
        for name, paths in folders.items()
    }
