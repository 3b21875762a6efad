"""Access to the tables in a data folder, the input to every predefined query."""

from collections.abc import Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from commitlake.functions.dates import TimestampLike, to_utc
from commitlake.schema import RESPONSES, TABLES, WAREHOUSE_TABLES
from commitlake.sources import files
from commitlake.sources.landing import read_landing
from commitlake.sources.layout import prune_partitions, read_folders
from commitlake.sources.store import TableStore

_KIND_OF_TABLE = {table.name: kind for kind, table in RESPONSES.items()}


class TableFolder(Mapping[str, DataFrame]):
    """Maps table names to lazy scans that use the declared schemas instead of schema inference.

    Tables are resolved first from the folder's warehouse, then from the landing folder
    `<folder>/landing`, and finally from `<folder>/<table>.parquet`.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self._written = TableStore(spark, self.folder).current()
        self._landing = f"{self.folder}/landing"

    def __getitem__(self, name: str) -> DataFrame:
        if name in self._written:
            return self._written[name]
        if self._has_landed(name):
            kind = _KIND_OF_TABLE[name]
            return read_landing(self.spark, self._landing, kind)[kind]
        return self.spark.read.schema(TABLES[name].ddl).parquet(self._path(name))

    def __contains__(self, name: object) -> bool:
        if name not in TABLES:
            return False
        return (
            name in self._written
            or self._has_landed(name)
            or files.exists(self.spark, self._path(name))
        )

    def __iter__(self) -> Iterator[str]:
        return (name for name in TABLES if name in self)

    def __len__(self) -> int:
        return sum(1 for _ in self)

    def folders(self, name: str) -> list[str]:
        """Return the data paths of a warehouse table."""
        if name in self._written:
            return self._written.folders[name]
        return [files.qualify_path(self.spark, self._path(name))]

    def commits_around(
        self, start: TimestampLike | None, end: TimestampLike | None
    ) -> DataFrame:
        """Return a superset of the commits from `start` to `end`. Other years' partitions are pruned before file listing."""
        years = range(to_utc(start).year, to_utc(end).year + 1) if start and end else ()
        return read_folders(
            self.spark, "commits", prune_partitions(self.folders("commits"), years)
        )

    def stored(self) -> dict[str, DataFrame]:
        """Return the warehouse tables present in the folder, keyed by name."""
        return {name: self[name] for name in WAREHOUSE_TABLES if name in self}

    def responses(self, *kinds: str) -> dict[str, DataFrame]:
        """Return the raw responses, keyed by kind. Defaults to all four kinds."""
        return {kind: self[RESPONSES[kind].name] for kind in kinds or RESPONSES}

    def _has_landed(self, name: object) -> bool:
        return name in _KIND_OF_TABLE and files.exists(self.spark, self._landing)

    def _path(self, name: object) -> str:
        return f"{self.folder}/{name}.parquet"


def open_tables(spark: SparkSession, folder: str) -> TableFolder:
    """Configure the session and open a data folder."""
    return TableFolder(spark, folder)
