"""Parquet layout of the declared tables, designed for partition pruning and data skipping.

Each write of commits is partitioned by year. Within a partition, each file covers its own sorted
range of month, repository and contributor. Time filters therefore prune partitions and then files,
repository filters skip files and row groups within each month, and contributor lookups use Bloom
filters.
"""

import re
from collections.abc import Container, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr

from commitlake.schema import STORED_TABLES
from commitlake.sources import files

# The store's manifest marks a write as complete, so _SUCCESS files are not needed.
_WRITE_OPTIONS = {"mapreduce.fileoutputcommitter.marksuccessfuljobs": "false"}
_PARTITION_PATTERN = re.compile(r"/\w+=(-?\d+)(?:/part-[^/]+)?$")


def write_folders(
    df: DataFrame, name: str, folder: str, dealt: bool = False
) -> list[str]:
    """Write rows of the named table under a new folder, and return the resulting data folders.

    For a declared table, `df` must match the declared schema. Set `dealt` if `df` already has one
    partition per output file, to skip repartitioning and only sort within partitions.
    """
    table = STORED_TABLES.get(name)
    if table is None:
        df.write.options(**_WRITE_OPTIONS).parquet(folder)
        return [folder]
    if df.dtypes != [(field.name, field.type) for field in table.fields]:
        raise TypeError(
            f"{name} has the columns {table.ddl}, not {df.schema.simpleString()}"
        )

    partition_exprs = dict([table.period] if table.period else [])
    sort_exprs = {
        f"layout_{index}": expression for index, expression in enumerate(table.layout)
    }
    if keys := partition_exprs | sort_exprs:
        # Add the sort keys as columns so they are computed once per row instead of once per comparison.
        keyed_df = df.withColumns(
            {key: expr(expression) for key, expression in keys.items()}
        )
        df = (
            (keyed_df if dealt else keyed_df.repartitionByRange(*keys))
            .sortWithinPartitions(*keys)
            .drop(*sort_exprs)
        )
    df.write.options(**_WRITE_OPTIONS, **(table.parquet_options or {})).partitionBy(
        *partition_exprs
    ).parquet(folder)
    if not partition_exprs:
        return [folder]
    return sorted(
        f"{folder}/{path.rpartition('/')[2]}"
        for path in files.glob_paths(df.sparkSession, f"{folder}/*=*")
    )


def read_folders(spark: SparkSession, name: str, folders: Sequence[str]) -> DataFrame:
    """Read the named table from the given folders. A declared table with no folders reads as empty."""
    table = STORED_TABLES.get(name)
    if table is None:
        return spark.read.parquet(*folders)
    if not folders:
        return spark.sql(
            f"SELECT blank.* FROM (SELECT cast(NULL AS struct<{table.ddl}>) AS blank) LIMIT 0"
        )
    return spark.read.schema(table.ddl).parquet(*folders)


def prune_partitions(folders: Sequence[str], values: Container[int]) -> list[str]:
    """Return the folders whose partition value is in `values`, plus any unpartitioned folders."""
    return [
        folder
        for folder in folders
        if not (match := _PARTITION_PATTERN.search(folder)) or int(match[1]) in values
    ]
