"""Intermediate tables, stored in the cluster's shared checkpoint folder to survive executor loss.

They are deleted when their `scratch_scope` exits or, outside a scope, when the application ends.
"""

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from commitlake.sources.files import ManagedFolder

# Scratch tables are only read once or twice, so dictionary encoding is not worth the cost.
SCRATCH_OPTIONS = {
    "parquet.enable.dictionary": "false",
    "mapreduce.fileoutputcommitter.marksuccessfuljobs": "false",
}

_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)
# Maps each shared root to this application's folder for tables materialized outside any scope.
_application_folders: dict[str, str] = {}


@cache
def _get_local_root() -> str:
    return tempfile.mkdtemp(prefix="commitlake-")


def _get_shared_root(spark: SparkSession) -> str:
    folder = (
        spark.conf.get("spark.checkpoint.dir", None)
        or spark.sparkContext.getCheckpointDir()
    )
    if folder:
        return folder.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    return _get_local_root()


def _get_application_folder(spark: SparkSession) -> str:
    root = _get_shared_root(spark)
    if root not in _application_folders:
        folder = ManagedFolder(spark, f"{root}/scratch-{uuid4().hex}")
        folder.remove_on_exit()
        _application_folders[root] = folder.path
    return _application_folders[root]


def new_output_folder(spark: SparkSession, prefix: str) -> str:
    """An unused path under `spark.checkpoint.dir` for a job that was given no target. It is never removed.

    Only local mode may leave that setting unset.
    """
    return f"{_get_shared_root(spark)}/{prefix}-{uuid4().hex}"


def new_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path for intermediate tables."""
    return f"{_scope.get() or _get_application_folder(spark)}/{prefix}-{uuid4().hex}"


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Store tables materialized inside the block in a temporary folder that is deleted on exit."""
    folder = ManagedFolder(spark, new_folder(spark, "scratch"))
    token = _scope.set(folder.path)
    try:
        yield
    finally:
        _scope.reset(token)
        folder.remove()


def materialize(df: DataFrame, folder: str | None = None) -> DataFrame:
    """Compute `df` once, write it to Parquet, and return a scan of the result.

    Unlike `checkpoint()`, this allows downstream column pruning and gives Spark accurate size
    statistics for deciding whether to broadcast the table.
    """
    spark = df.sparkSession
    folder = folder or new_folder(spark, "pinned")
    df.write.options(**SCRATCH_OPTIONS).parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def materialize_with_metric(df: DataFrame, agg_expr: str) -> tuple[DataFrame, Any]:
    """Materialize `df` and return it with the value of a SQL aggregate computed over it."""
    materialized_df = materialize(df)
    return materialized_df, materialized_df.selectExpr(agg_expr).first()[0]
