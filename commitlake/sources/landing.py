"""Read and write the landing folder, where fetchers store raw responses for ingestion.

Each response kind has a subfolder of text files with one response per line: a JSON envelope that
holds the body as a string. This preserves truncated, multi-line and non-JSON bodies unchanged, and
keeps large files splittable across tasks.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from commitlake.operators.joins import union_all
from commitlake.schema import PAGED_KINDS, RESPONSES, Responses
from commitlake.session import run_concurrently, configure
from commitlake.sources.reports import JSON_OPTIONS

# Approximate input size per source for each micro-batch when a stream processes a backlog.
BATCH_BYTES = 64 << 30


def land_responses(spark: SparkSession, responses: Responses, folder: str) -> None:
    """Append responses, keyed by kind, to a landing folder. Writing a response twice is safe."""

    def write_kind(kind: str) -> None:
        df = responses[kind].select(RESPONSES[kind].columns)
        df.write.mode("append").options(**JSON_OPTIONS).json(f"{folder}/{kind}")

    run_concurrently(
        configure(spark), *(partial(write_kind, kind) for kind in responses)
    )


def read_landing(
    spark: SparkSession,
    folder: str,
    *kinds: str,
    streaming: bool = False,
    batch_bytes: int = BATCH_BYTES,
) -> dict[str, DataFrame]:
    """Read a landing folder as batch or streaming DataFrames, keyed by kind. Defaults to all four kinds."""

    def read_kind(kind: str) -> DataFrame:
        reader = (
            spark.readStream.option("maxBytesPerTrigger", batch_bytes)
            if streaming
            else spark.read
        )
        return (
            reader.schema(RESPONSES[kind].ddl)
            .options(**JSON_OPTIONS)
            .json(f"{folder}/{kind}")
        )

    configure(spark)
    return {kind: read_kind(kind) for kind in kinds or RESPONSES}


def union_responses(responses: Responses) -> DataFrame:
    """Union batch or streaming responses and add a `kind` column. Unpaginated responses get page 1."""
    return union_all(
        df.selectExpr(
            "*", f"'{kind}' AS kind", *([] if kind in PAGED_KINDS else ["1 AS page"])
        )
        for kind, df in responses.items()
    )
