"""Entry points that parse landed responses from a directory of tables into typed rows, without loading them."""

from pyspark.sql import DataFrame, SparkSession

from commitlake.functions.variants import array_elements_with_text, strict_cast
from commitlake.ingest import merges, records
from commitlake.ingest.paging import MAX_COMMITS, page_records
from commitlake.schema import PAGED_KINDS, RUN_KEY
from commitlake.sources.landing import union_responses, land_responses, read_landing
from commitlake.sources.scratch import new_output_folder
from commitlake.sources.tables import open_tables


def read_landed_pages(
    spark: SparkSession,
    data_dir: str,
    landing: str | None = None,
    max_commits: int = MAX_COMMITS,
) -> DataFrame:
    """Write the paginated responses to a landing directory and read back the records of the accepted pages.

    Each row has the record's location, whether it is within the commit limit, its sha or login, and its JSON.
    """
    landing = landing or new_output_folder(spark, "landing")
    land_responses(spark, open_tables(spark, data_dir).responses(*PAGED_KINDS), landing)
    pages = union_responses(read_landing(spark, landing, *PAGED_KINDS))
    key_expr = "if(kind = 'commits', variant_get(record.value, '$.sha'), variant_get(record.value, '$.login'))"
    return page_records(
        pages, run=["kind", *RUN_KEY], parse=array_elements_with_text
    ).selectExpr(
        "kind",
        *records.LOCATION_COLUMNS,
        "int(seq) AS seq",
        f"kind != 'commits' OR seq <= {max_commits:d} AS within_limit",
        f"{strict_cast(key_expr, 'string')} AS record_key",
        "record.text AS record",
    )


def parse_repositories(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid repository records as typed columns."""
    return records.filter_valid(
        records.parse_repositories(open_tables(spark, data_dir)["repo_responses"])
    )


def parse_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid, non-anonymous contributor records as typed columns."""
    return records.filter_valid(
        records.parse_contributors(open_tables(spark, data_dir)["contributor_pages"])
    )


def parse_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all valid commit records, flattened, with no commit limit."""
    return records.filter_valid(
        records.parse_commits(open_tables(spark, data_dir)["commit_pages"])
    )


def parse_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the byte count of each language in every valid language record."""
    parsed = records.parse_languages(open_tables(spark, data_dir)["language_responses"])
    return records.language_sizes(records.filter_valid(parsed))


def cap_commits(
    spark: SparkSession, data_dir: str, max_commits: int | None = MAX_COMMITS
) -> DataFrame:
    """Return each run's commit records up to the commit limit, with their rejection reason, if any."""
    capped_commits = records.parse_commits(
        open_tables(spark, data_dir)["commit_pages"], max_commits
    )
    return capped_commits.select(*records.LOCATION_COLUMNS, "sha", "reason")


def resolve_contributors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up the `contributor_id` of each valid commit record by login; null if there is no match."""
    resolved = merges.resolve_contributors(
        parse_commits(spark, data_dir), open_tables(spark, data_dir)["contributors"]
    )
    return resolved.select(*records.LOCATION_COLUMNS, "sha", "login", "contributor_id")
