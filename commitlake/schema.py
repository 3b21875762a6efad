"""Schema definitions for the warehouse tables and raw input.

Parquet does not enforce constraints, so they are declared once here. Readers, record validation,
defaults, integrity checks and cascading deletes are all derived from these definitions.
"""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame

# DataFrames by table name, and landed responses by kind.
Tables = Mapping[str, DataFrame]
Responses = Mapping[str, DataFrame]

# Sentinel for the load timestamp in `Field.default`.
NOW = object()


@dataclass(frozen=True)
class Field:
    """A column and its constraints. `references` declares a foreign key to the named table's id."""

    name: str
    type: str
    required: bool = False
    max_length: int | None = None
    default: object = None
    references: str | None = None


@dataclass(frozen=True)
class Table:
    """A table definition whose first column is the primary key.

    `unique` lists additional unique keys. Each write is partitioned into folders by `period`, a
    (name, integer expression) pair. Files are range-partitioned and sorted by the `layout` expressions.
    """

    name: str
    fields: tuple[Field, ...]
    unique: tuple[tuple[str, ...], ...] = ()
    period: tuple[str, str] | None = None
    layout: tuple[str, ...] = ()
    parquet_options: Mapping[str, str] | None = None

    def __getitem__(self, name: str) -> Field:
        return self.fields[self.columns.index(name)]

    @property
    def columns(self) -> list[str]:
        return [field.name for field in self.fields]

    def columns_except(self, *names: str) -> list[str]:
        return [name for name in self.columns if name not in names]

    @property
    def row_key(self) -> str:
        return self.fields[0].name

    @property
    def keys(self) -> tuple[tuple[str, ...], ...]:
        return ((self.row_key,), *self.unique)

    @property
    def ddl(self) -> str:
        return ", ".join(f"{field.name} {field.type}" for field in self.fields)


REPOSITORIES = Table(
    "repositories",
    (
        Field("id", "bigint", required=True),
        Field("name", "string", required=True, max_length=255),
        Field("full_name", "string", required=True, max_length=255),
        Field("description", "string"),
        Field("url", "string", max_length=500),
        Field("stars", "int", default=0),
        Field("forks", "int", default=0),
        Field("open_issues", "int", default=0),
        Field("default_branch", "string", max_length=100),
        Field("created_at", "timestamp"),
        Field("updated_at", "timestamp"),
        Field("last_synced_at", "timestamp", default=NOW),
    ),
    unique=(("full_name",),),
)

CONTRIBUTORS = Table(
    "contributors",
    (
        Field("id", "bigint", required=True),
        Field("login", "string", required=True, max_length=255),
        Field("avatar_url", "string", max_length=500),
        Field("profile_url", "string", max_length=500),
        Field("type", "string", max_length=50, default="User"),
    ),
    unique=(("login",),),
)

COMMITS = Table(
    "commits",
    (
        Field("sha", "string", required=True, max_length=40),
        Field("repo_id", "bigint", required=True, references="repositories"),
        Field("contributor_id", "bigint", references="contributors"),
        Field("author_name", "string", max_length=255),
        Field("author_email", "string", max_length=255),
        Field("message", "string"),
        Field("committed_at", "timestamp"),
        Field("inserted_at", "timestamp", default=NOW),
    ),
    period=("year", "nvl(year(committed_at), 0)"),
    # The SHA is the last sort key so that a skewed month and repository can be split across many files.
    layout=("date_trunc('month', committed_at)", "repo_id", "contributor_id", "sha"),
    parquet_options={
        # Support point lookups on contributor_id, which is not the leading sort key.
        "parquet.bloom.filter.enabled#contributor_id": "true",
        # The Bloom filter takes 2 KB in a small file and up to 256 KB for a full row group of 200,000 contributors.
        "parquet.bloom.filter.adaptive.enabled": "true",
        "parquet.bloom.filter.max.bytes": str(256 << 10),
        "parquet.bloom.filter.candidates.number#contributor_id": "8",
        # Override any session limit so that the layout alone determines file boundaries.
        "maxRecordsPerFile": "0",
        # Disable dictionary encoding for high-cardinality columns.
        "parquet.enable.dictionary#sha": "false",
        "parquet.enable.dictionary#message": "false",
        "parquet.enable.dictionary#committed_at": "false",
    },
)

LANGUAGES = Table(
    "languages",
    (
        Field("id", "bigint", required=True),
        Field("repo_id", "bigint", required=True, references="repositories"),
        Field("language", "string", required=True, max_length=100),
        Field("bytes", "bigint", default=0),
    ),
    unique=(("repo_id", "language"),),
    layout=("repo_id", "language"),
)

SYNC_LOG = Table(
    "sync_log",
    (
        Field("id", "bigint", required=True),
        Field("repo_id", "bigint", required=True, references="repositories"),
        Field("synced_at", "timestamp", default=NOW),
        Field("commits_fetched", "int", default=0),
        Field("contributors_fetched", "int", default=0),
    ),
    layout=("repo_id", "synced_at", "id"),
)

CONTRIBUTOR_SUMMARY = Table(
    "contributor_summary",
    (
        Field("contributor_id", "bigint", required=True, references="contributors"),
        Field("login", "string", max_length=255),
        Field("total_commits", "int", default=0),
    ),
)

COMMIT_COUNTS = Table(
    "commit_counts", (Field("contributor_id", "bigint"), Field("commits", "bigint"))
)

# Input rows for the burst aggregation, and the resulting bursts with one row for each day a burst spans.
BURST_DELIVERIES = Table(
    "burst_deliveries",
    (
        *(
            Field(name, "bigint")
            for name in ("feed_id", "repo_id", "slot", "contributor_id")
        ),
        Field("sha", "string"),
        Field("received_at", "timestamp"),
    ),
    period=("day", "unix_date(date(received_at))"),
    layout=("repo_id", "feed_id"),
)
BURSTS = Table(
    "bursts",
    (
        Field("repo_id", "bigint"),
        *(Field(name, "timestamp") for name in ("burst_start", "burst_end")),
        *(
            Field(name, "bigint")
            for name in ("deliveries", "commit_count", "contributor_count")
        ),
        Field("listed_on", "date"),
    ),
    period=("day", "unix_date(listed_on)"),
    layout=("repo_id",),
)

# Flat, unvalidated incoming commits. Rows must satisfy these constraints to be loaded.
COMMIT_FEED = Table(
    "commit_feed",
    (
        Field("feed_id", "bigint"),
        *COMMITS.fields[:-1],
        Field("received_at", "timestamp"),
    ),
)

DELETE_REQUESTS = Table(
    "delete_requests",
    (
        Field("request_id", "bigint"),
        Field("repo_id", "bigint"),
        Field("contributor_id", "bigint"),
        Field("requested_at", "timestamp"),
    ),
)

# A run is one fetch of one repository. Records are applied in source order.
RUN_KEY = ["repo_id", "run_at"]
PAGE_KEY = [*RUN_KEY, "page"]
SOURCE_ORDER = ["run_at", "repo_id", "page", "pos"]

_RUN_FIELDS = (Field("repo_id", "bigint"), Field("run_at", "timestamp"))
_RESPONSE_FIELDS = (
    Field("status", "int"),
    Field("body", "string"),
    Field("landed_at", "timestamp"),
)
_UNPAGED_FIELDS = (*_RUN_FIELDS, *_RESPONSE_FIELDS)
_PAGED_FIELDS = (*_RUN_FIELDS, Field("page", "int"), *_RESPONSE_FIELDS)

# Landed API responses from the hosting service, keyed by record kind.
RESPONSES = {
    "repositories": Table("repo_responses", _UNPAGED_FIELDS),
    "contributors": Table("contributor_pages", _PAGED_FIELDS),
    "commits": Table("commit_pages", _PAGED_FIELDS),
    "languages": Table("language_responses", _UNPAGED_FIELDS),
}
PAGED_KINDS = ("contributors", "commits")

WAREHOUSE_TABLES = {
    table.name: table
    for table in (
        REPOSITORIES,
        CONTRIBUTORS,
        COMMITS,
        LANGUAGES,
        SYNC_LOG,
        CONTRIBUTOR_SUMMARY,
    )
}
STORED_TABLES = WAREHOUSE_TABLES | {
    table.name: table for table in (COMMIT_COUNTS, BURST_DELIVERIES, BURSTS)
}
TABLES = WAREHOUSE_TABLES | {
    table.name: table for table in (*RESPONSES.values(), COMMIT_FEED, DELETE_REQUESTS)
}
