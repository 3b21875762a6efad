"""Schemas and validating parsers for the four kinds of JSON record.

Parsers never drop records. They return each record's source location, its typed columns, and a
rejection `reason` that is null for a valid record and otherwise the first of these that applies:

- `not_object`: the record is not a JSON object;
- `missing`: a required key is absent, or null for a non-nullable warehouse column;
- `bad_value`: the wrong JSON type, an integer out of range or an invalid timestamp;
- `too_long`: a string exceeds the maximum length of its column.

`record` holds the JSON text of every record that may be quarantined. It is serialized because a variant's
estimated size of 2 KB would distort plan statistics, making the other columns look small enough to broadcast.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr

from commitlake.functions.variants import (
    array_elements_with_text,
    evaluate_once,
    has_value,
    strict_cast,
)
from commitlake.ingest.paging import page_records, response_records
from commitlake.schema import (
    COMMITS,
    CONTRIBUTORS,
    LANGUAGES,
    PAGE_KEY,
    REPOSITORIES,
    RUN_KEY,
    Field,
)

LOCATION_COLUMNS = [*PAGE_KEY, "pos"]
# Reason code for contributor records without an account. They are skipped, not quarantined.
ANONYMOUS = "anonymous"


@dataclass(frozen=True)
class JsonField:
    """Maps a dotted JSON path to its target column. A field without a column is a nested object."""

    path: str
    column: Field | None = None
    required: bool = False
    if_absent: str | None = None


REPOSITORY_RECORD = (
    JsonField("id", REPOSITORIES["id"], required=True),
    JsonField("name", REPOSITORIES["name"], required=True),
    JsonField("full_name", REPOSITORIES["full_name"], required=True),
    JsonField("description", REPOSITORIES["description"]),
    JsonField("html_url", REPOSITORIES["url"], required=True),
    JsonField("stargazers_count", REPOSITORIES["stars"], required=True),
    JsonField("forks_count", REPOSITORIES["forks"], required=True),
    JsonField("open_issues_count", REPOSITORIES["open_issues"], required=True),
    JsonField("default_branch", REPOSITORIES["default_branch"], required=True),
    JsonField("created_at", REPOSITORIES["created_at"], required=True),
    JsonField("updated_at", REPOSITORIES["updated_at"], required=True),
)

CONTRIBUTOR_RECORD = (
    JsonField("id", CONTRIBUTORS["id"], required=True),
    JsonField("login", CONTRIBUTORS["login"], required=True),
    JsonField("avatar_url", CONTRIBUTORS["avatar_url"]),
    JsonField("html_url", CONTRIBUTORS["profile_url"]),
    JsonField("type", CONTRIBUTORS["type"], if_absent="User"),
)

COMMIT_RECORD = (
    JsonField("sha", COMMITS["sha"], required=True),
    JsonField("author"),
    JsonField("author.login", Field("login", "string")),
    JsonField("commit", required=True),
    JsonField("commit.author"),
    JsonField("commit.author.name", COMMITS["author_name"]),
    JsonField("commit.author.email", COMMITS["author_email"]),
    JsonField("commit.author.date", COMMITS["committed_at"]),
    JsonField("commit.message", COMMITS["message"], if_absent=""),
)

# A language record has no fixed keys: it maps language names to byte counts.
LANGUAGE_RECORD = "map<string, variant>"


def parse_repositories(responses: DataFrame) -> DataFrame:
    """Parse repository records. `id` is set to the requested `repo_id`, overriding the id in the body."""
    parsed = _parse(response_records(responses), REPOSITORY_RECORD)
    return _serialize_all_records(parsed).withColumn("id", col("repo_id"))


def parse_contributors(pages: DataFrame) -> DataFrame:
    """Parse contributor records. Entries without an account get the reason `ANONYMOUS`."""
    elements = page_records(pages, parse=array_elements_with_text)
    records = elements.selectExpr(
        *LOCATION_COLUMNS, "record.value AS record", "record.text"
    )
    return _serialize_all_records(
        _parse(records, CONTRIBUTOR_RECORD, {ANONYMOUS: ["type = 'Anonymous'"]})
    )


def parse_commits(pages: DataFrame, max_commits: int | None = None) -> DataFrame:
    """Parse and flatten the first `max_commits` commit records of each run. `login` is the author's account."""
    return _serialize_malformed_records(
        _parse(page_records(pages, max_commits), COMMIT_RECORD)
    )


def parse_languages(responses: DataFrame) -> DataFrame:
    """Parse language records into a `sizes` array of (language, bytes). One invalid entry rejects the record."""
    bytes_expr = strict_cast("entry.value", LANGUAGES["bytes"].type)
    entry_expr = f"struct(entry.key AS language, {bytes_expr} AS bytes, {has_value('entry.value')} AS is_given)"
    sizes_expr = f"transform(map_entries(cast(record AS {LANGUAGE_RECORD})), entry -> {entry_expr})"
    checks = {
        "bad_value": ["exists(sizes, size -> size.is_given AND size.bytes IS NULL)"],
        "too_long": [
            f"exists(sizes, size -> length(size.language) > {LANGUAGES['language'].max_length})"
        ],
    }
    parsed = response_records(responses).selectExpr(
        *LOCATION_COLUMNS, "record", evaluate_once(sizes=sizes_expr)
    )
    return _serialize_malformed_records(
        parsed.selectExpr("*", f"{_rejection_reason_expr(checks)} AS reason")
    )


def language_sizes(records: DataFrame) -> DataFrame:
    """Explode language records into one row per run and language, with its byte count."""
    return records.selectExpr(*RUN_KEY, "inline(sizes)").drop("is_given")


def filter_valid(records: DataFrame) -> DataFrame:
    """Return the records that passed validation."""
    return records.filter("reason IS NULL").drop("reason", "record")


def filter_rejected(records: DataFrame) -> DataFrame:
    """Return the location, rejection reason and JSON text of the records to quarantine."""
    return records.filter(f"reason != '{ANONYMOUS}'").selectExpr(
        *LOCATION_COLUMNS, "reason", "record"
    )


def record_schema(fields: Sequence[JsonField], parent: str = "") -> str:
    """Build the DDL struct type for a record. Leaf fields stay variants until their JSON type is validated."""
    field_ddls = []
    for field in fields:
        field_parent, _, name = field.path.rpartition(".")
        if field_parent == parent:
            field_ddls.append(
                f"{name}: {'variant' if field.column else record_schema(fields, field.path)}"
            )
    return f"struct<{', '.join(field_ddls)}>"


def _parse(
    records: DataFrame,
    fields: Sequence[JsonField],
    skip_checks: Mapping[str, list[str]] | None = None,
) -> DataFrame:
    column_exprs = {
        field.column.name: _field_value_expr(field) for field in fields if field.column
    }
    reason_expr = _rejection_reason_expr(
        {**(skip_checks or {}), **_build_validation_checks(fields)}
    )
    return (
        records.selectExpr("*", f"try_cast(record AS {record_schema(fields)}) AS json")
        .selectExpr("*", evaluate_once(**column_exprs))
        .selectExpr(*records.columns, *column_exprs, f"{reason_expr} AS reason")
    )


def _field_value_expr(field: JsonField) -> str:
    value_expr = strict_cast(f"json.{field.path}", field.column.type)
    return (
        value_expr
        if field.if_absent is None
        else f"if(json.{field.path} IS NULL, '{field.if_absent}', {value_expr})"
    )


def _build_validation_checks(fields: Sequence[JsonField]) -> dict[str, list[str]]:
    """Build the SQL predicates for each rejection reason. Raw JSON is inspected only if a field parsed to null."""
    checks = {
        "not_object": ["json IS NULL"],
        "missing": [],
        "bad_value": [],
        "too_long": [],
    }
    for field in fields:
        column = field.column
        raw_expr = (
            f"json.{field.path}" if column else f"variant_get(record, '$.{field.path}')"
        )
        parsed_is_null = (
            f"{column.name} IS NULL" if column else f"json.{field.path} IS NULL"
        )
        if field.required:
            nullable = column is not None and not column.required
            checks["missing"].append(
                f"{raw_expr} IS NULL"
                if nullable
                else f"{parsed_is_null} AND NOT {has_value(raw_expr)}"
            )
        checks["bad_value"].append(f"{parsed_is_null} AND {has_value(raw_expr)}")
        if column and column.max_length:
            checks["too_long"].append(f"length({column.name}) > {column.max_length}")
    return checks


def _rejection_reason_expr(checks: Mapping[str, list[str]]) -> str:
    when_clauses = " ".join(
        f"WHEN {' OR '.join(predicates)} THEN '{reason}'"
        for reason, predicates in checks.items()
    )
    return f"CASE {when_clauses} END"


def _serialize_all_records(records: DataFrame) -> DataFrame:
    """Keep the JSON text of every record, for kinds whose valid records may still be rejected as conflicts."""
    return records.withColumn("record", col("text")).drop("text")


def _serialize_malformed_records(records: DataFrame) -> DataFrame:
    return records.withColumn(
        "record", expr("if(reason IS NULL, NULL, to_json(record))")
    )
