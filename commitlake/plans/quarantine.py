"""Store rejected input records and their rejection reasons in the `quarantine/<kind>` tables."""

from functools import partial

from pyspark.sql import DataFrame

from commitlake.ingest import records
from commitlake.ingest.clashes import checked_contributors, checked_repositories
from commitlake.operators.joins import filter_new_rows, union_all
from commitlake.schema import RESPONSES, Responses
from commitlake.session import run_concurrently
from commitlake.sources.store import TableStore, Update


def quarantine_records(update: Update, kind: str, parsed_df: DataFrame) -> None:
    """Quarantine parsed records that are malformed or conflicting."""
    _append_to_quarantine(
        update, kind, records.filter_rejected(parsed_df), records.LOCATION_COLUMNS
    )


def quarantine_feed_rows(update: Update, validated_df: DataFrame) -> None:
    """Quarantine commit feed rows that failed validation."""
    _append_to_quarantine(
        update,
        "commit_feed",
        validated_df.filter("reason IS NOT NULL").distinct(),
        ["feed_id"],
    )


def quarantine_bad_records(warehouse: TableStore, responses: Responses) -> None:
    """Validate all landed records, with no commit limit, and quarantine invalid ones without loading the rest."""
    validators = {
        "repositories": lambda df: checked_repositories(df, warehouse["repositories"]),
        "contributors": lambda df: checked_contributors(df, warehouse["contributors"]),
        "commits": records.parse_commits,
        "languages": records.parse_languages,
    }
    with warehouse.update() as update:

        def validate_and_quarantine(kind: str) -> None:
            quarantine_records(update, kind, validators[kind](responses[kind]))

        run_concurrently(
            update.spark,
            *(partial(validate_and_quarantine, kind) for kind in responses),
        )


def read_quarantined_records(warehouse: TableStore) -> DataFrame:
    """Return all quarantined JSON records with a `kind` column."""
    tables = warehouse.current()
    kinds = [kind for kind in RESPONSES if f"quarantine/{kind}" in tables]
    return union_all(
        tables[f"quarantine/{kind}"].selectExpr(f"'{kind}' AS kind", "*")
        for kind in kinds
    )


def _append_to_quarantine(
    update: Update, kind: str, df: DataFrame, key: list[str]
) -> None:
    table = f"quarantine/{kind}"
    new_df = (
        filter_new_rows(df, update[table], key).select(df.columns)
        if table in update
        else df
    )
    update.append(table, new_df)
