"""Warehouse maintenance: full table overwrites and row deletes."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from commitlake.plans.derived import SUMMARY, invalidate_commit_counts
from commitlake.schema import WAREHOUSE_TABLES, Tables
from commitlake.sources.scratch import materialize
from commitlake.sources.store import Update
from commitlake.sources.warehouse import Warehouse, replace_tables

# Tables that a repository delete cascades to.
REPOSITORY_CHILD_TABLES = tuple(
    table.name
    for table in WAREHOUSE_TABLES.values()
    if any(field.references == "repositories" for field in table.fields)
)


def overwrite_tables(warehouse: Warehouse, tables: Tables) -> None:
    """Overwrite the warehouse tables with the given ones, using a file layout optimized for lookups."""
    with warehouse.update() as update:
        _rewrite_tables(
            update, {name: tables[name] for name in WAREHOUSE_TABLES if name in tables}
        )


def get_requested_repo_ids(repositories: DataFrame, requests: DataFrame) -> DataFrame:
    """Return the distinct existing ids in `requests.repo_id`, materialized so a small result is broadcast."""
    return materialize(
        repositories.selectExpr("id AS repo_id").join(
            requests.select("repo_id").distinct(), "repo_id"
        )
    )


def delete_repositories(warehouse: Warehouse, requests: DataFrame) -> None:
    """Delete the repositories in `requests.repo_id`, cascading to their commits, languages and log rows.

    Contributors and the summary are not updated; `audit.drift.summary_drift` reports the resulting drift.
    """
    with warehouse.update() as update:
        repositories = update["repositories"]
        delete_ids_df = get_requested_repo_ids(repositories, requests)
        filtered_tables = {
            name: _exclude_ids(update[name], "repo_id", delete_ids_df)
            for name in REPOSITORY_CHILD_TABLES
        }
        _rewrite_tables(
            update,
            filtered_tables
            | {"repositories": _exclude_ids(repositories, "id", delete_ids_df)},
        )


def delete_contributors(warehouse: Warehouse, requests: DataFrame) -> DataFrame:
    """Delete the contributors in `requests.contributor_id` and set their commits' contributor_id to null.

    Returns the `outcome` for each id: `unknown`, `refused` if the summary still references it, or
    `deleted`. The outcomes are also appended to the `contributor_deletions` table.
    """
    with warehouse.update() as update:
        contributors = update["contributors"]
        commits = update["commits"]
        existing_ids_df = contributors.selectExpr("id AS contributor_id")
        referenced_ids_df = (
            update[SUMMARY].select("contributor_id")
            if SUMMARY in update
            else existing_ids_df.limit(0)
        )
        outcomes_df = update.append(
            "contributor_deletions",
            requests.select("contributor_id")
            .dropna()
            .distinct()
            .join(
                existing_ids_df.selectExpr("*", "'deleted' AS if_free"),
                "contributor_id",
                "left",
            )
            .join(
                referenced_ids_df.selectExpr("*", "'refused' AS if_held"),
                "contributor_id",
                "left",
            )
            .selectExpr(
                "contributor_id",
                "nvl2(if_free, nvl(if_held, if_free), 'unknown') AS outcome",
            ),
        )
        delete_ids_df = outcomes_df.filter("outcome = 'deleted'").selectExpr(
            "contributor_id AS deleted_id"
        )
        updated_commits_df = (
            commits.join(delete_ids_df, expr("contributor_id = deleted_id"), "left")
            .withColumn("contributor_id", expr("nullif(contributor_id, deleted_id)"))
            .drop("deleted_id")
        )
        _rewrite_tables(
            update,
            {
                "contributors": _exclude_ids(contributors, "id", delete_ids_df),
                "commits": updated_commits_df,
            },
        )
    return outcomes_df


def _exclude_ids(df: DataFrame, id_column: str, ids_df: DataFrame) -> DataFrame:
    return df.join(ids_df.toDF(id_column), id_column, "left_anti").select(df.columns)


def _rewrite_tables(update: Update, tables: Tables) -> None:
    replace_tables(update, tables)
    invalidate_commit_counts(update)
