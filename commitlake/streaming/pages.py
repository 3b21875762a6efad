"""Buffer each run's out-of-order commit pages and release them in page order."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr
from pyspark.sql.streaming import DataStreamWriter

from commitlake.functions.variants import array_elements_with_text, evaluate_once
from commitlake.ingest.paging import PAGE_SIZE, mark_accepted, unpack_pages
from commitlake.operators.joins import join_aggregate, semi_join_batch, union_all
from commitlake.operators.ordered import max_so_far
from commitlake.schema import PAGE_KEY, RUN_KEY
from commitlake.session import run_concurrently
from commitlake.sources.scratch import materialize
from commitlake.sources.store import TableStore, Update
from commitlake.streaming.backlog import Backlog
from commitlake.streaming.sink import into_store

RELEASED_PAGES = "released_pages"
RELEASED_RECORDS = "released_records"
WAITING_PAGES = "waiting_pages"
# Tracks the last releasable page (`last_page`) of runs that have a failed or partial page.
ENDED_RUNS = "ended_runs"


def stream_commit_pages(
    pages_df: DataFrame, store: TableStore, checkpoint: str
) -> DataStreamWriter:
    """Release each accepted page and its records once all earlier pages of its run have arrived.

    Pending pages are tracked in the `waiting_pages` table while they can still be released. They are
    dropped if an earlier page turns out to have failed or to hold fewer than `PAGE_SIZE` records.
    """
    return into_store(pages_df, store, checkpoint, _release_pages)


def _release_pages(update: Update, landed: DataFrame) -> None:
    elements_expr = evaluate_once(
        body=f"if(status = 200, {array_elements_with_text('body')}.text, NULL)"
    )
    parsed_df = (
        landed.filter("page >= 1")
        .dropDuplicates(PAGE_KEY)
        .selectExpr(*PAGE_KEY, "landed_at", elements_expr)
    )
    backlog = Backlog(
        update,
        WAITING_PAGES,
        parsed_df.selectExpr("*", "array_size(body) AS records"),
        PAGE_KEY,
    )

    terminal_pages_df = backlog.ledger.filter(
        f"records IS NULL OR records < {PAGE_SIZE}"
    )
    marked_df = mark_accepted(
        _get_known_pages(update, backlog.ledger), released_at=max_so_far("landed_at")
    )
    unreleased_df, _ = run_concurrently(
        update.spark,
        lambda: materialize(marked_df.filter("NOT is_out")),
        lambda: update.append(
            ENDED_RUNS,
            terminal_pages_df.selectExpr(
                *RUN_KEY, "nvl2(records, page, page - 1) AS last_page"
            ),
        ),
    )
    accepted_df = unreleased_df.filter("accepted")
    pending_df = unreleased_df.filter("NOT accepted")
    released_df = accepted_df.select(
        *PAGE_KEY, "records", expr("int(records_before)"), "released_at"
    )
    records_df = unpack_pages(
        backlog.bodies(accepted_df)
        .selectExpr(*PAGE_KEY, "body AS elements")
        .join(released_df, PAGE_KEY)
    )
    last_pages_df = (
        semi_join_batch(update[ENDED_RUNS], pending_df, RUN_KEY)
        .groupBy(RUN_KEY)
        .agg(F.min("last_page").alias("last_page"))
    )
    run_concurrently(
        update.spark,
        lambda: update.append(RELEASED_PAGES, released_df),
        lambda: update.append(RELEASED_RECORDS, records_df),
        lambda: backlog.keep(
            join_aggregate(pending_df, last_pages_df, RUN_KEY, "left").filter(
                "page <= nvl(last_page, page)"
            )
        ),
    )


def _get_known_pages(update: Update, backlog_df: DataFrame) -> DataFrame:
    """Combine backlog pages with the already released pages of the same runs, flagging the latter with `is_out`."""
    page_dfs = [backlog_df.selectExpr("*", "false AS is_out")]
    if RELEASED_PAGES in update:
        released_df = semi_join_batch(update[RELEASED_PAGES], backlog_df, RUN_KEY)
        page_dfs.append(
            released_df.selectExpr(
                *PAGE_KEY, "records", "released_at AS landed_at", "true AS is_out"
            )
        )
    agg_exprs = [
        "max(landed_at) AS landed_at",
        "max(batch) AS batch",
        "bool_or(is_out) AS is_out",
    ]
    return union_all(page_dfs).groupBy(*PAGE_KEY, "records").agg(*map(expr, agg_exprs))
