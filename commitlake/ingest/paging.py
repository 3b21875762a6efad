"""Validate the pagination of landed pages and extract their records.

A run's pages are numbered from 1. Pagination stops at a page that is missing, failed or is not a
complete JSON array, and after a partial page. Pages up to that point are *accepted*. Later pages
are ignored because the history may have changed between requests.

`run` lists the key columns that identify one page sequence. It includes `kind` when a DataFrame
holds pages of several kinds.
"""

import math
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from commitlake.functions.variants import array_elements, evaluate_once, is_object
from commitlake.operators.ordered import (
    RunningAggregate,
    with_running_columns,
    sum_before,
)
from commitlake.schema import RUN_KEY

PAGE_SIZE = 100
# Default limit on commit records per run. Jobs can override it.
MAX_COMMITS = 1000
# Per-run limits on how many page bodies (block) and page sizes (slice) a task holds at once.
PAGES_PER_BLOCK = 32
PAGES_PER_SLICE = 16384

# The number of elements on a landed page; null unless it has status 200 and is a JSON array.
PAGE_RECORDS = f"if(status = 200, array_size({array_elements('body')}), NULL)"

# Each join would push down a different part of this predicate. Applying it up front keeps the
# scans identical, so the joins reuse one shuffle instead of reading the bodies again.
_PAGE_KEY_NOT_NULL = "repo_id IS NOT NULL AND run_at IS NOT NULL AND page IS NOT NULL"


def page_sizes(pages: DataFrame, run: Sequence[str] = RUN_KEY) -> DataFrame:
    """Return one row per distinct landed page, with its `status` and record count (`records`).

    Records are counted in the scan stage, so the bodies are never shuffled.
    """
    return (
        pages.filter(_PAGE_KEY_NOT_NULL)
        .selectExpr(*run, "page", "status", evaluate_once(records=PAGE_RECORDS))
        .distinct()
    )


def mark_accepted(
    sizes: DataFrame, run: Sequence[str] = RUN_KEY, **running_aggs: RunningAggregate
) -> DataFrame:
    """Add `records_before`, `accepted` and any `running_aggs` columns to distinct pages with a `records` count."""
    with_totals = with_running_columns(
        sizes.selectExpr(
            "*", f"nvl(page div {PAGES_PER_SLICE}, 0) AS slice"
        ).repartition(*run, "slice"),
        run,
        ["page"],
        records_before=sum_before("if(page >= 1, records, 0)"),
        full_before=sum_before(f"int(page >= 1 AND records >= {PAGE_SIZE})"),
        **running_aggs,
    )
    return with_totals.selectExpr(
        *sizes.columns,
        *running_aggs,
        "records_before",
        "records IS NOT NULL AND full_before + 1 = page AS accepted",
    )


def summarize_pagination(sizes: DataFrame, run: Sequence[str] = RUN_KEY) -> DataFrame:
    """Summarize each run with a landed page: accepted pages and records, unused pages and stop reason.

    `stop_reason` is `complete` after a partial page. Otherwise it describes what is wrong
    with the next page: `missing_page`, `http_error` or `bad_body`.
    """
    unused_page_expr = "if(accepted OR page < 1, NULL, page)"
    stop_reason_expr = f"""
        CASE WHEN bool_or(accepted AND records < {PAGE_SIZE}) THEN 'complete'
             WHEN min({unused_page_expr}) IS DISTINCT FROM count_if(accepted) + 1 THEN 'missing_page'
             WHEN min_by(status, {unused_page_expr}) != 200 THEN 'http_error'
             ELSE 'bad_body'
        END
    """
    return (
        mark_accepted(sizes, run)
        .groupBy(*run)
        .agg(
            expr("int(count_if(accepted)) AS accepted_pages"),
            expr("sum(if(accepted, records, 0)) AS records"),
            expr("int(count_if(NOT accepted)) AS unused_pages"),
            expr(f"{stop_reason_expr} AS stop_reason"),
        )
    )


def filter_pages_within_limit(pages: DataFrame, limit: int | None) -> DataFrame:
    """Keep the pages that can contain their run's first `limit` records, or all pages if `limit` is None."""
    return (
        pages
        if limit is None
        else pages.filter(f"page <= {math.ceil(limit / PAGE_SIZE)}")
    )


def page_records(
    pages: DataFrame,
    limit: int | None = None,
    run: Sequence[str] = RUN_KEY,
    parse: Callable[[str], str] = array_elements,
) -> DataFrame:
    """Parse accepted pages with `parse` and explode them into one row per `record`.

    `pos` is the 0-based position on the page, and `seq` the 1-based position within the run. With a
    `limit`, only the first `limit` records of each run are returned, and later pages are not read.

    Bodies are shuffled once, into blocks of consecutive pages, with map-side deduplication.
    Most runs fit into one block and are parsed once. Only a block that is followed by another
    is parsed a second time, to determine whether pagination reaches the next block.
    """
    block_key = [*run, "block"]
    ok_pages = filter_pages_within_limit(pages, limit).filter(
        f"{_PAGE_KEY_NOT_NULL} AND status = 200 AND page >= 1"
    )
    ok_pages = ok_pages.selectExpr(
        "*", f"nvl((page - 1) div {PAGES_PER_BLOCK}, 0) AS block"
    )
    blocks = ok_pages.groupBy(block_key).agg(
        expr("collect_set(struct(page, body)) AS pages")
    )
    if limit is not None and limit <= PAGES_PER_BLOCK * PAGE_SIZE:
        reachable_blocks = blocks.selectExpr("*", "0 AS before_block")
    else:
        reachable_blocks = blocks.join(
            _find_reachable_later_blocks(blocks, ok_pages, run), block_key, "left"
        )
        reachable_blocks = reachable_blocks.filter(
            "block = 0 OR before_block IS NOT NULL"
        )

    bodies = reachable_blocks.selectExpr(*block_key, "before_block", "inline(pages)")
    with_totals = with_running_columns(
        bodies.selectExpr(
            *block_key, "page", "before_block", f"{parse('body')} AS elements"
        ),
        block_key,
        ["page"],
        within_block=sum_before("array_size(elements)"),
        full_before=sum_before(f"int(array_size(elements) >= {PAGE_SIZE})"),
    )
    accepted_pages = with_totals.filter(f"full_before = (page - 1) % {PAGES_PER_BLOCK}")
    records = unpack_pages(
        accepted_pages.selectExpr(
            "*", "nvl(before_block, 0) + within_block AS records_before"
        ),
        run,
    )
    return records if limit is None else records.filter(f"seq <= {limit:d}")


def _find_reachable_later_blocks(
    blocks: DataFrame, ok_pages: DataFrame, run: Sequence[str]
) -> DataFrame:
    """Return the blocks after the first that pagination reaches, with their record offset as `before_block`."""
    blocks_with_successor = (
        ok_pages.filter(f"page > {PAGES_PER_BLOCK}")
        .selectExpr(*run, "block - 1 AS block")
        .distinct()
    )
    sizes = (
        blocks.join(blocks_with_successor, [*run, "block"])
        .selectExpr(*run, "block", "inline(pages)")
        .selectExpr(
            *run,
            "block",
            evaluate_once(records=f"array_size({array_elements('body')})"),
        )
    )
    # Blocks follow the same rule as pages: pagination continues only past a completely full one.
    full_blocks = (
        sizes.filter(f"records >= {PAGE_SIZE}")
        .groupBy(*run, "block")
        .agg(expr("count(*) AS full_pages"), expr("sum(records) AS records"))
        .filter(f"full_pages = {PAGES_PER_BLOCK}")
        .selectExpr(*run, "block + 1 AS page", "records")
    )
    accepted_blocks = mark_accepted(full_blocks, run).filter("accepted")
    return accepted_blocks.selectExpr(
        *run, "page AS block", "records_before + records AS before_block"
    )


def unpack_pages(pages: DataFrame, run: Sequence[str] = RUN_KEY) -> DataFrame:
    """Explode distinct pages into records. Requires the parsed `elements` and `records_before` columns."""
    elements = pages.selectExpr(
        *run, "page", "records_before", "posexplode(elements) AS (pos, record)"
    )
    return elements.selectExpr(
        *run, "page", "pos", "records_before + pos + 1 AS seq", "record"
    )


def response_records(responses: DataFrame) -> DataFrame:
    """Return the `record` and raw `text` of each unpaginated HTTP 200 response that is a complete JSON object."""
    return (
        responses.filter("status = 200")
        .select(*RUN_KEY, "body")
        .dropDuplicates(RUN_KEY)
        .selectExpr("*", evaluate_once(found=array_elements("concat('[', body, ']')")))
        .filter(f"array_size(found) = 1 AND {is_object('get(found, 0)')}")
        .selectExpr(
            *RUN_KEY, "1 AS page", "0 AS pos", "get(found, 0) AS record", "body AS text"
        )
    )
