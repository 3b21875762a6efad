"""Tests for pagination stop conditions. The malformed response bodies are synthetic."""

import json

import pytest

from commitlake.functions.variants import array_elements_with_text
from commitlake.ingest import paging
from commitlake.sources.landing import land_responses, read_landing
from tests.samples import response
from tests.support import LARGE_TABLE_SETTINGS, at, collect_sorted_rows, settings, table

FULL_PAGE = [0] * 100
MALFORMED_BODIES = [
    None,
    "",
    "null",
    "<html>",
    "[0, 0",
    "{}",
    "[0] tail",
    "[0],[0]",
    "[0]]",
    "['0']",
    "[NaN]",
    '"[0]"',
]


def full_pages(first, last):
    return dict.fromkeys(range(first, last + 1), FULL_PAGE)


# One case per run: ({page number: body or HTTP error status}, expected record count, expected stop reason).
PAGINATION_CASES = [
    ({1: FULL_PAGE, 2: [0] * 40, 3: FULL_PAGE}, 140, "complete"),
    ({1: FULL_PAGE, 2: [], 3: FULL_PAGE}, 100, "complete"),
    ({1: [0] * 150, 2: [None]}, 151, "complete"),
    ({-1: FULL_PAGE, 0: [0], 1: [0, 0]}, 2, "complete"),
    ({1: FULL_PAGE, 3: FULL_PAGE}, 100, "missing_page"),
    ({2: FULL_PAGE}, 0, "missing_page"),
    ({1: FULL_PAGE, 2: 502, 3: FULL_PAGE}, 100, "http_error"),
    *(
        ({1: FULL_PAGE, 2: body, 3: FULL_PAGE}, 100, "bad_body")
        for body in MALFORMED_BODIES
    ),
    # Runs that span multiple blocks of pages.
    (full_pages(1, 70) | {3: [0] * 101, 71: [0]}, 7002, "complete"),
    (full_pages(1, 31) | full_pages(33, 70), 3100, "missing_page"),
    (full_pages(1, 32) | full_pages(65, 100), 3200, "missing_page"),
    (full_pages(1, 70) | {64: [0]}, 6301, "complete"),
    (full_pages(33, 70), 0, "missing_page"),
]


@pytest.fixture(scope="module")
def pages(spark):
    responses = [
        (
            response(FULL_PAGE, page, repo_id, status=body)
            if isinstance(body, int)
            else response(body, page, repo_id)
        )
        for repo_id, (bodies, _, _) in enumerate(PAGINATION_CASES)
        for page, body in bodies.items()
    ]
    return table(spark, "commit_pages", responses + responses[::3])


@pytest.mark.parametrize("limit", [None, 0, 120, 5000])
def test_records_are_numbered_sequentially_across_accepted_pages(pages, limit):
    expected = [
        (repo_id, seq)
        for repo_id, (_, count, _) in enumerate(PAGINATION_CASES)
        for seq in range(1, count + 1)[:limit]
    ]
    assert (
        collect_sorted_rows(paging.page_records(pages, limit), "repo_id", "seq")
        == expected
    )


@pytest.mark.parametrize("pages_per_slice", [paging.PAGES_PER_SLICE, 3])
def test_reports_stop_reason_for_every_run(spark, pages, monkeypatch, pages_per_slice):
    monkeypatch.setattr(paging, "PAGES_PER_SLICE", pages_per_slice)
    with settings(spark, LARGE_TABLE_SETTINGS):
        summaries = collect_sorted_rows(
            paging.summarize_pagination(paging.page_sizes(pages)),
            "repo_id",
            "records",
            "stop_reason",
        )
    assert summaries == [
        (repo_id, count, reason)
        for repo_id, (_, count, reason) in enumerate(PAGINATION_CASES)
    ]


def test_preserves_json_for_every_element_type(spark):
    elements = [{"a": [1, {"b": 'é\n"'}]}, '{"a": 1}', "7", 7, 1.5, None, True, []]
    page = table(spark, "commit_pages", [response(json.dumps(elements, indent=2))])
    records = paging.page_records(page, parse=array_elements_with_text)
    assert [
        json.loads(text)
        for _, text in collect_sorted_rows(records.select("pos", "record.text"))
    ] == elements


def test_unpaginated_response_must_be_a_single_valid_json_object(spark):
    bodies = [
        ' {"a": 1}\n',
        "{}",
        '{"a": 1} tail',
        "{},{}",
        "{}],[",
        '{"a":',
        "[{}]",
        "null",
        "",
        None,
    ]
    responses = [response(body, repo_id=index) for index, body in enumerate(bodies)]
    responses_df = table(
        spark,
        "repo_responses",
        [*responses, *responses, response("{}", repo_id=99, status=404)],
    )
    assert collect_sorted_rows(
        paging.response_records(responses_df).select("repo_id")
    ) == [(0,), (1,)]


def test_arbitrary_bodies_round_trip_through_landing_zone(spark, tmp_path):
    bodies = [*MALFORMED_BODIES, "[\r\n 1\n]", "\\u12 \x00   😀"]
    pages = table(
        spark,
        "commit_pages",
        [response(body, page) for page, body in enumerate(bodies)],
    )
    land_responses(spark, {"commits": pages}, str(tmp_path))
    assert collect_sorted_rows(
        read_landing(spark, str(tmp_path), "commits")["commits"]
    ) == collect_sorted_rows(pages)


def test_read_landing_accepts_variable_timestamp_precision(spark, tmp_path):
    record = {
        "repo_id": 7,
        "run_at": "2025-08-01T06:00:00Z",
        "status": 200,
        "landed_at": "2025-08-01T08:00:09.5+02:00",
    }
    (tmp_path / "languages").mkdir()
    (tmp_path / "languages" / "fetched.txt").write_text(json.dumps(record))
    landing_df = read_landing(spark, str(tmp_path), "languages")["languages"]
    assert collect_sorted_rows(landing_df) == [
        (7, at("2025-08-01 06:00"), 200, None, at("2025-08-01 06:00:09.5"))
    ]
