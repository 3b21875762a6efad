"""Tests for record parsing: field extraction and rejection reasons. The invalid records are synthetic."""

from commitlake import open_tables
from commitlake.ingest import records
from commitlake.operators.joins import fits_broadcast
from commitlake.sources.scratch import materialize
from tests.samples import commit_json, repository_json, response
from tests.support import at, collect_sorted_rows, get_data_folder, settings, table


def parse_page_elements(spark, parser, elements, *columns):
    parsed_df = parser(table(spark, "commit_pages", [response(elements)]))
    return [
        values[0] if len(values) == 1 else tuple(values)
        for _, *values in collect_sorted_rows(parsed_df.select("pos", *columns))
    ]


def get_rejection_reasons(spark, parser, bodies):
    responses = [response(body, repo_id=index) for index, body in enumerate(bodies)]
    return [
        reason
        for _, reason in collect_sorted_rows(
            parser(table(spark, "repo_responses", responses)).select(
                "repo_id", "reason"
            )
        )
    ]


def test_defaults_apply_to_missing_keys_but_not_explicit_nulls(spark):
    accounts = [
        {"id": 20, "login": "x"},
        {"id": 21, "login": "y", "type": None},
        {"type": "Anonymous"},
    ]
    assert parse_page_elements(
        spark, records.parse_contributors, accounts, "type", "reason"
    ) == [
        ("User", None),
        (None, None),
        ("Anonymous", records.ANONYMOUS),
    ]
    commits = [
        {"sha": "d1", "author": None, "commit": {}},
        {"sha": "d2", "commit": {"author": None, "message": None}},
    ]
    assert parse_page_elements(
        spark,
        records.parse_commits,
        commits,
        "message",
        "login",
        "committed_at",
        "reason",
    ) == [
        ("", None, None, None),
        (None, None, None, None),
    ]


def test_timestamp_requires_time_zone_and_valid_date(spark):
    valid = {
        "2024-01-31T23:30:00-05:00": "2024-02-01 04:30",
        "2024-01-31T23:30:00+0530": "2024-01-31 18:00",
        "2024-01-31T23:30:00.123456Z": "2024-01-31 23:30:00.123456",
        "2024-01-31T23:30:00,5Z": "2024-01-31 23:30:00.5",
        "2024-01-31T23:30Z": "2024-01-31 23:30",
        "20240101T000000Z": "2024-01-01",
        "20240131T2330-0500": "2024-02-01 04:30",
    }
    invalid = [
        "2024-01-31T23:30:00",
        "2024-01-31",
        "2024-02-30T00:00:00Z",
        "2024-01-31T23:30:00Z\n",
        "",
        1706743800,
    ]
    commits = [commit_json("sha", date=date) for date in [*valid, *invalid]]
    expected = [(at(timestamp), None) for timestamp in valid.values()] + [
        (None, "bad_value")
    ] * len(invalid)
    assert (
        parse_page_elements(
            spark, records.parse_commits, commits, "committed_at", "reason"
        )
        == expected
    )


def test_commit_reports_first_matching_rejection_reason(spark):
    cases = [
        (None, "not_object"),
        ('{"sha": "s", "commit": {}}', "not_object"),
        ({"sha": 5}, "missing"),
        ({"sha": None, "commit": {}}, "missing"),
        ({"SHA": "s", "commit": {}}, "missing"),
        ({"sha": "s", "commit": None}, "missing"),
        ({"sha": 5, "commit": {}}, "bad_value"),
        ({"sha": "s", "commit": ""}, "bad_value"),
        ({"sha": "s" * 41, "commit": {"message": {}}}, "bad_value"),
        ({"sha": "s", "commit": {"author": []}}, "bad_value"),
        ({"sha": "s", "commit": {}, "author": {"login": True}}, "bad_value"),
        ({"sha": "s" * 41, "commit": {}}, "too_long"),
        (
            {
                "sha": "😀" * 40,
                "commit": {"committer": 5},
                "author": {"login": "l" * 300},
            },
            None,
        ),
    ]
    elements, reasons = zip(*cases)
    assert parse_page_elements(
        spark, records.parse_commits, elements, "reason"
    ) == list(reasons)


def test_duplicate_json_keys_use_last_value(spark):
    body = r'[{"sha": 1, "sha": "last", "commit": {"message": "m"}, "commit": {}}]'
    assert parse_page_elements(
        spark, records.parse_commits, body, "sha", "message", "reason"
    ) == [("last", "", None)]


def test_repository_requires_all_keys_but_allows_nullable_values(spark):
    without_url = {
        key: value for key, value in repository_json().items() if key != "html_url"
    }
    cases = [
        (repository_json(html_url=None, stars=None, created_at=None), None),
        (repository_json(stars=2**31 - 1), None),
        (without_url, "missing"),
        (repository_json(name=None), "missing"),
        (repository_json(stars=2**31), "bad_value"),
        (repository_json(stars="5"), "bad_value"),
        (repository_json(stars=1.5), "bad_value"),
        (repository_json(default_branch="b" * 101), "too_long"),
    ]
    bodies, reasons = zip(*cases)
    assert get_rejection_reasons(spark, records.parse_repositories, bodies) == list(
        reasons
    )


def test_rejects_record_with_any_invalid_language(spark):
    cases = [
        ({"C": 2**63 - 1, "a.b": None}, None),
        ('{"C": "many", "C": 1}', None),
        ({}, None),
        ({"C": 1, "D": "2"}, "bad_value"),
        ({"C": 2**63}, "bad_value"),
        ({"C": 1, "L" * 101: 1}, "too_long"),
    ]
    bodies, reasons = zip(*cases)
    assert get_rejection_reasons(spark, records.parse_languages, bodies) == list(
        reasons
    )


def test_parsed_key_size_is_not_severely_underestimated_for_broadcast(spark):
    shas = materialize(
        records.parse_commits(
            open_tables(spark, get_data_folder("0.01"))["commit_pages"]
        )
    ).select("sha")
    with settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": str(shas.count() * 40 // 4)}
    ):
        assert not fits_broadcast(shas)
