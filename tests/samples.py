"""Sample rows and API responses. All names, email addresses and malformed bodies are synthetic test data."""

import json
import random
from datetime import timedelta

from commitlake.schema import RESPONSES
from tests.support import at, table

RUN_1 = at("2025-08-01")
RUN_2 = at("2025-09-01")
RUN_3 = at("2025-11-01")
SYNCED_AT = at("2025-01-01")


def repository(repo_id, full_name, stars=0, forks=0, open_issues=0, **overrides):
    counters = {"stars": stars, "forks": forks, "open_issues": open_issues}
    return (
        {
            "id": repo_id,
            "name": "name",
            "full_name": full_name,
            "last_synced_at": SYNCED_AT,
        }
        | counters
        | overrides
    )


def contributor(contributor_id, login, account_type="User", **overrides):
    return {
        "id": contributor_id,
        "login": login,
        "type": account_type,
        "avatar_url": "face",
    } | overrides


def commit(sha, repo_id, contributor_id, when=None, **overrides):
    committed_at = at(when) if isinstance(when, str) else when
    return {
        "sha": sha,
        "repo_id": repo_id,
        "contributor_id": contributor_id,
        "committed_at": committed_at,
    } | overrides


def languages(*rows):
    return [
        dict(zip(("id", "repo_id", "language", "bytes"), (row_id, *row)))
        for row_id, row in enumerate(rows, 1)
    ]


def feed_row(
    feed_id,
    sha,
    repo_id=1,
    contributor_id=None,
    when=None,
    received_at=RUN_1,
    **overrides,
):
    return commit(
        sha,
        repo_id,
        contributor_id,
        when,
        feed_id=feed_id,
        received_at=received_at,
        **overrides,
    )


def response(body, page=1, repo_id=1, run_at=RUN_1, status=200, landed_at=None):
    """Build a landing table row. The body is serialized as JSON unless it is a string or None."""
    text = body if body is None or isinstance(body, str) else json.dumps(body)
    page_key = {"repo_id": repo_id, "run_at": run_at, "page": page}
    return page_key | {"status": status, "body": text, "landed_at": landed_at or run_at}


def repository_json(repo_id=1, full_name="acme/core", stars=1, **overrides):
    return {
        "id": repo_id,
        "name": full_name.rpartition("/")[2],
        "full_name": full_name,
        "html_url": f"https://code.example/{full_name}",
        "stargazers_count": stars,
        "forks_count": 2,
        "open_issues_count": 3,
        "default_branch": "main",
        "created_at": "2020-01-01T00:00:00Z",
        "updated_at": "2025-01-01T00:00:00Z",
    } | overrides


def commit_json(sha, login=None, date="2025-07-01T00:00:00Z", message="change"):
    author = {"name": "A. Uthor", "email": "author@mail.example", "date": date}
    return {
        "sha": sha,
        "author": {"login": login},
        "commit": {"message": message, "author": author},
    }


def full_page(prefix, size=100):
    return [commit_json(f"{prefix}-{i}") for i in range(size)]


def run(
    repo_id, run_at, repo=None, accounts=(), commits=(), lang_bytes=None, landed_at=None
):
    """Build the four responses of one sync run, keyed by response type."""
    bodies = [
        repo or repository_json(repo_id, f"acme/r{repo_id}"),
        list(accounts),
        list(commits),
        lang_bytes or {},
    ]
    return {
        kind: [response(body, 1, repo_id, run_at, landed_at=landed_at)]
        for kind, body in zip(RESPONSES, bodies)
    }


def make_response_tables(*runs):
    return {
        RESPONSES[kind].name: [
            row for sync_run in runs for row in sync_run.get(kind, [])
        ]
        for kind in RESPONSES
    }


def make_response_dfs(spark, *runs):
    """Return the responses of the given runs as DataFrames, keyed by response type."""
    return {
        kind: table(spark, *entry)
        for kind, entry in zip(RESPONSES, make_response_tables(*runs).items())
    }


# A warehouse small enough to compute every expected result by hand.
EXAMPLE_TABLES = {
    "repositories": [
        repository(1, "acme/core", 1234567, 1000, 0),
        repository(2, "acme/docs", 5, 0, None),
        repository(3, "acme/empty"),
    ],
    "contributors": [
        contributor(10, "Ann"),
        contributor(11, "ann-b"),
        contributor(12, "ci[bot]", "Bot"),
        contributor(13, "idle"),
    ],
    "languages": languages(
        (1, "PHP", 15000), (1, "Shell", 201), (2, "PHP", 4799), (2, "Other", None)
    ),
    "commits": [
        commit("a1", 1, 10, "2024-01-01 00:00:00"),
        commit("a2", 1, 10, "2024-01-31 23:59:59"),
        commit("a3", 2, 10, "2024-03-15 12:00:00"),
        commit("a4", 1, 10),
        commit("b1", 1, 11, "2024-12-31 00:00:00"),
        commit("b2", 2, 11, "2024-12-31 00:00:01"),
        commit("c1", 1, 12),
        commit("n1", 1, None, "2024-02-01 04:30:00"),
        commit("n2", 2, None, "2024-03-20 08:00:00"),
    ],
    "sync_log": [
        {
            "id": 1,
            "repo_id": 1,
            "synced_at": SYNCED_AT,
            "commits_fetched": 6,
            "contributors_fetched": 3,
        }
    ],
}

_REPO_IDS = [-7, 0, 1, 2, 3, 2**40, 98, 99]
_ACCOUNT_IDS = [-3, 0, 1, 2, 5, 10, 2**41, 77, 78]
_LOGINS = [
    "",
    "ana-o",
    "Ana-O",
    "a_o",
    "Zoë",
    "😀bot",
    "ｚ wide",
    "newcomer",
    " padded ",
]
_LANGUAGES = ["C", "c", "C++", "a.b", "x,y", "Étoile", ""]
_EMAILS = [
    None,
    "",
    "  ",
    "one@mail.example",
    " ONE@mail.example ",
    *(f"{letter}@mail.example" for letter in "pqrstÜ"),
]
_TEXTS = [None, "", " ", 'a "quote", a \\ and a\nbreak', "修正 😀", "null", "{}"]
_TIMESTAMPS = [
    None,
    at("1969-12-31 23:59:59.5"),
    at("2038-01-19"),
    at("2024-01-01"),
    at("2024-12-31"),
]
_BAD_BODIES = [None, "", "<html>", "[{", "null", "[] []", '{"message": "busy"}', '"[]"']
_BAD_VALUES = [None, 7, "7", 1.5, True, [], {"login": 3}, "x" * 600, 2**70]


def make_edge_case_tables(seed=7):
    """Generate every table with unknown IDs, extreme values, nulls, duplicates and malformed responses."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_time():
        typical = at("2023-10-01") + timedelta(
            days=rng.randrange(640), microseconds=rng.randrange(86400 * 10**6)
        )
        return choice(_TIMESTAMPS) if rng.random() < 0.2 else typical

    def random_commit(sha):
        author = {
            "author_name": choice([*_TEXTS, *_LOGINS, "n" * 256]),
            "author_email": choice(_EMAILS),
        }
        account_id = choice([None, None, *_ACCOUNT_IDS])
        return commit(
            sha,
            choice(_REPO_IDS[:-1]),
            account_id,
            random_time(),
            message=choice(_TEXTS),
            inserted_at=random_time(),
            **author,
        )

    def random_count():
        return choice([None, 0, 999, 1000, 2**31 - 1])

    feed = [
        random_commit(choice([None, "s" * 41, *(f"s{i}" for i in range(140, 190))]))
        | {
            "feed_id": i - 5,
            "received_at": RUN_1 + timedelta(minutes=10 * rng.randrange(60)),
        }
        | ({"repo_id": None} if i % 17 == 0 else {})
        for i in range(120)
    ]
    repo_languages = rng.sample(
        [(repo_id, name) for repo_id in _REPO_IDS[:-1] for name in _LANGUAGES], 24
    )
    sync_entries = [
        (choice(_REPO_IDS[:-1]), choice([random_time(), RUN_1])) for _ in range(25)
    ]
    delete_requests = [
        (1, None),
        (1, 2),
        (None, None),
        (98, 77),
        (555, 555),
        (None, 5),
    ] * 2
    return {
        "repositories": [
            repository(
                repo_id,
                name,
                random_count(),
                random_count(),
                random_count(),
                description=choice(_TEXTS),
                updated_at=random_time(),
            )
            for repo_id, name in zip(
                _REPO_IDS, ["a/x", "a/y", "A/x", "solo", "/lead", "b/c/d"]
            )
        ],
        "contributors": [
            contributor(*account)
            for account in zip(
                _ACCOUNT_IDS,
                _LOGINS,
                ["User", None, "User", "bot", "Organization", "Bot", "Bot"],
            )
        ],
        "commits": [random_commit(f"s{i}") for i in range(150)],
        "languages": languages(
            *(
                (*pair, choice([None, 0, 1, 201, 201, 5 * 10**15]))
                for pair in repo_languages
            )
        ),
        "sync_log": [
            {
                "id": i - 3,
                "repo_id": repo_id,
                "synced_at": synced_at,
                "commits_fetched": random_count(),
            }
            for i, (repo_id, synced_at) in enumerate(sync_entries)
        ],
        "commit_feed": feed + feed[::7],
        "delete_requests": [
            {
                "request_id": i % 6,
                "repo_id": repo_id,
                "contributor_id": account_id,
                "requested_at": RUN_1,
            }
            for i, (repo_id, account_id) in enumerate(delete_requests)
        ],
    } | _make_edge_case_responses(rng)


def _make_edge_case_responses(rng):
    choice = rng.choice

    def maybe_corrupt(record):
        if rng.random() < 0.85 or not record:
            return record
        key = choice(list(record))
        without_key = {name: value for name, value in record.items() if name != key}
        return choice(
            [
                without_key,
                record | {key: choice(_BAD_VALUES)},
                record | {key: None},
                choice(_BAD_VALUES),
            ]
        )

    def random_account():
        record = {
            "id": choice(_ACCOUNT_IDS),
            "login": choice(_LOGINS),
            "html_url": choice(_TEXTS),
            "type": "Bot",
        }
        return {"type": "Anonymous"} if rng.random() < 0.1 else maybe_corrupt(record)

    def random_commit():
        date = choice(
            [
                "2024-01-31T23:30:00-05:00",
                "2025-07-01T00:00:00.25Z",
                "2025-07-01T00:00:00Z",
                None,
                "soon",
            ]
        )
        return maybe_corrupt(
            commit_json(
                f"s{rng.randrange(100, 900)}",
                choice([None, *_LOGINS]),
                date,
                choice(_TEXTS),
            )
        )

    def random_pages(make_record):
        page_sizes = choice(
            [[3], [5], [0], [100, 4], [100], [101, 100, 0], [2, 100], [100] * 11]
        )
        return [[make_record() for _ in range(size)] for size in page_sizes]

    def random_bodies(repo_id):
        name = choice(["a/x", "fresh/name", f"own/{repo_id}", f"own/{repo_id}"])
        return {
            "repo_responses": [
                maybe_corrupt(
                    repository_json(
                        repo_id, name, choice([1, 1, 2]), description=choice(_TEXTS)
                    )
                )
            ],
            "contributor_pages": random_pages(random_account),
            "commit_pages": random_pages(random_commit),
            "language_responses": [
                maybe_corrupt(
                    {name: choice([0, 9, None]) for name in rng.sample(_LANGUAGES, 3)}
                )
            ],
        }

    tables = {table_def.name: [] for table_def in RESPONSES.values()}
    for repo_id in _REPO_IDS:
        for run_at in (RUN_1, RUN_2, RUN_3, at("2025-12-01")):
            for name, pages in random_bodies(repo_id).items():
                for page, body in enumerate(pages, 1):
                    text = (
                        choice(_BAD_BODIES)
                        if rng.random() < 0.04
                        else json.dumps(body, indent=choice([None, 1]))
                    )
                    status = 502 if rng.random() < 0.03 else 200
                    landed_at = run_at + timedelta(minutes=choice([0, 10, 11, 90_000]))
                    num_copies = rng.choices([0, 1, 2], [3, 87, 10])[0]
                    tables[name] += [
                        response(text, page, repo_id, run_at, status, landed_at)
                    ] * num_copies
    return tables
