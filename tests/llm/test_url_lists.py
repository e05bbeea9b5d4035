"""Tests for URL list filtering. All sites and list entries are synthetic."""

import random
from datetime import UTC, date, datetime, timedelta

from cupel.llm.url_lists import ACTIONS, classify_captures, build_validity_intervals
from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows_equal, create_df

ENTRY_SCHEMA = "pattern STRING, action STRING, category STRING, listed_on DATE"
CAPTURE_SCHEMA = "page_id BIGINT, url STRING, fetched_at TIMESTAMP"


def date_at_day(days):
    return date(2025, 1, 1) + timedelta(days)


def timestamp_at_day(days):
    return datetime(2025, 1, 1, tzinfo=UTC) + timedelta(days)


def find_most_specific_entry(host, path, fetched_on, entries):
    """Replay the list history and return the most specific active entry's pattern and action."""
    history = sorted(entries, key=lambda entry: (entry[3], ACTIONS.index(entry[1])))
    active_entries = {
        pattern: action
        for pattern, action, _, listed_on in history
        if listed_on <= fetched_on
    }
    matches = []
    for pattern, action in active_entries.items():
        domain, slash, prefix = pattern.partition("/")
        is_match = f".{host}".endswith(f".{domain}") and f"{path}/".startswith(
            f"{slash}{prefix}/"
        )
        if is_match and action != "remove":
            matches.append((len(domain), len(prefix), pattern, action))
    return max(matches, default=(None, None))[-2:]


def test_builds_validity_intervals_from_entries(spark):
    entries = [
        ("HTTPS://A.example.:443/X/", "Block", "spam", date_at_day(1)),
        ("a.example/x", "block", "spam", date_at_day(2)),
        ("a.example/x", "remove", None, date_at_day(3)),
        *[("a.example/x", action, None, date_at_day(5)) for action in ACTIONS * 2],
        ("b.example", "remove", None, date_at_day(1)),
        *[
            (None, "block", "", date_at_day(1)),
            ("", "block", "", date_at_day(1)),
            ("c.example", "block", "", None),
        ],
        *[("c.example", action, "", date_at_day(1)) for action in (None, "ponder")],
    ]

    intervals_df = build_validity_intervals(create_df(spark, ENTRY_SCHEMA, entries))

    expected = [("spam", date_at_day(1), date_at_day(3)), (None, date_at_day(5), None)]
    assert_rows_equal(
        intervals_df, [("a.example/x", "block", *rest) for rest in expected]
    )


def test_classification_matches_list_history_replay(spark, no_broadcast):
    rng = random.Random(0)
    hosts = [
        "example",
        "a.example",
        "a.example",
        "ba.example",
        "x.a.example",
        "y.x.a.example",
    ]
    paths = ["", "", "/p", "/pq", "/p/q", "/p/q/r"]
    entries = [
        (
            rng.choice(hosts[:5]) + rng.choice(paths[:5]),
            rng.choice(ACTIONS),
            "c",
            date_at_day(rng.randrange(9)),
        )
        for _ in range(50)
    ]
    fetches = [
        (
            rng.choice(hosts),
            rng.choice(paths),
            timestamp_at_day(rng.randrange(-8, 80) / 8),
        )
        for _ in range(400)
    ]
    captures = [
        (page_id, f"https://{host}{path}?q=/p", fetched_at)
        for page_id, (host, path, fetched_at) in enumerate(fetches)
    ]

    classified_df = classify_captures(
        create_df(spark, CAPTURE_SCHEMA, captures),
        create_df(spark, ENTRY_SCHEMA, entries),
    )

    matched_entries = [
        find_most_specific_entry(host, path, fetched_at.date(), entries)
        for host, path, fetched_at in fetches
    ]
    expected = [
        (page_id, *entry, entry[1] == "block")
        for page_id, entry in enumerate(matched_entries)
    ]
    assert_rows_equal(
        classified_df.select("page_id", "pattern", "action", "blocked"), expected
    )


def test_classifies_every_edge_case_capture(spark):
    entries_df = create_df(
        spark, ENTRY_SCHEMA, [("bad.example/a b", "block", None, date_at_day(0))]
    )
    blocked_urls = [
        "HTTP://me:pw@WWW.Bad.Example.:80//A%20b/",
        "bad.example/a%20b#x",
        "http://bad.example/../other/%2E%2E/./a b",
        "//bad.example/a b" + "/c" * 9000,
    ]
    allowed_urls = [
        None,
        "",
        "%%%",
        "http://",
        "http://[::1]/a b",
        "http://bad.example@good.example/a b",
    ]
    allowed_urls += ["http://bad.example/a b/../other"]
    captures = [
        (None, url, timestamp_at_day(1)) for url in blocked_urls * 2 + allowed_urls
    ] + [(7, blocked_urls[0], None)]
    captures_df = with_conflicting_columns(
        create_df(spark, CAPTURE_SCHEMA, captures)
    ).selectExpr("*", "1 AS day", "1 AS pattern")

    classified_df = classify_captures(captures_df, entries_df).select(
        "page_id", "url", "blocked"
    )

    assert_rows_equal(
        classified_df,
        [
            (page_id, url, url in blocked_urls and fetched_at is not None)
            for page_id, url, fetched_at in captures
        ],
    )


def test_empty_tables_block_nothing(spark):
    captures_df = create_df(
        spark, CAPTURE_SCHEMA, [(1, "http://a.example", timestamp_at_day(1))]
    )
    entries_df = create_df(
        spark, ENTRY_SCHEMA, [("a.example", "block", None, date_at_day(0))]
    )

    assert_rows_equal(
        classify_captures(captures_df, entries_df.limit(0)).select("blocked"),
        [(False,)],
    )
    assert classify_captures(captures_df.limit(0), entries_df).count() == 0
