"""Test the temporal blocklist join against a per-capture log replay. All URLs are fictitious."""

import random
from datetime import date, datetime, timedelta

from tests.llm.corpus import with_conflicting_columns
from tests.support import assert_rows, make_df, collect_tuples
from veragauge.llm.url_filter import flag_blocked_captures, build_validity_intervals

ACTIONS = ["remove", "allow", "block"]
MAY, JUNE, JULY = (date(2024, month, 1) for month in (5, 6, 7))


def make_blocklist_df(spark, rows):
    schema = "pattern string, action string, category string, listed_on date"
    return make_df(spark, schema, rows).selectExpr("*", "'extra' AS valid_from")


def make_captures_df(spark, rows):
    df = with_conflicting_columns(
        make_df(spark, "url string, fetched_at timestamp_ntz", rows)
    )
    return df.selectExpr(
        "*", "'extra' AS blocked", "'extra' AS day", "'extra' AS entry"
    )


def replay_blocklist_log(log, url, fetched_at):
    host, _, path = url.removeprefix("https://").partition("/")
    latest_actions = {}
    for pattern, action, _, listed_on in sorted(
        log, key=lambda row: (row[3], ACTIONS.index(row[1]))
    ):
        pattern_host, _, pattern_path = pattern.partition("/")
        host_matches = f".{host}".endswith(f".{pattern_host}")
        if (
            listed_on <= fetched_at.date()
            and host_matches
            and f"{path}/".startswith(pattern_path)
        ):
            latest_actions[len(pattern_host), len(pattern_path)] = action
    active = {
        specificity: action
        for specificity, action in latest_actions.items()
        if action != "remove"
    }
    return active[max(active)] if active else None


def test_temporal_join_matches_log_replay(spark):
    rng = random.Random(0)
    hosts = ["example", "a.example", "b.a.example", "ba.example", "c.b.a.example"]
    paths = ["", "x/", "xy/", "x/y/", "x/y/z/"]

    def random_url():
        return f"{rng.choice(hosts)}/{rng.choice(paths)}"

    def random_timestamp():
        return datetime(2023, 11, 1) + timedelta(hours=12 * rng.randrange(600))

    log = [
        (random_url(), rng.choice(ACTIONS), None, random_timestamp().date())
        for _ in range(120)
    ]
    captures = [
        (f"https://{random_url().rstrip('/')}", random_timestamp()) for _ in range(1500)
    ]
    flagged_df = flag_blocked_captures(
        make_captures_df(spark, captures), make_blocklist_df(spark, log)
    )
    expected = [
        (*row, action := replay_blocklist_log(log, *row), action == "block")
        for row in captures
    ]
    assert_rows(
        flagged_df.select("url", "fetched_at", "list_entry.action", "blocked"), expected
    )


def test_builds_validity_intervals_from_log(spark):
    log = [
        ("A.example", "block", "spam", None),
        ("http://a.example/", "allow", "fine", MAY),
        ("a.example", "BLOCK", "scam", MAY),
        ("a.example", "remove", None, JUNE),
        *[("a.example", "block", None, JULY)] * 2,
        *(
            (None, "block", None, MAY),
            ("/x", "block", None, MAY),
            ("b.example", None, None, MAY),
        ),
    ]
    assert_rows(
        build_validity_intervals(make_blocklist_df(spark, log)),
        [
            ("a.example/", "block", "spam", date(1900, 1, 1), MAY),
            ("a.example/", "block", "scam", MAY, JUNE),
            ("a.example/", "block", None, JULY, None),
        ],
    )


def test_capture_edge_cases(spark):
    log = [("bad.example/a b", "block", None, MAY), ("[::1]", "block", None, MAY)]
    expected = [
        (
            " HTTP://user@WWW.Bad.Example.:8080//a%20b/c?q=1#top",
            datetime(2024, 5, 1),
            True,
        ),
        ("https://bad.example/a b", datetime(2024, 4, 30, 23, 59, 59), False),
        ("https://bad.example/a b" + "/deep" * 20_000, None, True),
        ("https://bad.example@good.example/a b", None, False),
        ("https://bad.example/%zz", None, False),
        *[("http://[::1]:80/", None, True)] * 2,
        *((url, datetime(2024, 6, 1), False) for url in (None, "", "://")),
    ]
    flagged_df = flag_blocked_captures(
        make_captures_df(spark, [row[:2] for row in expected]),
        make_blocklist_df(spark, log),
    )
    assert_rows(flagged_df.select("url", "fetched_at", "blocked"), expected)


def test_urls_are_normalized_before_matching(spark):
    log = [
        ("bad.example/shop", "block", None, MAY),
        ("bad.example/shop/help", "allow", None, MAY),
    ]
    expected = [
        ("https://bad.example/news/../shop/cart", True),
        ("https://bad.example/../.././shop", True),
        ("https://bad.example/shop/help/%2e%2E/cart", True),
        ("https://b%61d.example/sh\top", True),
        ("https:\\\\bad.example\\shop", True),
        ("https://bad.example" + "/deep/.." * 20_000 + "/shop", True),
        ("https://bad.example/shop/..help", True),
        ("https://bad.example/shop/../news", False),
        ("https://good.example\\@bad.example/shop", False),
    ]
    captures_df = make_captures_df(spark, [(url, None) for url, _ in expected])
    assert_rows(
        flag_blocked_captures(captures_df, make_blocklist_df(spark, log)).select(
            "url", "blocked"
        ),
        expected,
    )


def test_empty_tables(spark):
    blocklist_df = make_blocklist_df(spark, [("a.example", "block", None, MAY)])
    assert (
        collect_tuples(flag_blocked_captures(make_captures_df(spark, []), blocklist_df))
        == []
    )
    flagged_df = flag_blocked_captures(
        make_captures_df(spark, [("http://a.example", None)]),
        make_blocklist_df(spark, []),
    )
    assert collect_tuples(flagged_df.select("blocked", "list_entry")) == [(False, None)]
