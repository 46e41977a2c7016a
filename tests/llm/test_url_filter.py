"""Test URL block/allow list verdicts against hand-written cases and a point-in-time reference."""

import random
from datetime import datetime, timedelta

import pytest

from cohortspark.llm.url_filter import validity_intervals, with_list_verdict
from cohortspark.operators import joins
from cohortspark.operators.rows import create_literal_df
from tests.llm.corpus import forbid_python_workers
from tests.support import collect_sorted_rows

ENTRY_SCHEMA = (
    "list_name string, pattern string, action string, "
    "listed_at timestamp_ntz, expires_at timestamp_ntz"
)
CAPTURE_SCHEMA = "page_id int, url string, fetched_at timestamp_ntz"


def day(offset):
    return None if offset is None else datetime(2024, 1, 1) + timedelta(offset)


def create_entries_df(spark, *entries):
    return create_literal_df(
        spark, [(*row[:3], day(row[3]), day(row[4])) for row in entries], ENTRY_SCHEMA
    )


def create_captures_df(spark, *captures):
    rows = [
        (page_id, url, day(fetch_day))
        for page_id, (url, fetch_day) in enumerate(captures)
    ]
    return create_literal_df(spark, rows, CAPTURE_SCHEMA)


def test_builds_validity_intervals_from_entries(spark):
    entries = create_entries_df(
        spark,
        ("spam", "a.example", "block", 1, None),
        ("spam", "a.example", "block", 1, None),
        ("spam", "HTTP://A.example/", "remove", 5, None),
        ("spam", "a.example", "remove", 8, None),
        ("spam", "a.example", " Block", 8, 10),
        ("spam", "a.example", "block", 8, 12),
        ("spam", "a.example", "block", 20, 20),
        (None, "a.example/x", "allow", 2, None),
        ("spam", None, "block", 1, None),
        ("spam", "b.example", "ponder", 1, None),
        ("spam", "b.example", None, 1, None),
        ("spam", "b.example", "block", None, None),
    )
    assert collect_sorted_rows(validity_intervals(entries)) == [
        (None, "a.example/x", "allow", day(2), None),
        ("spam", "a.example", "block", day(1), day(5)),
        ("spam", "a.example", "block", day(8), day(12)),
    ]
    assert (
        validity_intervals(entries.drop("expires_at"))
        .filter("valid_to IS NULL")
        .count()
        == 2
    )


def test_url_normalization_boundaries_and_edge_cases(spark, monkeypatch):
    forbid_python_workers(monkeypatch)
    entries = create_entries_df(
        spark, ("l", "bad.example/ads", "block", 5, 9), ("l", "[::1]", "block", 0, None)
    )
    cases = [
        ("http://bad.example/ads", 4, False),
        ("http://bad.example/ads", 5, True),
        ("http://bad.example/ads", 5, True),
        ("http://bad.example/ads", 9, False),
        (" HTTPS://user:pw@WWW.Bad.Example.:8080//%41ds/1?x=/y#z", 6, True),
        ("bad.example/news/../ads/./1", 6, True),
        ("http://bad.example/ads/%zz/" + "x/" * 20_000, 6, True),
        ("http://[::1]:80/", 6, True),
        ("http://bad.example/adsense", 6, False),
        ("http://notbad.example/ads", 6, False),
        ("http://bad.example@good.example/ads", 6, False),
        ("http://bad.example/ads", None, False),
        ("", 6, False),
        (None, 6, False),
    ]
    captures = create_captures_df(spark, *(case[:2] for case in cases))
    colliding_df = captures.selectExpr(
        "*", "1 AS row", "2 AS entry", "3 AS capture", "4 AS blocked"
    )
    actual = collect_sorted_rows(
        with_list_verdict(colliding_df, entries), "page_id", "blocked", "row", "entry"
    )
    assert actual == [(i, case[2], 1, 2) for i, case in enumerate(cases)]


def test_empty_tables(spark):
    entries = create_entries_df(spark, ("l", "a", "block", 0, None))
    captures = create_captures_df(spark, ("a", 1))
    assert collect_sorted_rows(
        with_list_verdict(captures, create_entries_df(spark)), "blocked"
    ) == [(False,)]
    assert with_list_verdict(create_captures_df(spark), entries).isEmpty()


def reference_matching_entry(entries, url, fetch_day):
    latest_entries = {}
    action_priority = ["remove", "allow", "block"].index
    for entry in sorted(
        entries, key=lambda e: (e[3], action_priority(e[2]), e[4] or 1e9)
    ):
        if entry[3] <= fetch_day and f".{entry[1]}/" in f".{url}/":
            latest_entries[entry[:2]] = entry
    active = [
        e
        for e in latest_entries.values()
        if e[2] != "remove" and fetch_day < (e[4] or 1e9)
    ]
    active.sort(
        key=lambda e: (-e[1].count("."), -e[1].count("/"), e[2] != "block", e[0])
    )
    return (*active[0][:3], day(active[0][3])) if active else (None,) * 4


@pytest.mark.parametrize("large", [False, True], ids=["broadcast", "sliced"])
def test_verdicts_match_reference(spark, monkeypatch, large):
    if large:
        monkeypatch.setattr(joins, "MAX_BROADCAST_ROWS", 0)
        monkeypatch.setattr(joins, "ROWS_PER_SLICE", 20)
    rng = random.Random(5)

    def random_url():
        host = rng.choice(
            ["hot.test", "hot.test", "www.hot.test", "b.test", "m.b.test", "test"]
        )
        return host + rng.choice(["", "", "/p", "/p/q", "/r"])

    def random_entry():
        listed_day = rng.randint(0, 30)
        action = rng.choice(["block", "allow", "remove", "remove"])
        return (
            rng.choice("xy"),
            random_url(),
            action,
            listed_day,
            rng.choice([None, listed_day + 1, listed_day + 6]),
        )

    entries = [random_entry() for _ in range(150)]
    captures = [(random_url(), rng.randint(0, 35)) for _ in range(400)] + [
        ("hot.test/p", 9)
    ] * 200
    result = with_list_verdict(
        create_captures_df(spark, *captures), create_entries_df(spark, *entries)
    )
    assert collect_sorted_rows(
        result, "page_id", "list_name", "pattern", "action", "valid_from"
    ) == [
        (i, *reference_matching_entry(entries, *capture))
        for i, capture in enumerate(captures)
    ]
