"""All hosts and filter lists in this file are synthetic test data."""

import datetime as dt
import random
from contextlib import nullcontext

import pytest
from pyspark.sql.functions import col, lit

from emberline.llm import url_filter
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_rows, disable_broadcast_joins


def day(offset):
    return None if offset is None else dt.date(2024, 1, 1) + dt.timedelta(offset)


def make_filter_entries_df(spark, rows):
    dated_rows = [(*row[:3], day(row[3])) for row in rows]
    return spark.createDataFrame(
        dated_rows, "list_name string, pattern string, action string, listed_on date"
    )


def make_captures_df(spark, rows):
    return spark.createDataFrame(
        [(url, day(offset)) for url, offset in rows], "url string, fetched_at date"
    )


def test_extracts_host_and_path_segments(spark):
    cases = [
        (
            "HTTPS://user:pw@WWW.Site.test.:8080//a/./%62+c/?q=/x#f",
            "www.site.test",
            ["a", "b+c"],
        ),
        ("*.site.test/100%", "site.test", ["100%"]),
        ("http://[::1]:80/a", "[::1]", ["a"]),
        ("http://site.test?to=a@other.test", "site.test", []),
        ("http:///a", None, ["a"]),
        (None, None, None),
    ]
    urls_df = make_captures_df(spark, [(case[0], 0) for case in cases])
    url = col("url")
    assert_rows(
        urls_df.select(
            url, url_filter.extract_host(url), url_filter.extract_path_segments(url)
        ),
        cases,
    )


def test_builds_validity_intervals_from_changelog(spark):
    changelog = [
        ("x", "a.test", "block", 1),
        ("x", "A.test/", "remove", 5),
        ("x", "a.test", "allow", 9),
    ] * 2
    changelog += [
        ("x", "a.test", " Block", 9),
        (None, "b.test", "allow", None),
        ("x", None, "block", 1),
    ]
    changelog += [
        ("x", "a.test", None, 2),
        ("x", "a.test", "unknown", 3),
        ("y", "a.test", "remove", 2),
    ]
    intervals_df = url_filter.build_validity_intervals(
        make_filter_entries_df(spark, changelog)
    ).drop("host_depth", "path_depth")
    expected = [
        ("x", "a.test", "block", day(1), day(5)),
        ("x", "a.test", "block", day(9), None),
    ]
    assert_rows(intervals_df, [*expected, ("", "b.test", "allow", dt.date.min, None)])


@pytest.mark.parametrize("broadcast", [True, False])
def test_verdicts_match_changelog_replay(spark, broadcast):
    rng = random.Random(0)
    hosts = ["a.test", "m.a.test", "x.m.a.test", "ma.test", "b.test"]
    paths = ["", "/p", "/p/q", "/pq"]
    field_choices = "xy", hosts[:2] + hosts[4:], paths[:3], range(3), range(30)
    changelog = [tuple(map(rng.choice, field_choices)) for _ in range(70)]
    captures = [
        (host, path, offset)
        for host in hosts
        for path in [*paths, "/p/q/r"]
        for offset in range(-1, 32)
    ]

    def replay_changelog(host, path, offset):
        state = {
            entry[:3]: entry[3]
            for entry in sorted(changelog, key=lambda e: (e[4], e[3]))
            if entry[4] <= offset
        }
        matching_rules = [
            (len(domain), len(prefix), action)
            for (_, domain, prefix), action in state.items()
            if action
            and f".{host}".endswith(f".{domain}")
            and f"{path}/".startswith(f"{prefix}/")
        ]
        verdict = (
            url_filter.ACTIONS[max(matching_rules)[2]] if matching_rules else "unlisted"
        )
        return f"http://{host}{path}", day(offset), verdict, len(matching_rules)

    entries_df = make_filter_entries_df(
        spark,
        [
            (name, host + path, url_filter.ACTIONS[action], offset)
            for name, host, path, action, offset in changelog
        ],
    )
    with nullcontext() if broadcast else disable_broadcast_joins(spark):
        captures_df = make_captures_df(
            spark, [(f"http://{host}{path}", offset) for host, path, offset in captures]
        )
        assert_rows(
            url_filter.classify_captures(captures_df, entries_df).drop(
                "deciding_entry"
            ),
            [replay_changelog(*capture) for capture in captures],
        )


def test_handles_edge_case_captures_and_empty_tables(spark):
    entries_df = make_filter_entries_df(
        spark,
        [
            ("x", "a.test", "block", 5),
            ("x", "b.test", "block", 1),
            ("x", "b.test", "remove", 2),
        ],
    )
    rows = [
        (None, 6),
        ("", 6),
        ("a.test", None),
        ("b.test", None),
        *[("a." * 9000 + "test" + "/x" * 9000, 5)] * 2,
    ]
    captures_df = with_conflicting_columns(make_captures_df(spark, rows)).withColumn(
        "verdict", lit(0)
    )
    classified_rows = url_filter.classify_captures(captures_df, entries_df).collect()
    assert [row.verdict for row in classified_rows] == [
        "invalid",
        "invalid",
        "block",
        "unlisted",
        "block",
        "block",
    ]
    assert {(row.site, row.day, row.pattern) for row in classified_rows} == {
        ("mine",) * 3
    }
    assert {
        row.verdict
        for row in url_filter.classify_captures(
            captures_df, entries_df.limit(0)
        ).collect()
    } == {"invalid", "unlisted"}
    assert (
        url_filter.classify_captures(captures_df.limit(0), entries_df).collect() == []
    )
