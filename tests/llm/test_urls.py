"""Tests for URL canonicalization and filtering. All URLs and credentials are synthetic."""

import itertools
import time

from effectframe.llm import jobs
from effectframe.llm.urls import UrlRule, build_blocklist, classify_urls
from effectframe.storage.scratch import create_local_df
from tests.comparing import assert_rows_equal
from tests.llm.corpus import (
    assert_colliding_columns_preserved,
    with_colliding_columns,
    write_table,
)

RULES = [
    UrlRule(True, "com"),
    UrlRule(False, "example.com", "/en/"),
    UrlRule(True, "www.example.com", "/en/"),
]


def create_pages_df(spark, urls):
    return create_local_df(
        spark, [(None, url) for url in urls], "page_id long, url string"
    )


def test_longest_matching_rule_applies_and_overrides_blocklist(spark):
    long_path = "/a" * 20_000
    expected = {
        "http://A.Example.COM/en/1?x=/#y": (
            "a.example.com",
            "/en/1",
            "example.com/en/",
            "block",
        ),
        "http://m.www.example.com/en/": (
            "m.www.example.com",
            "/en/",
            "www.example.com/en/",
            "allow",
        ),
        "http://badexample.com/en/": ("badexample.com", "/en/", "com/", "allow"),
        "http://example.com/EN/": ("example.com", "/EN/", "com/", "allow"),
        "http://example.com?/en/": ("example.com", "", None, "allow"),
        "http://example.com:80/en/": ("example.com:80", "/en/", None, "allow"),
        "x://É.example.org/a://b\nc": ("É.example.org", "/a://b\nc", None, "allow"),
        "http://example.org/listed": ("example.org", "/listed", None, "block"),
        f"http://example.org{long_path}": ("example.org", long_path, None, "allow"),
        **dict.fromkeys(["example.com/en/", "", None], ("", "", None, "allow")),
    }
    blocklist = build_blocklist(
        create_pages_df(
            spark,
            [
                "http://example.org/listed",
                "http://badexample.com/en/",
                None,
                "",
                "no url",
            ],
        )
    )
    rows = classify_urls(
        with_colliding_columns(create_pages_df(spark, [*expected] * 2)),
        blocklist,
        RULES,
    ).collect()
    assert len(rows) == 2 * len(expected)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == expected
    assert_colliding_columns_preserved(rows)


def test_blocklist_matches_canonically_equivalent_urls(spark):
    equivalent_urls = [
        "HTTPS://WWW.Example.org.:443/a/b/?y=2&x=1#top",
        "http://user:pw@example.org//a/./c/../%62?x=1&utm_source=feed&y=2",
    ]
    other_urls = [
        "http://example.org/a/b",
        "http://example.org/a/B?x=1&y=2",
        "http://example.org:81/a/b?x=1&y=2",
        "x://y/%zz",
    ]
    classified_df = classify_urls(
        create_pages_df(spark, equivalent_urls + other_urls),
        build_blocklist(create_pages_df(spark, ["http://example.org/a/b?x=1&y=2"] * 2)),
    )
    assert_rows_equal(
        classified_df.select("url", "listed"),
        [(url, url in equivalent_urls) for url in equivalent_urls + other_urls],
    )


def test_bloom_filter_has_no_false_negatives_and_join_removes_false_positives(
    spark, either_join
):
    urls_df = spark.range(20_000).selectExpr(
        "id AS page_id", "concat('http://example.org/', if(id % 3 = 0, 0, id)) AS url"
    )
    blocklist = build_blocklist(urls_df.filter("page_id < 3000"), bits_per_url=6)
    rows = classify_urls(urls_df, blocklist).collect()
    assert (
        all(row.listed == (row.page_id < 3000 or row.page_id % 3 == 0) for row in rows)
        and len(rows) == 20_000
    )
    false_positives = sum(row.maybe_listed and not row.listed for row in rows)
    assert 0 < false_positives and (false_positives < 2000 or blocklist.n_blocks == 1)


def test_bloom_filter_stays_within_broadcast_limit(spark, small_broadcast_limit):
    blocklist = build_blocklist(
        spark.range(50_000).selectExpr("concat('http://example.org/', id) AS url")
    )
    assert blocklist.blocks.n_bytes <= small_broadcast_limit


def test_empty_tables(spark):
    empty_blocklist = build_blocklist(create_pages_df(spark, []))
    assert_rows_equal(
        classify_urls(
            create_pages_df(spark, ["http://example.org/"]), empty_blocklist
        ).select("verdict"),
        [("allow",)],
    )
    assert classify_urls(create_pages_df(spark, []), empty_blocklist, RULES).isEmpty()


def resolved(steps):
    stack = []
    for segment in steps:
        if segment == "..":
            del stack[-1:]
        elif segment not in ("", "."):
            stack.append(segment)
    return "/".join(["h", *stack])


def test_dot_segment_removal_matches_reference_and_scales_to_long_paths(spark):
    empty_blocklist = build_blocklist(create_pages_df(spark, []))
    short_paths = [
        segments
        for n in range(7)
        for segments in itertools.product(*([f"n{i}", "..", ".", ""] for i in range(n)))
    ]
    long_paths = [
        ["a"] * 320_000,
        [".." if i % 7 > 4 else str(i) for i in range(320_000)],
    ]
    for paths in (short_paths, long_paths):
        start_time = time.monotonic()
        classified_df = classify_urls(
            create_pages_df(
                spark, ["/".join(["x://h", *segments]) for segments in paths]
            ),
            empty_blocklist,
        )
        assert [
            row.canonical_url for row in classified_df.select("canonical_url").collect()
        ] == [*map(resolved, paths)]
    assert time.monotonic() - start_time < 15


def test_job_applies_default_rules_and_falls_back_to_blocklist(spark, tmp_path):
    expected = [
        (1, "a.net", "/es/x", "net/es/", "block"),
        (2, "a.net", "/de/x", None, "block"),
        (3, "a.net", "/en/x", None, "allow"),
        (4, "a.com", "/de/x", "com/", "allow"),
        (5, "www.example.com", "/en/", "www.example.com/en/", "allow"),
    ]
    urls = [(page_id, f"https://{host}{path}") for page_id, host, path, *_ in expected]
    write_table(
        tmp_path, "pages", create_local_df(spark, urls, "page_id long, url string")
    )
    write_table(
        tmp_path,
        "blocklist",
        create_pages_df(spark, ["http://a.net/de/x", "http://a.com/de/x"]),
    )
    assert_rows_equal(
        jobs.filter_pages(spark, str(tmp_path)).select(
            "page_id", "host", "path", "rule", "verdict"
        ),
        expected,
    )
