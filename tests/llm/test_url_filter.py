"""Tests for the URL filter. All URLs, including usernames, are synthetic."""

import random
import re

import pytest

from rxtally.llm import queries
from rxtally.llm.url_filter import judge_urls
from tests.helpers import assert_same_rows, frame, get_query_plan, values
from tests.llm.corpus import with_ids, read_table_rows

PAGES = "page_id long, url string"
RULES = "host string, path string, verdict string"


def brute_force_url_filter(pages, rules):
    """Yield (page_id, host, path, rule, verdict) using the longest matching rule, without fallback normalisation."""
    for page_id, url in pages:
        host, slash, path = re.split("[?#]", (url or "").partition("://")[2])[
            0
        ].partition("/")
        host, path = host.encode().lower().decode(), slash + path
        matches = [
            (
                len(rule_host + path_prefix),
                len(rule_host),
                verdict,
                rule_host + path_prefix,
            )
            for rule_host, path_prefix, verdict in rules
            if (rule_host in ("", host) or host.endswith(f".{rule_host}"))
            and path.startswith(path_prefix)
        ]
        _, _, verdict, rule = max(matches, default=[None] * 4)
        yield page_id, host, path, rule, verdict


def select_rule_matches(verdicts_df):
    return verdicts_df.selectExpr(
        "page_id", "host", "path", "rule", "if(rule IS NULL, NULL, verdict)"
    )


def test_example_urls_get_expected_verdicts_without_shuffle(spark):
    cases = {
        "https://WWW.Example.NET/en/a?x=/de/": ("example.net/en/", "allow", None),
        "http://example.net/EN/a": ("net/", "block", None),
        "http://example.net/en": ("net/", "block", None),
        "http://badexample.net/en/": ("net/", "block", None),
        "http://example.com/de/#top": ("example.com/de/", "block", None),
        "http://example.com/x/de/": (None, "allow", None),
        "http://internet/": (None, "allow", None),
        "http://a.com/?to=http://b.net/": (None, "allow", None),
        "http://a.net": (None, "block", "net/"),
        "http://someone@a.net.:8080/x": (None, "block", "net/"),
        "a.net/x": (None, "allow", None),
    }
    verdicts_df = judge_urls(
        frame(spark, with_ids(cases), PAGES), frame(spark, queries.URL_RULES, RULES)
    )
    assert (
        "Exchange" not in get_query_plan(verdicts_df)
        and get_query_plan(verdicts_df).count("longest(") == 1
    )
    assert values(
        verdicts_df.orderBy("page_id"), "rule", "verdict", "fallback_rule"
    ) == list(cases.values())


@pytest.mark.parametrize("part_bytes", [16 << 20, 1500])
def test_random_rules_match_brute_force(spark, part_bytes):
    rng = random.Random(part_bytes)

    def random_host(max_labels):
        return ".".join(
            rng.choices(["a", "b", "ab", "É", ""], k=rng.randint(1, max_labels))
        )

    def random_path(max_segments):
        return "".join(
            "/" + rng.choice(["", "a", "ab", "b"])
            for _ in range(rng.randint(0, max_segments))
        )

    rules = [
        (random_host(3) or "a", random_path(2), rng.choice(["allow", "block"]))
        for _ in range(150)
    ] + [("", "/b/a", "block")]
    pages = with_ids(
        f"x://{random_host(4).upper()}{random_path(4)}{rng.choice(['', '?/a', '#/a'])}"
        for _ in range(3000)
    )
    verdicts_df = judge_urls(
        frame(spark, pages, PAGES), frame(spark, rules, RULES), part_bytes=part_bytes
    )
    assert_same_rows(
        select_rule_matches(verdicts_df), brute_force_url_filter(pages, rules)
    )


def test_edge_case_rows_and_column_name_collisions(spark):
    urls = [
        None,
        "",
        "://",
        ":///",
        "x://\n.net/\n",
        "x://" + "a." * 200_000 + "net" + "/b" * 200_000,
    ]
    pages = (
        with_ids([*urls, "x://" + "." * 200_000 + "a"]) + [(None, "x://İ.ORG/fr/")] * 2
    )
    extra_cols = ["written", "plain", "found", "meta.url", "host", "verdict"]
    pages_df = frame(spark, pages, PAGES).selectExpr(
        "*", *(f"'x' AS `{name}`" for name in extra_cols)
    )
    verdicts_df = judge_urls(
        pages_df,
        frame(spark, queries.URL_RULES, RULES),
        "block",
        carry=["page_id", *extra_cols],
    )
    assert_same_rows(
        select_rule_matches(verdicts_df),
        brute_force_url_filter(pages, queries.URL_RULES),
    )
    assert verdicts_df.columns[:5] == ["page_id", *extra_cols[:4]] and {
        row[1:5] for row in verdicts_df.collect()
    } == {("x",) * 4}
    assert set(values(verdicts_df.where("rule IS NULL"), "verdict")) == {("block",)}


def test_null_conflicting_and_invalid_rules(spark):
    pages_df = frame(spark, with_ids(["x://a.org/p", None]), PAGES)
    rules = [(None, None, "allow"), ("A.org", None, "allow"), ("a.org", "", "block")]
    verdicts_df = judge_urls(pages_df, frame(spark, rules, RULES), default="block")
    assert values(verdicts_df.orderBy("page_id"), "rule", "verdict") == [
        ("a.org", "block"),
        ("", "allow"),
    ]
    with pytest.raises(ValueError, match="allow or block"):
        judge_urls(pages_df, frame(spark, [("a.org", "/", None)], RULES))


def test_empty_tables(spark):
    assert (
        judge_urls(
            frame(spark, [], PAGES), frame(spark, queries.URL_RULES, RULES)
        ).collect()
        == []
    )
    verdicts_df = judge_urls(
        frame(spark, [(1, "x://a/b")], PAGES), frame(spark, [], RULES)
    )
    assert values(verdicts_df) == [(1, "a", "/b", None, "allow", None)]


def test_query_matches_brute_force(spark, medium_dir):
    expected = brute_force_url_filter(
        read_table_rows(medium_dir, "pages", ("page_id", "url")), queries.URL_RULES
    )
    assert_same_rows(
        select_rule_matches(queries.url_filter(spark, medium_dir)), expected
    )
