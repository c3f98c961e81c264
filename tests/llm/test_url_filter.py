"""Test indexed URL rule matching against a scan of every rule. All URLs are synthetic."""

from __future__ import annotations

import random
import re

import pytest
from pyspark.errors import SparkRuntimeException

from earshot.llm import definitions, queries
from earshot.llm.url_filter import index_rules, classify_urls, create_rule_table
from tests.compare import assert_same, to_records, values
from tests.llm.corpus import (
    assert_conflicting_columns_preserved,
    make_df,
    run_sql,
    with_conflicting_columns,
)

# Each URL with its expected host, path, rule and verdict under the default rules.
CASES = [
    (None, "", "", None, "allow"),
    ("", "", "", None, "allow"),
    ("example.net/x", "", "", None, "allow"),
    ("http://example.net", "example.net", "", None, "allow"),
    ("http://example.net?/en/", "example.net", "", None, "allow"),
    ("http://NET/", "net", "/", "net/", "block"),
    ("http://planet/", "planet", "/", None, "allow"),
    ("http://net.example/", "net.example", "/", None, "allow"),
    ("http://a.net:80/", "a.net:80", "/", None, "allow"),
    ("http://a.net\n/", "a.net\n", "/", None, "allow"),
    (
        "x://É.Example.net/en/a#b?c",
        "É.example.net",
        "/en/a",
        "example.net/en/",
        "allow",
    ),
    ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
    ("http://example.net/en", "example.net", "/en", "net/", "block"),
    ("http://my-example.com/de/", "my-example.com", "/de/", None, "allow"),
    ("http://a.com/b.net/?u=http://c.net/", "a.com", "/b.net/", None, "allow"),
    (
        "http://a.org/fr/" + "x/" * 200_000,
        "a.org",
        "/fr/" + "x/" * 200_000,
        "org/fr/",
        "allow",
    ),
]


def make_pages_df(spark, urls):
    pages = make_df(spark, enumerate(urls), page_id="int64", url="string")
    return with_conflicting_columns(pages, "host", "rule", "token", "action")


def collect_verdicts(spark, urls, rules) -> list[tuple]:
    rows = to_records(
        classify_urls(
            make_pages_df(spark, urls), create_rule_table(spark, rules)
        ).orderBy("page_id")
    )
    assert_conflicting_columns_preserved(rows)
    return [
        tuple(map(row.get, ("url", "host", "path", "rule", "verdict"))) for row in rows
    ]


def test_edge_case_and_duplicate_urls(spark):
    assert (
        collect_verdicts(spark, [case[0] for case in CASES * 2], queries.URL_RULES * 2)
        == CASES * 2
    )


def test_random_wildcard_rules_match_brute_force(spark):
    rng = random.Random(0)

    def generate_string(parts: str, max_parts: int) -> str:
        return "".join(rng.choices(parts.split(), k=rng.randint(1, max_parts)))

    def matches(pattern: str, text: str) -> bool:
        return bool(re.fullmatch(".*".join(map(re.escape, pattern.split("*"))), text))

    def evaluate_rules(host: str, path: str) -> tuple:
        matching_rules = [
            (len(rule_host + rule_path), action, rule_host + rule_path)
            for action, rule_host, rule_path in rules
            if (matches(rule_host, host) or matches(f"*.{rule_host}", host))
            and matches(f"{rule_path}*", path)
        ]
        return max(matching_rules, default=(0, "allow", None))[:0:-1]

    rules = [
        (
            action,
            generate_string("a b c. . - *", 3),
            "/" + generate_string("a B / + *", 3),
        )
        for action in ["allow", "block"] * 30
    ]
    addresses = [
        (generate_string("a b c. . -", 4), "/" + generate_string("a B b / +", 5))
        for _ in range(1500)
    ]
    result = collect_verdicts(
        spark, [f"s://{host}{path}" for host, path in addresses], rules
    )
    assert [row[3:] for row in result] == [
        evaluate_rules(*address) for address in addresses
    ]
    assert len({row[3] for row in result}) > 20


def test_rules_are_indexed_by_rarest_complete_token(spark):
    rules = [
        ("block", "ads.com", "/img/ban"),
        ("block", "x*.com", None),
        ("block", None, "/a*"),
    ]
    token_counts = make_df(
        spark, [(".com", 90), (".ads", 7), ("/img", 3)], token="string", count="int64"
    )
    index = index_rules(create_rule_table(spark, rules), token_counts)
    assert values(index, "rule", "token") == [
        ("*/a*", ""),
        ("ads.com/img/ban", "/img"),
        ("x*.com", ".com"),
    ]


def test_accepts_empty_inputs_and_rejects_invalid_action(spark):
    assert not collect_verdicts(spark, [], queries.URL_RULES)
    assert collect_verdicts(spark, ["s://a/"], []) == [
        ("s://a/", "a", "/", None, "allow")
    ]
    with pytest.raises(SparkRuntimeException, match="allow or block"):
        collect_verdicts(spark, ["s://a/"], [("maybe", "a", "/")])


def test_query_matches_reference_sql(spark, sample_dir):
    expected = run_sql(definitions.URL_VERDICTS_SQL, sample_dir, "pages")
    assert_same(queries.url_verdicts(spark, sample_dir), expected)
