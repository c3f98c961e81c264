"""URL filtering against an arbitrarily large list of allow and block rules, in pure Spark SQL.

Each rule is indexed by its rarest literal token, the one that occurs in the fewest URLs. URLs are
joined to the index on their tokens, and only the candidate rules are evaluated as regexes.
"""

from __future__ import annotations

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from earshot.llm.documents import unpack
from earshot.operators.joins import lookup_join
from earshot.sources.scratch import ScratchSpace, materialize

_URL_COLUMNS = ["host", "path"]

_URL_TOKEN_PATTERN = "[A-Za-z0-9]+"
# Skip rule tokens adjacent to a wildcard, since they may match only part of a URL token.
_RULE_TOKEN_PATTERN = "(?<![A-Za-z0-9*])[A-Za-z0-9]++(?![*])"


def create_rule_table(
    spark: SparkSession, rules: Iterable[tuple[str, str, str]]
) -> DataFrame:
    """Create a DataFrame from a small list of (action, host, path) rules."""
    rows = F.array(*(F.struct(*map(F.lit, rule)) for rule in rules))
    typed_rows = rows.cast("array<struct<action string, host string, path string>>")
    return spark.range(0, 1, 1, 1).select(F.inline(typed_rows))


def classify_urls(
    pages: DataFrame, rules: DataFrame, default: str = "allow"
) -> DataFrame:
    """Add the ``host`` and ``path`` of each ``url``, the best matching ``rule`` and a ``verdict``.

    The host runs from the first ``://`` to the next ``/``, ``?`` or ``#``, with ASCII letters
    lowercased, and the path from there to the next ``?`` or ``#``. Both are empty if the url is
    null or has no ``://``.

    ``rules`` has ``action`` (allow or block), ``host`` and ``path``. A rule matches its host and
    all subdomains if its path is a prefix of the url's; ``*`` is a wildcard within either part. The
    longest rule takes precedence; ties go to block rules, then to the lexicographically last rule.
    If no rule matches, ``rule`` is null and the verdict is ``default``.

    A rule's null host defaults to ``*`` and its null path to empty; an invalid action raises an
    error. Duplicate pages are preserved and rules are deduplicated. Empty ``pages`` returns an
    empty result.
    """
    host_and_path = F.regexp_extract(F.coalesce("url", F.lit("")), "://([^?#]*)", 1)
    parsed_pages = pages.select(
        F.struct("*").alias("row"),
        _ascii_lower(F.substring_index(host_and_path, "/", 1)).alias("host"),
        F.regexp_extract(host_and_path, "(?s)/.*", 0).alias("path"),
    )
    with ScratchSpace(pages.sparkSession) as scratch:
        distinct_urls = scratch.store(parsed_pages.select(*_URL_COLUMNS).distinct())
        tokens = distinct_urls.withColumn(
            "token", F.explode(_extract_tokens(F.col("path"), _URL_TOKEN_PATTERN))
        )
        index = scratch.store(index_rules(rules, tokens.groupBy("token").count()))
        precedence = F.struct(
            F.length("rule"), F.col("action") == "block", "rule", "action"
        )
        best_matches = materialize(
            lookup_join(
                tokens, index, ["token"], condition="concat(host, path) RLIKE pattern"
            )
            .groupBy(*_URL_COLUMNS)
            .agg(F.max(precedence).alias("winner"))
            .select(*_URL_COLUMNS, "winner.rule", "winner.action")
        )
    result = F.struct(
        *_URL_COLUMNS, "rule", F.coalesce("action", F.lit(default)).alias("verdict")
    )
    return unpack(
        lookup_join(parsed_pages, best_matches, _URL_COLUMNS, "left").select(
            "row", result.alias("result")
        )
    )


def index_rules(rules: DataFrame, token_counts: DataFrame) -> DataFrame:
    """Return each ``rule`` with its ``action``, its regex ``pattern`` and its rarest ``token``.

    A rule with no literal token is indexed by the empty token, which every URL has.
    """
    action = F.when(F.col("action").isin("allow", "block"), F.col("action"))
    rules = rules.select(
        action.otherwise(F.raise_error("a rule must allow or block")).alias("action"),
        _ascii_lower(F.coalesce("host", F.lit("*"))).alias("host"),
        F.coalesce("path", F.lit("")).alias("path"),
    )
    pattern = F.concat(
        F.lit(r"(?s)\A(?:[^/]*\.)?"),
        _wildcard_to_regex("host", "[^/]*"),
        F.lit(r"(?=/|\z)"),
        _wildcard_to_regex("path", ".*"),
    )
    rule_tokens = rules.select(
        F.concat(*_URL_COLUMNS).alias("rule"),
        "action",
        pattern.alias("pattern"),
        F.explode(
            _extract_tokens(F.concat("path", F.lit("*")), _RULE_TOKEN_PATTERN)
        ).alias("token"),
    )
    sort_key = F.expr("struct(token = '', nvl(count, 0), -length(token), token)")
    return (
        lookup_join(rule_tokens, token_counts, ["token"], "left")
        .groupBy("rule", "action", "pattern")
        .agg(F.min(sort_key).token.alias("token"))
    )


def _extract_tokens(path: Column, token_pattern: str) -> Column:
    """Return the distinct host and ``path`` tokens, prefixed by source, plus the empty token."""

    def extract_with_prefix(text: Column, prefix: str) -> Column:
        tokens = F.regexp_extract_all(text, F.lit(token_pattern), 0)
        return F.transform(tokens, lambda token: F.concat(F.lit(prefix), token))

    return F.array_append(
        F.array_union(
            extract_with_prefix(F.col("host"), "."), extract_with_prefix(path, "/")
        ),
        "",
    )


def _wildcard_to_regex(column: str, wildcard_regex: str) -> Column:
    escaped = F.regexp_replace(column, r"[\p{Punct}&&[^*]]", r"\\$0")
    return F.replace(escaped, F.lit("*"), F.lit(wildcard_regex))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
