"""Tests for URL rule matching, against a brute-force evaluation of every rule on every URL."""

import re
from fnmatch import fnmatchcase
from itertools import product

import duckdb
import pytest
from pyspark.sql.functions import spark_partition_id

from blockweir.errors import ConfigurationError
from blockweir.llm import url_rules
from blockweir.llm.queries import URL_VERDICTS_SQL, url_verdicts
from blockweir.llm.url_rules import candidate_rules, apply_url_rules
from tests.llm.corpus import load_sample_rows, table, with_extra_columns
from tests.support.compare import assert_same_rows, collect_sorted_rows
from tests.support.sessions import NO_BROADCAST, physical_plan, session_with

PAGES = "page_id long, url string"
RULES = "rule string, verdict string"

EDGE_CASE_URLS = [
    None,
    "",
    "example.net/en/",
    "http://example.net",
    "HTTP://WWW.Example.NET/en/a?x#y",
    "http://example.net/EN/",
    "http://badexample.net/en/",
    "http://example.net:80/",
    "http://user@example.net/en/",
    "http://net/",
    "http://internet/",
    "http://a.com/b.net/",
    "http://a.com?next=http://b.net/",
    "http://Ä.org/fr/\nx",
    "http://example.com/de",
    "http://" + "a." * 50_000 + "example.com/de/" + "b" * 100_000,
]


def test_verdicts_match_brute_force(spark, tmp_path):
    urls = [
        *EDGE_CASE_URLS,
        *(row["url"] for row in load_sample_rows("pages", "sf0.01")),
    ]
    table(
        spark, [*enumerate(urls), (4, urls[4]), (None, urls[9])], PAGES
    ).write.parquet(f"{tmp_path}/pages.parquet")
    result = url_verdicts(spark, str(tmp_path))
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW pages AS FROM '{tmp_path}/pages.parquet/*.parquet'"
        )
        assert_same_rows(result.collect(), connection.sql(URL_VERDICTS_SQL).fetchall())
    assert not any(
        operator in physical_plan(result)
        for operator in ("Python", "Arrow", "NestedLoop", "Cartesian")
    )


@pytest.mark.parametrize("max_broadcast_bytes", [0, 1 << 20])
def test_wildcards_end_anchors_and_tie_breaking(
    spark, monkeypatch, max_broadcast_bytes
):
    monkeypatch.setattr(url_rules, "MAX_BROADCAST_BYTES", max_broadcast_bytes)
    rules = [
        ("/*.exe$", "block"),
        ("ads*.Example.com", "block"),
        ("/*?*sid=", "block"),
        ("*bet*", "block"),
    ]
    rules += [
        ("a.org/x", "allow"),
        ("a.org/x", "block"),
        ("a.org/x", "block"),
        ("a.org/xy", "allow"),
    ]
    rules += [("a.org/(+", "allow"), (None, "block"), ("", "block")]
    expected = [
        ("http://a.io/b/setup.exe", "/*.exe$", "block"),
        ("http://a.io/setup.exe.txt", None, "block"),
        ("http://x.ads7.example.com", "ads*.Example.com", "block"),
        ("http://ads.example.community/", None, "block"),
        ("http://a.io/p?a=1&phpsid=2", "/*?*sid=", "block"),
        ("http://alphabets.io/", "*bet*", "block"),
        ("http://a.io/bet", None, "block"),
        ("http://a.org/xz", "a.org/x", "block"),
        ("http://a.org/xyz", "a.org/xy", "allow"),
        ("http://a.org/(+)", "a.org/(+", "allow"),
    ]
    pages = with_extra_columns(
        table(spark, [row[:1] for row in expected], "url string"),
        "rule",
        "_best",
        "_key_hash",
    )
    result = apply_url_rules(pages, table(spark, rules, RULES), default="block")
    assert collect_sorted_rows(result, "url", "rule", "verdict", "_key_hash") == sorted(
        (*row, "_key_hash") for row in expected
    )


def test_all_short_wildcard_rules_agree_with_fnmatch(spark):
    def generate_strings(alphabet: str, max_length: int) -> list[str]:
        return [
            "".join(chars)
            for length in range(1, max_length + 1)
            for chars in product(alphabet, repeat=length)
        ]

    def matches_host(host: str, pattern: str) -> bool:
        return fnmatchcase(host, pattern) or fnmatchcase(host, f"*.{pattern}")

    cases = list(product(generate_strings("a.", 5), generate_strings("a.*", 5)))
    should_match = {
        (f"h/{text}", f"h/{pattern}$"): fnmatchcase(text, pattern)
        for text, pattern in cases
    }
    should_match |= {
        (f"i/{text}", f"i/{pattern}"): fnmatchcase(text, f"{pattern}*")
        for text, pattern in cases
    }
    should_match |= {
        (f"{text}/p", f"{pattern}/p"): matches_host(text, pattern)
        for text, pattern in cases
    }
    addresses = table(
        spark, {(address,) for address, _ in should_match}, "address string"
    )
    rules = table(spark, {(rule, "block") for _, rule in should_match}, RULES)
    matches = candidate_rules(addresses, rules).filter("regexp_like(address, pattern)")
    assert collect_sorted_rows(matches, "address", "rule") == sorted(
        filter(should_match.get, should_match)
    )


def test_wildcards_avoid_catastrophic_backtracking_on_long_urls(spark):
    rules = table(spark, [("/*a*a*a*a*z", "block"), ("*b*b*b*y/", "block")], RULES)
    long_url = f"http://{'b' * 5_000}.org/{'a' * 100_000}"
    pages = table(spark, [(1, long_url), (2, f"{long_url}z")], PAGES)
    assert collect_sorted_rows(apply_url_rules(pages, rules), "page_id", "verdict") == [
        (1, "allow"),
        (2, "block"),
    ]


def test_candidates_are_limited_to_rules_indexed_by_a_url_token(spark):
    addresses = table(
        spark, [(f"www.site{n}.com/news/",) for n in range(200)], "address string"
    )
    rules = table(
        spark, [(f"site{n}.com/news/", "block") for n in range(100, 400)], RULES
    )
    candidates = collect_sorted_rows(
        candidate_rules(addresses, rules), "address", "token"
    )
    assert candidates == [
        (f"www.site{n}.com/news/", f"site{n}") for n in range(100, 200)
    ]


def test_shuffle_join_avoids_partition_skew(spark, monkeypatch):
    plans, materialized = [], url_rules.materialized
    monkeypatch.setattr(url_rules, "MAX_BROADCAST_BYTES", 0)
    monkeypatch.setattr(
        url_rules,
        "materialized",
        lambda df: plans.append(physical_plan(df)) or materialized(df),
    )
    settings = NO_BROADCAST | {
        "spark.sql.adaptive.enabled": "false",
        "spark.sql.shuffle.partitions": "16",
    }
    session = session_with(spark, settings)
    addresses = session.range(20_000).selectExpr(
        "'www.site' || id || '.com/' AS address"
    )
    candidates = candidate_rules(
        addresses, table(session, [("com/", "block"), ("*bet*", "block")], RULES)
    )
    partition_sizes = [
        row_count
        for _, row_count in candidates.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2 * 20_000 and max(partition_sizes) < 20_000 / 3
    assert re.findall(
        r"Exchange hashpartitioning\(token.*\n.*?(\w+)\(keys", plans[0]
    ) == ["HashAggregate"]


def test_empty_inputs_and_invalid_verdicts(spark):
    pages = table(spark, [(1, "http://a.net/")], PAGES)
    assert collect_sorted_rows(
        apply_url_rules(pages, table(spark, [], RULES)), "rule", "verdict"
    ) == [(None, "allow")]
    assert (
        apply_url_rules(
            pages.limit(0), table(spark, [("net/", "block")], RULES)
        ).collect()
        == []
    )
    with pytest.raises(ConfigurationError, match="2 rules"):
        apply_url_rules(pages, table(spark, [("net/", "deny"), ("org/", None)], RULES))
