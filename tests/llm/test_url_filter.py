"""Test the glob automaton against regular expressions, and the filter rules on edge-case URLs."""

import random
import re

import pyarrow as pa

from swipesift.llm.queries import SITE_RULES, SPAM_RULES
from swipesift.llm.url_filter import BLOCK, Automaton, SiteRule, classify_urls
from swipesift.operators.arrays import Ragged
from tests.llm.corpus import table, with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string"


def as_expression(glob):
    host, slash, path = map(re.escape, glob.partition("/"))
    host = host.replace(r"\*", "[^/]*").replace(r"\?", "[^/]")
    return re.compile(host + slash + path.replace(r"\*", ".*").replace(r"\?", "."))


def test_first_matching_glob_agrees_with_regex():
    rng = random.Random(0)
    globs = ["".join(rng.choices("aabbé./*?", k=rng.randint(4, 9))) for _ in range(300)]
    globs += ["a" * 150 + "*b", ""]
    texts = ["".join(rng.choices("aabbé./", k=rng.randint(0, 12))) for _ in range(3000)]
    texts += ["a" * 149 + "cb", "a" * 150 + "cb"]
    for selected_globs in (globs, globs[-2:]):
        patterns = [*map(as_expression, selected_globs), re.compile(".*")]
        expected = [
            next(i for i, pattern in enumerate(patterns) if pattern.fullmatch(text))
            for text in texts
        ]
        assert (
            Automaton(selected_globs)
            .first_matches(Ragged.from_binary(pa.array(texts)))
            .tolist()
            == expected
        )


def test_longest_matching_rule_takes_precedence(spark):
    # All URLs are synthetic.
    cases = [
        (
            "https://W.Example.ORG/es/a?b#c",
            "w.example.org",
            "/es/a",
            "example.org/es/",
            "block",
        ),
        (
            "http://example.org/en/19",
            "example.org",
            "/en/19",
            "example.org/en/1",
            "block",
        ),
        ("http://example.org/ES/", "example.org", "/ES/", "org/", "allow"),
        ("http://notexample.org/es/", "notexample.org", "/es/", "org/", "allow"),
        ("http://example.org?/es/", "example.org", "", None, "allow"),
        ("http://a.net/b.com/de/", "a.net", "/b.com/de/", None, "allow"),
        ("http://a.com:80/de/", "a.com:80", "/de/", None, "allow"),
        ("x://com/de/\n://y", "com", "/de/\n://y", "com/de/", "block"),
        ("http://casino.com/fr/1", "casino.com", "/fr/1", "com/fr/", "allow"),
        ("http://ÉCasino.net", "Écasino.net", "", None, "block"),
        ("http://a.net/casino", "a.net", "/casino", None, "allow"),
        (
            "http://a.com/de/" + "x" * 20_000,
            "a.com",
            "/de/" + "x" * 20_000,
            "com/de/",
            "block",
        ),
        ("example.org/es/", "", "", None, "allow"),
        ("", "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ] * 2
    pages = with_conflicting_columns(
        table(spark, [(None, case[0]) for case in cases], PAGES_SCHEMA)
    )
    classified_df = classify_urls(pages, SITE_RULES, SPAM_RULES).select(
        "url", "host", "path", "rule", "verdict"
    )
    assert sorted(map(tuple, classified_df.collect()), key=str) == sorted(
        cases, key=str
    )


def test_asterisk_in_site_rule_is_literal(spark):
    pages = table(spark, [(1, "x://a/*b"), (2, "x://a/cb")], PAGES_SCHEMA)
    classified_df = classify_urls(pages, [SiteRule(BLOCK, "A", "/*b")]).orderBy(
        "page_id"
    )
    assert [row.rule for row in classified_df.collect()] == ["a/*b", None]


def test_empty_rules_and_empty_input(spark):
    assert (
        classify_urls(table(spark, [(1, "x://a/")], PAGES_SCHEMA), [], default=BLOCK)
        .first()
        .verdict
        == BLOCK
    )
    assert classify_urls(table(spark, [], PAGES_SCHEMA), SITE_RULES).collect() == []
