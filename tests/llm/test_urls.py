"""Tests for URL parsing, site rules, and rule mining against brute force. URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations

import pytest

from orderlens.llm import urls
from orderlens.llm.urls import SiteRule
from tests.llm.corpora import with_conflicting_columns
from tests.support import assert_same_rows, make_df, collect_tuples

LABELLED = "url string, blocked boolean"
PAGES = "page_id long, url string"


def sample(seed, count):
    """Yield (url, blocked) pairs, blocking "casino" or "free" plus "pills", with 2% label noise."""
    rng = random.Random(seed)
    for i in range(count):
        host = rng.choice(["free", "shop", "news", "casino"])
        path = rng.choice(["pills", "books", "maps"])
        is_blocked = host == "casino" or (host, path) == ("free", "pills")
        yield f"https://{host}.example/{path}/{seed}{i}", is_blocked != (
            rng.random() < 0.02
        )


def tokens(url):
    host, path = re.fullmatch("https://([^/]*)(.*)", url).groups()
    parts = ("host", host), ("path", path)
    return sorted(
        f"{tag}:{word}" for tag, part in parts for word in re.findall("[a-z]+", part)
    )


@pytest.fixture(scope="module")
def mined(spark):
    rows = [
        *sample(1, 600),
        *sample(1, 50),
        (None, True),
        ("https://news.example/", None),
    ]
    return urls.mine_rules(make_df(spark, LABELLED, rows))


def test_mines_all_itemsets_meeting_min_support_and_confidence(mined):
    total_counts = Counter()
    blocked_counts = Counter()
    for url, is_blocked in sample(1, 600):
        itemsets = [
            itemset for size in (1, 2, 3) for itemset in combinations(tokens(url), size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    expected = [
        (rule, n, n / total_counts[rule])
        for rule, n in blocked_counts.items()
        if n >= 0.9 * total_counts[rule]
    ]
    actual = [(tuple(rule), *rest) for rule, *rest in collect_tuples(mined.drop("key"))]
    assert_same_rows(actual, expected)
    assert ("host:free", "path:pills") in [rule for rule, *_ in actual]


@pytest.mark.parametrize("short_urls", [0, 2])
def test_mines_jointly_predictive_tokens_from_long_urls(spark, short_urls):
    filler = "/".join(letter * 2 for letter in "abcdefghijklmnopqrstuvwxyz")
    paths = [""] * short_urls + [filler] * (4 - short_urls)
    rows = [
        (f"https://free.example/pills/{path}/{n}", True) for n, path in enumerate(paths)
    ]
    for n in range(5):
        rows += [
            (f"https://bets.example/{filler}/{n}", True),
            (f"https://casino.test/{n}", True),
        ]
        rows += [
            (f"https://free.example/{n}", False),
            (f"https://shop.example/pills/{n}", False),
        ]
    total_counts = Counter()
    blocked_counts = Counter()
    for url, is_blocked in rows:
        itemsets = [
            itemset for size in (1, 2, 3) for itemset in combinations(tokens(url), size)
        ]
        total_counts.update(itemsets)
        blocked_counts.update(itemsets * is_blocked)
    expected = [
        (r, n, n / total_counts[r])
        for r, n in blocked_counts.items()
        if n >= max(3, 0.9 * total_counts[r])
    ]

    rules = urls.mine_rules(make_df(spark, LABELLED, rows))
    assert_same_rows(
        [(tuple(rule), *rest) for rule, *rest in collect_tuples(rules.drop("key"))],
        expected,
    )
    pages_df = make_df(spark, PAGES, [(1, "https://free.example/pills")])
    assert urls.apply_rules(pages_df, [], rules).first().verdict == "block"


@pytest.mark.parametrize("broadcast", [0, 1_000])
def test_indexed_rule_lookup_matches_brute_force(spark, mined, monkeypatch, broadcast):
    monkeypatch.setattr(urls, "BROADCAST_RULES", broadcast)
    unseen_urls = [url for url, _ in sample(2, 100)]
    rules = [set(r) for (r,) in collect_tuples(mined, "tokens")]
    expected = [
        "block" if any(r <= set(tokens(url)) for r in rules) else "allow"
        for url in unseen_urls
    ]
    actual = urls.apply_rules(
        make_df(spark, PAGES, list(enumerate(unseen_urls))), [], mined
    )
    assert_same_rows(actual.select("page_id", "verdict"), list(enumerate(expected)))


def test_longest_site_rule_overrides_shorter_and_mined_rules(spark, mined):
    site_rules = [
        SiteRule("block", "test", "/"),
        SiteRule("allow", "casino.test", "/help/"),
    ]
    cases = [
        (
            "x://M.Casino.test/help/1?a#b",
            "m.casino.test",
            "/help/1",
            "casino.test/help/",
            "allow",
        ),
        ("http://casino.test/HELP/", "casino.test", "/HELP/", "test/", "block"),
        ("http://nocasino.test/help/", "nocasino.test", "/help/", "test/", "block"),
        ("http://test?x=/", "test", "", None, "allow"),
        ("http://contest/", "contest", "/", None, "allow"),
        ("://É.casino:80/a://b.test/", "É.casino:80", "/a://b.test/", None, "block"),
        ("a://b/" + "c/" * 50_000, "b", "/" + "c/" * 50_000, None, "allow"),
        ("casino.test/", "", "", None, "allow"),
        (None, "", "", None, "allow"),
        (None, "", "", None, "allow"),
    ]
    pages_df = with_conflicting_columns(
        make_df(spark, PAGES, [(None, url) for url, *_ in cases])
    )
    actual = urls.apply_rules(pages_df, site_rules, mined).select(
        "host", "path", "rule", "verdict"
    )
    assert_same_rows(actual, [case[1:] for case in cases])


def test_mines_no_rules_without_labels(spark):
    rules = urls.mine_rules(make_df(spark, LABELLED, []))
    assert rules.isEmpty()
    assert urls.apply_rules(make_df(spark, PAGES, []), [], rules).isEmpty()
