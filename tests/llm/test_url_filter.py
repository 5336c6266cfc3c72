"""Tests for site list matching and association rule mining against brute force. All URLs are synthetic."""

import random
import re
from collections import Counter
from itertools import combinations
from string import ascii_lowercase

import pytest

from hustings.llm.jobs import SITE_RULES, url_verdicts
from hustings.llm.url_filter import classify_urls, mine_url_rules, build_site_table
from tests.comparison import assert_rows
from tests.llm.corpora import lower_ascii, runs_python, stored, table

PAGES = "page_id long, url string"
LABELS = "url string, label string"


def listed(page_id, url):
    parts = re.search(r"://([^/?#]*)([^?#]*)", url or "")
    host, path = (lower_ascii(parts[1]), parts[2]) if parts else ("", "")

    def matches_site(site):
        domain, slash, path_prefix = site.partition("/")
        return f".{host}".endswith(f".{domain}") and path.startswith(
            slash + path_prefix
        )

    rule = max(filter(matches_site, SITE_RULES), key=len, default=None)
    return page_id, host, path, rule


def labels(spark, rows):
    return (
        table(spark, rows, LABELS).drop("verdict").withColumnRenamed("label", "verdict")
    )


def test_sample_pages(spark, sample_data):
    verdicts = url_verdicts(spark, sample_data)
    assert not runs_python(verdicts)
    verdicts = verdicts.toArrow()
    pages = stored(sample_data, "pages", "page_id", "url")
    assert_rows(verdicts.select(range(4)), [listed(*page) for page in pages])
    for row in verdicts.to_pylist():
        assert row["verdict"] in (
            [SITE_RULES[row["rule"]]] if row["rule"] else ["allow", "block"]
        )
    assert verdicts["mined_rule"].null_count < len(pages)


def test_classifies_edge_case_urls_without_labels(spark, as_if_large):
    urls = [
        None,
        "",
        "example.com/en/",
        "://",
        "http://example.com",
        "http://É.COM/EN/?a/#b",
    ]
    urls += [
        "http://notexample.com/en/",
        "http://a.WWW.example.com/en/x",
        "http://net/es/",
    ]
    urls += [
        "http://x.net:80/es/",
        "http://x.net?u=http://y.net/es/",
        "a\nb://x.net/fr/\n#",
    ]
    urls += ["http://" + "a." * 20_000 + "example.com/en/" + "b/" * 20_000]
    pages = [*enumerate(urls), (None, "http://x.com/")]
    rules_df = mine_url_rules(labels(spark, []))
    sites_df = build_site_table(spark, SITE_RULES)
    classified_df = classify_urls(
        table(spark, pages + pages[:6], PAGES), sites_df, rules_df
    )
    expected = [listed(*page) for page in pages]
    assert_rows(
        classified_df,
        [(*row, SITE_RULES.get(row[-1], "allow"), None, None) for row in expected],
    )
    assert classify_urls(table(spark, [], PAGES), sites_df, rules_df).count() == 0


def test_mined_rules_match_brute_force_and_classify_unlisted_urls(spark, as_if_large):
    rng, examples = random.Random(9), []
    for _ in range(400):
        host, path = rng.choice(["free", "news", "shop"]), rng.sample(
            ["bets", "a", "b", "c"], 2
        )
        is_blocked = (host == "free" and "bets" in path) != (rng.random() < 0.03)
        examples.append((host, path, "block" if is_blocked else "allow"))
    counts = Counter(
        (itemset, verdict)
        for host, path, verdict in examples
        for size in (1, 2)
        for itemset in combinations(
            [f"host:{host}", *sorted(f"path:{p}" for p in path)], size
        )
    )
    strong_rules = {
        itemset: (
            verdict,
            n / 400,
            n / (counts[itemset, "allow"] + counts[itemset, "block"]),
        )
        for (itemset, verdict), n in counts.items()
        if n >= 20 and n / (counts[itemset, "allow"] + counts[itemset, "block"]) >= 0.9
    }
    expected = [
        (list(itemset), *rule)
        for itemset, rule in strong_rules.items()
        if not any(
            set(other) < set(itemset) and strong_rules[other][2] >= rule[2]
            for other in strong_rules
        )
    ]

    rows = [
        (f"http://{host}/{'/'.join(path)}/7", verdict)
        for host, path, verdict in examples
    ]
    rules_df = mine_url_rules(
        labels(spark, [*rows, ("http://free/", None)]), 0.05, 0.9, 2
    )
    assert_rows(rules_df.drop("key"), expected)

    pages = [
        (1, "http://free.org/bets"),
        (2, "http://free.com/bets"),
        (3, "http://free.org/"),
    ]
    classified_df = classify_urls(
        table(spark, pages, PAGES), build_site_table(spark, SITE_RULES), rules_df
    )
    assert_rows(
        classified_df.select("page_id", "verdict", "mined_rule"),
        [(1, "block", "host:free path:bets"), (2, "allow", None), (3, "allow", None)],
    )


def test_frequent_url_with_many_tokens_avoids_combinatorial_explosion(spark):
    frequent_url = "http://spam/" + "/".join(
        a + b for a, b in combinations("abcdefghij", 2)
    )
    rows = [(frequent_url, "block")] * 30 + [("http://news/", "allow")] * 60
    rules_df = mine_url_rules(labels(spark, rows), basket_tokens=6)
    classified_df = classify_urls(
        table(spark, [(1, frequent_url)], PAGES), build_site_table(spark, {}), rules_df
    )
    assert classified_df.first().verdict == "block"


def compute_expected_rules(examples, min_support, min_confidence, max_rule_tokens):
    """Return (antecedent, verdict, support, confidence) rules by counting all path token combinations."""
    antecedent_counts = Counter()
    rule_counts = Counter()
    for tokens, verdict in examples:
        for size in range(1, max_rule_tokens + 1):
            for antecedent in combinations(
                sorted(f"path:{token}" for token in tokens), size
            ):
                antecedent_counts[antecedent] += 1
                rule_counts[antecedent, verdict] += 1
    rules = [
        (*rule, n / len(examples), n / antecedent_counts[rule[0]])
        for rule, n in rule_counts.items()
    ]
    rules = [
        rule for rule in rules if rule[2] >= min_support and rule[3] >= min_confidence
    ]
    return [
        (" ".join(rule[0]), *rule[1:])
        for rule in rules
        if not any(
            set(other[0]) < set(rule[0]) and other[3] >= rule[3] for other in rules
        )
    ]


def get_mined_rules(spark, examples, *settings):
    urls = [(":///" + "/".join(tokens), verdict) for tokens, verdict in examples]
    rules_df = mine_url_rules(labels(spark, urls), *settings)
    assert rules_df.filter("NOT array_contains(antecedent, key)").isEmpty()
    return rules_df.selectExpr(
        "array_join(antecedent, ' ')", "verdict", "support", "confidence"
    )


@pytest.mark.parametrize("long_share", [0.02, 0.5, 1.0])
def test_mines_rules_from_individually_uninformative_tokens_in_long_urls(
    spark, long_share
):
    rng, examples = random.Random(9), []
    for _ in range(200):
        pair = rng.choice(["free", "paid"]), rng.choice(["pills", "books"])
        verdict = "block" if pair in {("free", "pills"), ("paid", "books")} else "allow"
        correlated_tokens = (
            ascii_lowercase[:17] if verdict == "block" else ascii_lowercase[3:20]
        )
        extra_tokens = rng.sample(
            correlated_tokens, 14 if rng.random() < long_share else 2
        )
        examples.append(
            ([*pair, *["gratis"] * (pair[0] == "free"), *extra_tokens], verdict)
        )
    expected = compute_expected_rules(examples, 0.1, 0.9, 3)
    assert {"path:free path:pills", "path:gratis path:pills"} <= {
        rule[0] for rule in expected
    }
    assert_rows(get_mined_rules(spark, examples, 0.1, 0.9, 3), expected)


@pytest.mark.parametrize(
    "settings", [(), (0.005, 0.95, None, 3)], ids=["grown", "counted"]
)
def test_mines_rule_requiring_four_token_antecedent(spark, settings):
    tokens = ["buy", "cheap", "pills", "now"]
    examples = [(tokens, "block")] * 5 + [
        (subset, "allow") for subset in combinations(tokens, 3)
    ] * 5
    expected = compute_expected_rules(examples, 0.005, 0.95, len(tokens))
    assert expected == [("path:buy path:cheap path:now path:pills", "block", 0.2, 1.0)]
    assert_rows(get_mined_rules(spark, examples, *settings), expected)


def test_prunes_itemsets_without_confidence_gain(spark):
    tokens = [a + b for a, b in combinations("abcdefghi", 2)]
    examples = [(subset, "block") for subset in combinations(tokens, 35)] * 20 + [
        (tokens, "allow")
    ]
    expected = [(f"path:{token}", "block", 700 / 721, 700 / 701) for token in tokens]
    assert_rows(get_mined_rules(spark, examples), expected)


def test_does_not_combine_tokens_that_always_co_occur(spark):
    tokens = ["".join(letters) for letters in combinations(ascii_lowercase, 3)]
    examples = [([*tokens, "casino"], "block"), ([*tokens, "library"], "allow")]
    expected = [("path:casino", "block", 0.5, 1.0), ("path:library", "allow", 0.5, 1.0)]
    assert_rows(get_mined_rules(spark, examples), expected)
