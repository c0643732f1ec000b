"""Tests for URL filtering and rule mining. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pyarrow as pa
import pytest
from hypothesis import given, strategies
from pyspark.sql import functions as F
from pyspark.sql.classic.dataframe import DataFrame

from shelfwork.llm import url_filter
from shelfwork.llm.queries import URL_RULES
from shelfwork.llm.url_filter import (
    ALLOW,
    BLOCK,
    MinedRule,
    RuleTokenIndex,
    filter_urls,
    mine_rules,
)


def generate_labelled_urls(count, seed):
    """Yield labelled URLs, blocking those that contain `casino` or both `free` and `download`."""
    rng = random.Random(seed)
    for _ in range(count):
        host = rng.choice(["free", "news", "casino", "shop"])
        segment = rng.choice(["download", "read", "buy"])
        is_blocked = host == "casino" or (host, segment) == ("free", "download")
        yield f"https://{host}.test/{segment}/{rng.getrandbits(40)}", (
            BLOCK if is_blocked else ALLOW
        ), (host, segment)


def make_urls_df(spark, rows):
    return spark.createDataFrame(
        [row[:2] for row in rows], "url string, verdict string"
    )


@pytest.fixture(scope="module")
def mined(spark):
    return mine_rules(
        make_urls_df(
            spark,
            [
                *generate_labelled_urls(900, seed=0),
                (None, BLOCK),
                ("https://casino.test/", None),
            ],
        )
    )


def test_explicit_rules_match_subdomains_and_prefer_longest_match(spark):
    cases = {
        "http://WWW.Example.ORG/en/12?x#y": (
            "www.example.org",
            "/en/12",
            "example.org/en/1",
            BLOCK,
        ),
        "http://example.org/en/21": ("example.org", "/en/21", "org/", ALLOW),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", ALLOW),
        "http://example.org/ES/": ("example.org", "/ES/", "org/", ALLOW),
        "http://example.org?to=/es/": ("example.org", "", None, ALLOW),
        "x://com/de/a\nb://c": ("com", "/de/a\nb://c", "com/de/", BLOCK),
        "http://Ä.com:80/de/": ("Ä.com:80", "/de/", None, ALLOW),
        "http://a.com/de/"
        + "x/" * 100_000: ("a.com", "/de/" + "x/" * 100_000, "com/de/", BLOCK),
        "example.org/es/": ("", "", None, ALLOW),
        "": ("", "", None, ALLOW),
        None: ("", "", None, ALLOW),
    }
    pages_df = make_urls_df(spark, [(url, "stale") for url in cases]).withColumn(
        "host", F.lit(0)
    )
    assert filter_urls(pages_df, URL_RULES, []).select(
        "host", "path", "rule", "verdict"
    ).collect() == list(cases.values())

    rules_df = spark.createDataFrame(
        [(rule.verdict, rule.host, rule.path) for rule in URL_RULES],
        ["verdict", "host", "path"],
    )
    extra_rules_df = spark.range(50_000).selectExpr(
        "'block'", "IF(id % 3 = 0, 'example.org', id || '.test')", "'/x' || id"
    )
    result_df = filter_urls(pages_df, rules_df.union(extra_rules_df), []).select(
        "host", "path", "rule", "verdict"
    )
    assert Counter(result_df.collect()) == Counter(cases.values())


def test_mined_rules_match_brute_force_counts(mined):
    itemset_counts, support = Counter(), Counter()
    for _, verdict, (host, segment) in generate_labelled_urls(900, seed=0):
        for size in (1, 2):
            for tokens in combinations([f"host:{host}", f"path:{segment}"], size):
                itemset_counts[tokens] += 1
                support[verdict, tokens] += 1
    confident_rules = {
        key: count
        for key, count in support.items()
        if count >= 0.95 * itemset_counts[key[1]]
    }
    minimal_rules = {
        (verdict, tokens): count
        for (verdict, tokens), count in confident_rules.items()
        if len(tokens) == 1
        or not any((verdict, (token,)) in confident_rules for token in tokens)
    }
    assert {
        (rule.verdict, rule.tokens): rule.support for rule in mined
    } == minimal_rules
    assert (BLOCK, ("host:free", "path:download")) in minimal_rules


def test_mined_rules_classify_unseen_urls_without_shuffle(spark, mined):
    held_out = [
        *generate_labelled_urls(300, seed=1),
        ("https://casino.org/", ALLOW),
        (None, ALLOW),
    ]
    result_df = filter_urls(make_urls_df(spark, held_out), URL_RULES, mined)
    assert [row.verdict for row in result_df.collect()] == [row[1] for row in held_out]
    assert "Exchange" not in result_df._jdf.queryExecution().executedPlan().toString()


def test_frequent_long_url_yields_one_rule_per_token(spark):
    url = "https://a.test/" + "/".join(f"part{i}" for i in range(60))
    for n_allowed in (0, 2):
        rules = mine_rules(
            make_urls_df(
                spark,
                [(url, BLOCK)] * 100 + [(url, ALLOW)] * n_allowed + [("b://", ALLOW)],
            )
        )
        assert [len(rule.tokens) for rule in rules] == [1] * 62
        assert {(rule.support, rule.confidence) for rule in rules} == {
            (100, 100 / (100 + n_allowed))
        }


def mine_rules_brute_force(rows, min_count=20, min_confidence=0.95):
    itemset_counts, support = Counter(), Counter()
    for _, verdict, words in rows:
        for size in range(1, len(words) + 1):
            for tokens in combinations(sorted(f"path:{word}" for word in words), size):
                itemset_counts[tokens] += 1
                support[verdict, tokens] += 1
    confidences = {
        key: count / itemset_counts[key[1]] for key, count in support.items()
    }
    return {
        MinedRule(verdict, tokens, confidence, support[verdict, tokens])
        for (verdict, tokens), confidence in confidences.items()
        if support[verdict, tokens] >= min_count
        and confidence >= min_confidence
        and all(
            confidences[verdict, subset] < confidence
            for n in range(1, len(tokens))
            for subset in combinations(tokens, n)
        )
    }


@pytest.mark.parametrize(("n_long", "basket_size"), [(6, 10), (300, 10), (300, 0)])
def test_mining_counts_all_tokens_of_long_urls(spark, n_long, basket_size):
    rng, rows = random.Random(0), []
    for length in [rng.randint(2, 7) for _ in range(1500)] + [
        rng.randint(11, 13) for _ in range(n_long)
    ]:
        words = set(rng.sample("abcdefghijklméя", length))
        is_blocked = (
            words >= {"a", "é", "я"} or words >= {"b", "c"} or rng.random() < 0.02
        )
        rows.append(
            ("file:///" + "/".join(words), BLOCK if is_blocked else ALLOW, words)
        )
    expected = mine_rules_brute_force(rows)
    assert {len(rule.tokens) for rule in expected} >= {2, 3}
    assert (
        set(mine_rules(make_urls_df(spark, rows), basket_size=basket_size)) == expected
    )


@pytest.mark.parametrize("basket_size", [10, 0])
def test_mines_five_token_rule(spark, basket_size):
    paths = [words for size in (4, 5) for words in combinations("abcde", size)]
    rows = [
        ("file:///" + "/".join(words), BLOCK if len(words) == 5 else ALLOW)
        for words in paths
    ] * 20
    rules = mine_rules(make_urls_df(spark, rows), basket_size=basket_size)
    assert rules == [
        MinedRule(BLOCK, tuple(f"path:{word}" for word in "abcde"), 1.0, 20)
    ]


def test_mining_does_not_collect_candidate_itemsets(spark, monkeypatch):
    rng = random.Random(0)
    collected = []
    original_collect = DataFrame.collect
    paths = [rng.sample("abcdefgh", 5) for _ in range(2000)]
    rows = [
        (
            "file:///" + "/".join(words),
            BLOCK if {*"ab"} < {*words} else rng.choice([ALLOW, BLOCK]),
        )
        for words in paths
    ]
    monkeypatch.setattr(
        DataFrame,
        "collect",
        lambda df: collected.append(original_collect(df)) or collected[-1],
    )
    assert [rule.tokens for rule in mine_rules(make_urls_df(spark, rows))] == [
        ("path:a", "path:b")
    ]
    assert max(map(len, collected)) == 8


def test_exceeding_rule_size_limit_raises_before_collect(spark, monkeypatch):
    monkeypatch.setattr(url_filter, "MAX_RULE_BYTES", 100)
    with pytest.raises(ValueError, match="min_support"):
        mine_rules(make_urls_df(spark, [("https://a.test/", BLOCK)] * 50))


def test_empty_or_unlabelled_input_yields_no_rules(spark):
    assert (
        mine_rules(make_urls_df(spark, []))
        == mine_rules(make_urls_df(spark, [("https://a.test/", None)] * 50))
        == []
    )
    assert filter_urls(make_urls_df(spark, []), [], []).collect() == []


TOKEN_SET_STRATEGY = strategies.lists(strategies.sampled_from("abcde"), unique=True)


@given(
    strategies.lists(TOKEN_SET_STRATEGY.filter(bool), max_size=6),
    strategies.lists(TOKEN_SET_STRATEGY | strategies.none()),
)
def test_index_lookup_matches_linear_scan(rule_tokens, urls):
    rules = [MinedRule(BLOCK, tuple(tokens), 1.0, 1) for tokens in rule_tokens]
    actual = (
        RuleTokenIndex(rules)
        .first_fitting(pa.array(urls, pa.list_(pa.string())))
        .field("rule")
        .to_pylist()
    )
    assert actual == [
        next((str(rule) for rule in rules if set(rule.tokens) <= set(url or ())), None)
        for url in urls
    ]
