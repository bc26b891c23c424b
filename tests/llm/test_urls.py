"""Test site rules against hand-written cases and mined rules against brute force. All URLs are synthetic."""

import random
from collections import Counter
from itertools import combinations

import pytest

from starmart.llm import queries
from starmart.llm.urls import (
    TokenRule,
    apply_site_rules,
    classify_urls,
    mine_token_rules,
    tokenize_url,
)
from tests.compare import assert_same_rows, to_comparable_rows
from tests.llm.corpus import read_table, table

LABELLED_URL_SCHEMA = "url string, verdict string"


def brute_force_url_rules(labelled_df, min_support):
    examples = to_comparable_rows(
        labelled_df.where("verdict IS NOT NULL").select(tokenize_url("url"), "verdict")
    )
    counts, candidates = Counter(), [
        ((), tokens, verdict) for tokens, verdict in examples
    ]
    while candidates:
        candidates = [
            ((*itemset, token), tokens, verdict)
            for itemset, tokens, verdict in candidates
            for token in tokens
            if not itemset or token > itemset[-1]
        ]
        counts.update((itemset, verdict) for itemset, _, verdict in candidates)
        candidates = [
            c
            for c in candidates
            if counts[c[0], "allow"] + counts[c[0], "block"]
            >= min_support * len(examples)
        ]
    rules = [
        TokenRule(
            *key, support, support / (counts[key[0], "allow"] + counts[key[0], "block"])
        )
        for key, support in counts.items()
    ]
    strong_rules = [
        rule
        for rule in rules
        if rule.support >= min_support * len(examples) and rule.confidence >= 0.9
    ]
    return {
        rule
        for rule in strong_rules
        if not any(
            set(other.tokens) < set(rule.tokens)
            and other.verdict == rule.verdict
            and other[3] >= rule[3]
            for other in strong_rules
        )
    }


def test_longest_matching_site_rule_takes_precedence(spark):
    expected = [
        (
            "https://WWW.Example.NET/en/a?b#c",
            "www.example.net",
            "/en/a",
            "example.net/en/",
            "allow",
        ),
        ("http://example.net/EN/", "example.net", "/EN/", "net/", "block"),
        ("http://notexample.net/en/", "notexample.net", "/en/", "net/", "block"),
        ("http://org/fr/x\ny", "org", "/fr/x\ny", "org/fr/", "allow"),
        ("http://internet/", "internet", "/", None, None),
        ("http://example.net", "example.net", "", None, None),
        ("http://example.net:80/", "example.net:80", "/", None, None),
        ("x://É.com?next=http://a.net/", "É.com", "", None, None),
        ("example.net/en/", "", "", None, None),
        ("", "", "", None, None),
        (None, "", "", None, None),
    ]
    pages_df = table(spark, [row[:1] for row in expected], "url string")
    assert_same_rows(apply_site_rules(pages_df, queries.SITE_RULES), expected)


def test_mined_rules_match_brute_force(spark):
    rng = random.Random(1)
    words = "free win casino news shop blog pills docs".split()
    urls = [
        f"http://{'-'.join(rng.sample(words, 2))}.test/{rng.choice(words)}/{n}"
        for n in range(600)
    ]
    verdicts = [
        "block" if "casino." in url or ("free" in url and "win" in url) else "allow"
        for url in urls
    ]
    labelled_df = table(
        spark,
        [*zip(urls, verdicts), (None, "allow"), (urls[0], None)],
        LABELLED_URL_SCHEMA,
    )

    mined_rules = mine_token_rules(labelled_df, min_support=0.01)
    assert set(mined_rules) == brute_force_url_rules(labelled_df, 0.01)
    assert (("host:free", "host:win"), "block") in {rule[:2] for rule in mined_rules}

    classified_df = classify_urls(
        labelled_df, [], mined_rules, default="unsure"
    ).select(tokenize_url("url"), "verdict")
    for tokens, verdict in to_comparable_rows(classified_df):
        assert verdict == next(
            (rule.verdict for rule in mined_rules if set(rule.tokens) <= set(tokens)),
            "unsure",
        )


@pytest.mark.parametrize("n_long", [8, 100, 200])
def test_combines_host_and_query_tokens_of_long_urls(spark, n_long):
    rng, rows = random.Random(2), []
    for n in range(200):
        host = rng.choice(["free", "news"])
        query = rng.choice(["win-now", "read"])
        path = "/".join(
            f"f{segment}" for segment in rng.sample(range(40), 16 if n < n_long else 2)
        )
        rows.append(
            (
                f"http://{host}.test/{path}?{query}",
                "block" if (host, query) == ("free", "win-now") else "allow",
            )
        )
    labelled_df = table(spark, rows, LABELLED_URL_SCHEMA)
    mined_rules = mine_token_rules(labelled_df, min_support=0.1)
    assert sorted(mined_rules) == sorted(brute_force_url_rules(labelled_df, 0.1))
    assert {("host:free", "query:win"), ("host:free", "query:now")} <= {
        rule.tokens for rule in mined_rules
    }


@pytest.mark.parametrize(("size", "n_folders"), [(4, 0), (6, 0), (5, 14)])
def test_mines_rules_requiring_many_tokens(spark, size, n_folders):
    rng = random.Random(3)
    words = [f"w{n}" for n in range(size)]
    rows = []
    for query_words in [words, *combinations(words, size - 1)] * 30:
        path = "/".join(f"f{segment}" for segment in rng.sample(range(70), n_folders))
        rows.append(
            (
                f"http://a.test/{path}?{'-'.join(query_words)}",
                "block" if len(query_words) == size else "allow",
            )
        )
    labelled_df = table(spark, rows, LABELLED_URL_SCHEMA)
    mined_rules = mine_token_rules(labelled_df, min_support=0.1)
    assert (
        TokenRule(tuple(f"query:{word}" for word in words), "block", 30, 1.0)
        in mined_rules
    )
    assert sorted(mined_rules) == sorted(brute_force_url_rules(labelled_df, 0.1))
    assert_same_rows(
        classify_urls(labelled_df.select("url"), [], mined_rules).select(
            "url", "verdict"
        ),
        rows,
    )


def test_prunes_tokens_that_do_not_reduce_false_positives(spark):
    # All 2**40 itemsets are frequent but below the confidence threshold.
    urls = [
        "http://a.test/" + "/".join(f"t{n}" for n in range(depth))
        for depth in range(1, 41)
    ]
    rows = [(url, verdict) for url in urls for verdict in ("allow", "block")] * 2
    assert mine_token_rules(table(spark, rows, LABELLED_URL_SCHEMA)) == []


def test_mining_does_not_truncate_long_repeated_url(spark):
    long_url = "http://a.test/" + "/".join(f"t{n}" for n in range(200))
    mined_rules = mine_token_rules(
        table(
            spark,
            [(long_url, "block")] * 3 + [("http://a.test/", "allow")] * 3,
            LABELLED_URL_SCHEMA,
        )
    )
    assert {rule.tokens for rule in mined_rules} == {
        (f"path:t{n}",) for n in range(200)
    }


def test_unmatched_urls_default_to_allow_without_labels(spark):
    assert mine_token_rules(table(spark, [], LABELLED_URL_SCHEMA)) == []
    classified_df = classify_urls(
        table(spark, [(None,), ("http://a.net/",)], "url string"),
        queries.SITE_RULES,
        [],
    )
    assert_same_rows(
        classified_df.select("url", "verdict"),
        [(None, "allow"), ("http://a.net/", "block")],
    )


def test_url_verdicts_cover_every_page_and_site_rules_take_precedence(
    spark, sample_dir
):
    rows = queries.url_verdicts(spark, sample_dir).collect()
    verdict_by_rule = {
        rule.host + rule.path: rule.verdict for rule in queries.SITE_RULES
    }
    assert sorted(row.page_id for row in rows) == sorted(
        read_table(sample_dir, "pages")["page_id"].to_pylist()
    )
    assert all(
        row.verdict == verdict_by_rule[row.rule] and row.token_rule is None
        for row in rows
        if row.rule
    )
    assert {row.verdict for row in rows if row.token_rule} == {"allow", "block"}
