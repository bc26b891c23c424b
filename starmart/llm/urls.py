"""URL allow/block classification using site rules, with association rules mined from labelled URLs as a fallback."""

from __future__ import annotations

import math
from collections import Counter, defaultdict
from collections.abc import Collection, Iterable, Iterator, Sequence
from functools import reduce
from itertools import combinations, product
from string import ascii_lowercase, ascii_uppercase
from typing import NamedTuple

import pyarrow as pa
from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmart.llm.batches import map_rows
from starmart.llm.expressions import text_or_empty, with_fields
from starmart.sources.scratch import stage

ALLOW, BLOCK = "allow", "block"
MIN_SUPPORT = 0.005
MIN_CONFIDENCE = 0.9
# FP-growth enumerates every subset of a frequent basket, so URLs with more frequent tokens are mined level-wise.
BASKET_TOKENS = 12

_URL_PATTERN = "://([^/?#]*)([^?#]*)([^#]*)"
_ITEMSET_COUNTS_SCHEMA = "combo array<string>, verdict string, count bigint"

Itemset = tuple[str, ...]


class SiteRule(NamedTuple):
    """A verdict for a host and all its subdomains, limited to paths that start with ``path``."""

    verdict: str
    host: str
    path: str


class TokenRule(NamedTuple):
    """A verdict for URLs that contain all of ``tokens``, supported by ``support`` labelled URLs."""

    tokens: Itemset
    verdict: str
    support: int
    confidence: float


class TokenIndex:
    """An inverted index of token itemsets. Each is indexed by its rarest token to reduce subset checks."""

    def __init__(self, itemsets: Sequence[Sequence[str]]) -> None:
        token_counts = Counter(token for itemset in itemsets for token in itemset)
        self._postings: dict[str, list[tuple[int, frozenset[str]]]] = defaultdict(list)
        for i, itemset in enumerate(itemsets):
            self._postings[min(itemset, key=token_counts.get)].append(
                (i, frozenset(itemset))
            )

    def matches(self, tokens: Iterable[str]) -> list[int]:
        """Return the indices of the itemsets that are subsets of ``tokens``."""
        token_set = set(tokens)
        return [
            i
            for token in token_set
            for i, itemset in self._postings.get(token, ())
            if itemset <= token_set
        ]


def tokenize_url(url: str) -> Column:
    """Split a URL into distinct lowercase alphanumeric tokens prefixed with ``host:``, ``path:`` or ``query:``."""

    def tokenize_part(group: int, part: str) -> Column:
        content = F.lower(F.regexp_extract(text_or_empty(url), _URL_PATTERN, group))
        words = F.regexp_extract_all(content, F.lit(r"[\p{L}\p{N}]+"), 0)
        return F.transform(words, lambda word: F.concat(F.lit(f"{part}:"), word))

    return F.array_distinct(
        F.concat(
            *(tokenize_part(*part) for part in enumerate(("host", "path", "query"), 1))
        )
    )


def apply_site_rules(
    pages: DataFrame, rules: Sequence[SiteRule], url: str = "url"
) -> DataFrame:
    """Add ``host``, ``path``, and the longest matching ``rule`` and its ``verdict`` (both null if none matches).

    The host follows the first ``://``, with ASCII letters lowercased, and the path ends at ``?`` or ``#``. Both
    are empty if the URL is null or has no ``://``. Ties between rules of equal length go to the first listed.
    """
    host, path = (
        F.regexp_extract(text_or_empty(url), _URL_PATTERN, group) for group in (1, 2)
    )
    parsed = pages.withColumns(
        {"host": F.translate(host, ascii_uppercase, ascii_lowercase), "path": path}
    )

    def add_rule_branch(case_expr: Column, rule: SiteRule) -> Column:
        is_match = F.concat(F.lit("."), "host").endswith(f".{rule.host}") & F.col(
            "path"
        ).startswith(rule.path)
        return case_expr.when(
            is_match, F.struct(F.lit(rule.host + rule.path), F.lit(rule.verdict))
        )

    longest_first = sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    matched_rule = reduce(add_rule_branch, longest_first, F.when(F.lit(False), None))
    return with_fields(
        parsed, matched_rule.cast("struct<rule: string, verdict: string>")
    )


def mine_token_rules(
    labelled: DataFrame,
    url: str = "url",
    verdict: str = "verdict",
    min_support: float = MIN_SUPPORT,
    min_confidence: float = MIN_CONFIDENCE,
) -> list[TokenRule]:
    """Mine association rules that predict a verdict from token itemsets of any size, highest confidence first.

    A rule must be supported by at least a ``min_support`` fraction of the labelled rows (minimum two rows), which
    bounds the rule count regardless of input size. Its confidence must reach ``min_confidence`` and exceed that of
    every proper subset. FP-growth generates candidate itemsets, which are then counted exactly. URLs with more than
    ``BASKET_TOKENS`` frequent tokens generate candidates level-wise, so no rule is missed regardless of URL length.
    Mining stops when no itemset can be extended into a new rule.

    Rows with a null verdict are ignored, duplicate rows are all counted, and empty input yields no rules.
    """
    with_verdict = labelled.where(F.isnotnull(verdict))
    examples = stage(
        with_verdict.select(
            tokenize_url(url).alias("tokens"), F.col(verdict).alias("verdict")
        )
    )
    min_count = max(2, math.ceil(min_support * examples.count()))
    token_groups = _find_frequent_tokens(examples, min_count)
    if not token_groups:
        return []
    examples = examples.withColumn(
        "tokens", F.filter("tokens", lambda token: token.isin(list(token_groups)))
    )

    # A rule is supported by at least ``min_count - slack`` short URLs, or by more than ``slack`` long ones.
    is_long = F.size("tokens") > BASKET_TOKENS
    n_long = examples.where(is_long).count()
    slack = min(n_long, (min_count - 1) // 2)
    frequent_itemsets = _mine_frequent_itemsets(
        examples.where(~is_long), min_count - slack
    )
    previous_level = []
    current_level = _build_supported_rules(
        examples, {(token,) for token in token_groups}, min_count
    )
    rules = list(current_level)
    while extendable := _find_extendable_itemsets(current_level, previous_level):
        candidates = _filter_by_subsets(frequent_itemsets, extendable)
        if n_long > slack:
            candidates |= _extend_itemsets(
                examples.where(is_long), extendable, slack + 1
            )
        previous_level = current_level
        current_level = _build_supported_rules(examples, candidates, min_count)
        rules += current_level

    expanded_rules = [
        rule._replace(tokens=tuple(sorted(tokens)))
        for rule in _prune_redundant_rules(
            [rule for rule in rules if rule.confidence >= min_confidence]
        )
        for tokens in product(*map(token_groups.get, rule.tokens))
    ]
    return sorted(
        expanded_rules,
        key=lambda rule: (-rule.confidence, -rule.support, len(rule.tokens), rule),
    )


def classify_urls(
    pages: DataFrame,
    site_rules: Sequence[SiteRule],
    token_rules: Sequence[TokenRule],
    url: str = "url",
    default: str = ALLOW,
) -> DataFrame:
    """Add the columns of ``apply_site_rules``, with a ``verdict`` for every row.

    If no site rule matches, the first matching token rule applies and is recorded in ``token_rule`` with its
    ``confidence``. If no token rule matches either, as for a null or empty URL, the verdict is ``default``. All
    tokens are used regardless of URL length, and identical URLs get the same verdict. Requires no shuffle.
    """
    index = TokenIndex([rule.tokens for rule in token_rules])

    def resolve_verdict(
        site_verdict: str | None, tokens: list[str]
    ) -> tuple[str, str | None, float | None]:
        rule_indices = [] if site_verdict else index.matches(tokens)
        if not rule_indices:
            return site_verdict or default, None, None
        rule = token_rules[min(rule_indices)]
        return rule.verdict, " ".join(rule.tokens), rule.confidence

    schema = "verdict string, token_rule string, confidence double"
    decision = map_rows(
        resolve_verdict,
        schema,
        F.col("verdict"),
        F.when(F.isnull("verdict"), tokenize_url(url)),
    )
    return with_fields(apply_site_rules(pages, site_rules, url), decision)


def _find_frequent_tokens(examples: DataFrame, min_count: int) -> dict[str, list[str]]:
    """Find the tokens that occur in at least ``min_count`` URLs.

    Tokens that occur in exactly the same URLs are grouped under one representative, and only that one is mined.
    """
    exploded = examples.select(
        F.xxhash64("tokens").cast("decimal(28,0)").alias("url"),
        F.explode("tokens").alias("token"),
    )
    token_stats = exploded.groupBy("token").agg(
        F.count("*").alias("n_urls"), F.sum("url")
    )
    token_groups = defaultdict(list)
    for token, n_urls, fingerprint in sorted(
        token_stats.where(F.col("n_urls") >= min_count).collect()
    ):
        token_groups[n_urls, fingerprint].append(token)
    return {tokens[0]: tokens for tokens in token_groups.values()}


def _mine_frequent_itemsets(examples: DataFrame, min_count: int) -> DataFrame:
    """Use FP-growth to find multi-token itemsets (``combo``) in at least ``min_count`` URLs with the same verdict."""
    baskets = examples.select(
        F.array_append("tokens", F.concat(F.lit("verdict:"), "verdict")).alias("items")
    )
    n_baskets = baskets.count()
    if n_baskets < min_count:
        return examples.select(F.col("tokens").alias("combo")).limit(0)
    itemsets = (
        FPGrowth(minSupport=(min_count - 0.5) / n_baskets).fit(baskets).freqItemsets
    )
    tokens = F.sort_array(F.filter("items", lambda item: ~item.startswith("verdict:")))
    candidates = itemsets.where(
        (F.size(tokens) < F.size("items")) & (F.size(tokens) > 1)
    )
    return stage(candidates.select(tokens.alias("combo")))


def _find_extendable_itemsets(
    rules: Sequence[TokenRule], previous_level: Sequence[TokenRule]
) -> set[Itemset]:
    """Return the itemsets of ``rules`` that can be extended. ``previous_level`` holds the rules one token shorter.

    An itemset is extendable if it still has false positives and each of its tokens excludes a URL with another
    verdict. A token that excludes none is redundant in any longer rule too: dropping it cannot lower the confidence.
    """

    def count_errors(rule: TokenRule) -> int:
        return round(rule.support / rule.confidence) - rule.support

    error_counts = {
        (rule.tokens, rule.verdict): count_errors(rule) for rule in previous_level
    }

    def needs_every_token(rule: TokenRule) -> bool:
        subsets = combinations(rule.tokens, len(rule.tokens) - 1)
        return all(
            error_counts.get((subset, rule.verdict), 0) > count_errors(rule)
            for subset in subsets
            if subset
        )

    return {
        rule.tokens for rule in rules if rule.confidence < 1 and needs_every_token(rule)
    }


def _filter_by_subsets(itemsets: DataFrame, extendable: set[Itemset]) -> set[Itemset]:
    """Return the (k+1)-itemsets in ``itemsets`` whose k-subsets are all in ``extendable`` (Apriori pruning)."""
    size = len(next(iter(extendable)))

    def is_candidate(itemset: list[str]) -> bool:
        return extendable.issuperset(combinations(itemset, size))

    candidates = itemsets.where(F.size("combo") == size + 1).where(
        map_rows(is_candidate, "boolean", F.col("combo"))
    )
    return {tuple(itemset) for (itemset,) in candidates.collect()}


def _extend_itemsets(
    examples: DataFrame, extendable: set[Itemset], min_count: int
) -> set[Itemset]:
    """Generate the (k+1)-itemsets whose k-subsets are all in ``extendable``.

    Only itemsets that occur in at least ``min_count`` URLs with the same verdict are returned.
    """
    if not extendable:
        return set()
    prefixes = sorted(extendable)
    vocabulary = set().union(*extendable)
    index = TokenIndex(prefixes)

    def generate_candidates(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            tokens = vocabulary.intersection(row["tokens"])
            extended = (
                (*prefixes[i], token)
                for i in index.matches(tokens)
                for token in tokens
                if token > prefixes[i][-1]
            )
            if itemsets := [
                items
                for items in extended
                if extendable.issuperset(combinations(items, len(items) - 1))
            ]:
                repeated = {
                    name: pa.repeat(row[name], len(itemsets))
                    for name in ("verdict", "count")
                }
                yield pa.record_batch({"combo": itemsets, **repeated})

    candidates = (
        examples.groupBy("tokens", "verdict")
        .count()
        .mapInArrow(generate_candidates, _ITEMSET_COUNTS_SCHEMA)
    )
    supports = candidates.groupBy("combo", "verdict").agg(
        F.sum("count").alias("support")
    )
    return {
        tuple(row.combo)
        for row in supports.where(F.col("support") >= min_count).collect()
    }


def _build_supported_rules(
    examples: DataFrame, candidates: Collection[Itemset], min_count: int
) -> list[TokenRule]:
    """Count ``candidates`` over all examples and return the rules with support of at least ``min_count``."""
    if not candidates:
        return []
    itemsets = sorted(candidates)
    matches = map_rows(TokenIndex(itemsets).matches, "array<int>", F.col("tokens"))
    matched = (
        examples.groupBy("tokens", "verdict").count().withColumn("combos", matches)
    )
    match_counts = matched.select(
        F.explode("combos").alias("combo"), "verdict", "count"
    )
    supports = match_counts.groupBy("combo", "verdict").agg(F.sum("count")).collect()
    n_matches = Counter()
    for itemset_index, _, support in supports:
        n_matches[itemset_index] += support
    rules = (
        TokenRule(itemsets[i], verdict, support, support / n_matches[i])
        for i, verdict, support in supports
    )
    return [rule for rule in rules if rule.support >= min_count]


def _prune_redundant_rules(rules: Sequence[TokenRule]) -> list[TokenRule]:
    """Keep the rules with higher confidence than every same-verdict rule on a proper subset of their tokens."""
    confidence = {(rule.tokens, rule.verdict): rule.confidence for rule in rules}

    def improves_confidence(rule: TokenRule) -> bool:
        subsets = (
            subset
            for size in range(1, len(rule.tokens))
            for subset in combinations(rule.tokens, size)
        )
        return all(
            confidence.get((subset, rule.verdict), 0) < rule.confidence
            for subset in subsets
        )

    return list(filter(improves_confidence, rules))
