"""Test the generic operators against brute-force results, with low thresholds to exercise skew handling."""

import random
import statistics
from collections import Counter, defaultdict
from decimal import Decimal
from itertools import accumulate, combinations, product

import pytest
from pyspark.sql import functions as F

from starmart.operators import frames, skew
from starmart.operators.components import components_by_shared_key
from starmart.operators.cooccurrence import find_frequent_pairs
from starmart.operators.copies import number_duplicates
from starmart.operators.edit_distance import fuzzy_join, add_one_edit_keys
from starmart.operators.medians import median_and_deviation
from starmart.operators.ranking import running_total
from starmart.operators.sampling import stratified_sample
from starmart.operators.set_similarity import (
    find_most_similar_sets,
    with_size_neighbours,
)
from starmart.sources.scratch import stage
from tests.brute_force import find_connected_components, edit_distance
from tests.compare import assert_same_rows

SHORT_TEXTS = [
    "".join(chars) for length in range(5) for chars in product("a:😀", repeat=length)
]


def compute_max_partition_share(df):
    counts = [
        row["count"] for row in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(counts) / sum(counts)


@pytest.mark.parametrize("names", [["a b", "a-b"], ["$$", "b"]])
def test_normalize_columns_rejects_empty_or_duplicate_names(spark, names):
    with pytest.raises(ValueError, match="empty or repeated"):
        frames.normalize_columns(spark.createDataFrame([(1, 2)], names))


@pytest.mark.parametrize("limit", [0, 10_000])
def test_join_lookup_broadcasts_only_small_tables_and_avoids_skew(
    spark, monkeypatch, capsys, limit
):
    monkeypatch.setattr(skew, "BROADCAST_BYTES", limit)
    monkeypatch.setattr(skew, "ROWS_PER_SALT", 100)
    monkeypatch.setattr(skew, "KEY_SAMPLE", 0.2)
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    df = session.range(1600, numPartitions=16).select(
        F.when(F.col("id") < 2, F.col("id")).alias("key")
    )
    lookup_df = stage(
        session.createDataFrame(
            [(None, "hot"), (0, "cold"), (7, "unused")], "key long, label string"
        )
    )

    joined_df = skew.join_lookup(df, lookup_df, ["key"])
    assert_same_rows(joined_df, [(0, "cold"), (1, None), *[(None, "hot")] * 1598])
    assert compute_max_partition_share(joined_df) < 0.5
    joined_df.explain()
    assert ("SortMergeJoin" in capsys.readouterr().out) == (limit == 0)
    assert_same_rows(skew.join_lookup(df, lookup_df, ["key"], "left_anti"), [(1,)])


def test_running_total_is_exact_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", False)
    micros = [10**28 + n % 7 for n in range(500)]
    rows = [(n, Decimal(f"{value}e-6")) for n, value in enumerate(micros)]
    result_df = running_total(
        session.createDataFrame(rows[::-1], "n int, w decimal(34,6)"), ["n"], F.col("w")
    )
    totals = [Decimal(f"{total}e-6") for total in accumulate(micros)]
    expected = [
        (position, total, totals[-1]) for position, total in enumerate(totals, 1)
    ]
    assert [tuple(row)[2:] for row in result_df.orderBy("n").collect()] == expected


def test_number_duplicates_is_sequential_and_avoids_skew(spark):
    counts = {"hot": 1001, "edge": 10, "over": 11, None: 2}
    df = spark.createDataFrame(
        [(value,) for value in Counter(counts).elements()], "value string"
    )
    numbered_df = number_duplicates(df, slice_size=10)
    assert_same_rows(
        numbered_df,
        [(value, n + 1) for value, count in counts.items() for n in range(count)],
    )
    assert compute_max_partition_share(numbered_df) < 0.5


def test_tiled_join_spreads_hot_key_across_partitions(spark):
    rows = [
        (key, size, n) for key, size in (("hot", 200), ("cold", 3)) for n in range(size)
    ]
    left, right = (
        spark.createDataFrame(rows, f"key string, size long, {name} int")
        for name in "ab"
    )
    joined_df = skew.tiled_join(
        left, right, ["key"], size="size", salt="b", tile_rows=5
    ).select("key", "a", "b")
    assert_same_rows(
        joined_df, [(a[0], a[2], b[2]) for a, b in product(rows, rows) if a[0] == b[0]]
    )
    assert compute_max_partition_share(joined_df) < 0.5


def test_connected_components_with_long_chain_hub_and_random_edges(spark):
    rng = random.Random(2)
    chain = rng.sample(range(300), 300)
    rows = [
        (node, f"chain{n + step}") for n, node in enumerate(chain) for step in (0, 1)
    ]
    rows += [(node, "hub") for node in range(300, 450)]
    rows += [
        (rng.randrange(440, 700), f"noise{rng.randrange(200)}") for _ in range(400)
    ]
    keys_by_node = defaultdict(set)
    for node, key in rows:
        keys_by_node[node].add(key)
    groups = find_connected_components(
        keys_by_node, lambda a, b: bool(keys_by_node[a] & keys_by_node[b])
    )
    result_df = components_by_shared_key(
        spark.createDataFrame(rows, "node int, key string"), "node", "key"
    )
    assert_same_rows(
        result_df,
        [(node, min(group)) for node, group in groups.items() if node != min(group)],
    )


def test_one_edit_keys_match_exactly_the_pairs_within_one_edit(spark):
    keyed_df = add_one_edit_keys(
        spark.createDataFrame([(text,) for text in SHORT_TEXTS], "text string"), "text"
    )
    pairs_df = (
        keyed_df.toDF("a", "edit_key")
        .join(keyed_df.toDF("b", "edit_key"), "edit_key")
        .select("a", "b")
        .distinct()
    )
    assert_same_rows(
        pairs_df,
        [pair for pair in product(SHORT_TEXTS, repeat=2) if edit_distance(*pair) <= 1],
    )


def test_fuzzy_join_finds_all_pairs_within_max_distance(spark):
    rng = random.Random(3)
    texts = sorted(
        {
            *SHORT_TEXTS,
            *("".join(rng.choices("aé", k=rng.randrange(5, 12))) for _ in range(150)),
        }
    )
    left, right = (
        spark.createDataFrame([(text,) for text in texts], f"{name} string")
        for name in "ab"
    )
    distances = [(*pair, edit_distance(*pair)) for pair in product(texts, repeat=2)]
    assert_same_rows(
        fuzzy_join(left, right, ("a", "b"), 2),
        [row for row in distances if row[2] <= 2],
    )


@pytest.mark.parametrize("sort_limit", [3, 100_000])
def test_medians_are_exact(spark, sort_limit):
    rng = random.Random(4)
    micros = {
        None: [5],
        "pair": [1, 2],
        "flat": [7] * 40,
        "two camps": [1] * 20 + [10**23] * 20,
        "crowded": [1, *(10**23 + rng.randrange(50) for _ in range(200)), 9 * 10**23],
        "odd": [rng.randrange(-(10**9), 10**9) for _ in range(301)],
        "even": [rng.randrange(10**9) for _ in range(300)],
    }
    groups = {
        key: [Decimal(f"{n}e-6") for n in values] for key, values in micros.items()
    }
    rows = [(key, value) for key, values in groups.items() for value in values]
    result_df = median_and_deviation(
        spark.createDataFrame(rows, "key string, x decimal(24,6)"),
        ["key"],
        "x",
        sort_limit,
    )

    def summarize(values):
        median = statistics.median(values)
        return (
            len(values),
            median,
            statistics.median(abs(value - median) for value in values),
        )

    assert {row.key: tuple(row)[1:] for row in result_df.collect()} == {
        k: summarize(v) for k, v in groups.items()
    }


@pytest.mark.parametrize("large_basket", [0, 6, 1000])
def test_frequent_pairs(spark, large_basket):
    rng = random.Random(5)
    baskets = [
        range(400),
        range(0, 400, 2),
        *(rng.sample(range(60), rng.randrange(1, 12)) for _ in range(90)),
    ]
    rows = [(n, item) for n, basket in enumerate(baskets) for item in basket]
    pair_counts = Counter(
        pair for basket in baskets for pair in combinations(sorted(basket), 2)
    )
    pairs_df = find_frequent_pairs(
        spark.createDataFrame(rows, "basket int, code int"),
        ["basket"],
        "code",
        3,
        large_basket,
    )
    assert_same_rows(
        pairs_df, [(*pair, count) for pair, count in pair_counts.items() if count >= 3]
    )


def test_frequent_pairs_has_no_duplicates_across_tiles(spark):
    baskets_df = spark.range(900).selectExpr(
        "id AS code", "explode(array(1, 2)) AS basket"
    )
    pairs_df = find_frequent_pairs(baskets_df, ["basket"], "code", 2, large_basket=1000)
    assert_same_rows(
        pairs_df.groupBy(pairs_df.item_a < pairs_df.item_b, "n_both").count(),
        [(True, 2, 900 * 899 // 2)],
    )


@pytest.mark.parametrize("part_items", [3, 4096])
def test_most_similar_sets(spark, part_items):
    rng = random.Random(6)
    weights = [1 / (item + 1) for item in range(40)]
    sets = {
        (rng.choice("xy"), n): set(
            rng.choices(range(40), weights, k=rng.randrange(1, 15))
        )
        for n in range(200)
    }
    sets |= {("x", n): {0, 1} for n in range(200, 300)} | {
        ("x", 300): {99},
        ("y", 301): {98},
        ("y", 302): {98},
    }
    expected = []
    for (scope, owner), items in sets.items():
        candidates = [
            (peer, peer_items)
            for (s, peer), peer_items in sets.items()
            if s == scope and peer != owner
        ]
        ranked = sorted(
            (-len(items & t) / len(items | t), peer, len(items & t))
            for peer, t in candidates
            if items & t
        )
        expected += [
            (scope, owner, peer, n, overlap, -score)
            for n, (score, peer, overlap) in enumerate(ranked[:3], 1)
        ]
    rows = [(*key, item) for key, items in sets.items() for item in items]
    members_df = spark.createDataFrame(
        rows + rows[:50], "scope string, owner int, item int"
    )
    assert_same_rows(find_most_similar_sets(members_df, 3, part_items), expected)


def test_size_neighbours_spreads_hot_item_across_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.enabled", False)
    owners_df = session.range(4000).selectExpr(
        "'x' scope", "1 item", "id owner", "id % 9 size", "4000 n_owners"
    )
    assert (
        compute_max_partition_share(
            with_size_neighbours(owners_df, 3).where("neighbours[0] IS NOT NULL")
        )
        < 0.6
    )


def test_stratified_sample_has_exact_size_and_is_unbiased_and_deterministic(spark):
    id_col = F.col("id")
    stratum = F.when(id_col < 1, "one").when(id_col < 102, "small").otherwise("large")
    df = spark.range(90_102).select(
        stratum.alias("stratum"), F.when(id_col % 3 > 0, id_col).alias("value")
    )
    sample = stratified_sample(df, "stratum", 100).collect()
    assert Counter(row.stratum for row in sample) == {
        "one": 1,
        "small": 2,
        "large": 900,
    }

    values = [row.value for row in sample if row.value is not None]
    assert len(values) == len(set(values))
    assert len(values) == pytest.approx(600, abs=60)
    assert statistics.mean(values) == pytest.approx(45_000, abs=4_000)
    assert_same_rows(
        stratified_sample(df.repartition(7).orderBy(F.desc("value")), "stratum", 100),
        sample,
    )
