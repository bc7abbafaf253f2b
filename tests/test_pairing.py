"""Tests for pair generation, frequent itemsets, fuzzy matching and connected components against brute-force results."""

import random
import re
from collections import Counter
from itertools import combinations, pairwise, product

import pytest
from pyspark.sql import functions as F

from starmill.operators import components
from starmill.operators.components import connected_components
from starmill.operators.edits import find_one_edit_pairs
from starmill.operators.itemsets import (
    find_frequent_pairs,
    find_frequent_itemsets,
    to_baskets,
)
from starmill.operators.pairs import generate_linked_pairs
from tests.compare import assert_rows, physical_plan


def test_tiling_generates_each_linked_pair_once(frame):
    groups = {"x": range(0, 40, 2), "y": range(1, 20, 2), "z": [99]}
    members_df = frame(
        [(name, member) for name, ids in groups.items() for member in ids],
        "group string, member int",
    )
    links_df = frame(
        [("x", "x", 0), ("x", "y", 1), ("z", "z", 2)],
        "group_a string, group_b string, tag int",
    )
    within_group_pairs = [(*pair, 0) for pair in combinations(groups["x"], 2)]
    cross_group_pairs = [
        (*sorted(pair), 1) for pair in product(groups["x"], groups["y"])
    ]
    assert_rows(
        generate_linked_pairs(members_df, links_df, tile_size=3),
        within_group_pairs + cross_group_pairs,
    )


def test_joining_on_tile_spreads_skewed_group_across_partitions(
    spark, frame, as_if_large
):
    members_df = spark.range(200).selectExpr("'x' AS group", "id AS member")
    pairs_df = generate_linked_pairs(
        members_df, frame([("x", "x")], "group_a string, group_b string"), tile_size=10
    )
    assert all(
        re.search(rf"Join \[group_{side}#\d+, tile_{side}#", physical_plan(pairs_df))
        for side in "ab"
    )
    partition_sizes = [
        size for _, size in pairs_df.groupBy(F.spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 200 * 199 / 2 > 1.5 * max(partition_sizes)


def test_one_edit_pairs_differ_by_one_insertion_deletion_or_substitution(frame):
    def is_one_edit_apart(a: str, b: str) -> bool:
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b, strict=True)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    texts = sorted(
        "".join(letters)
        for length in range(5)
        for letters in product("ab😀", repeat=length)
    )
    df = frame(
        [(1, text) for text in texts] + [(2, "ab"), (2, "ba")], "block int, text string"
    )
    assert_rows(
        find_one_edit_pairs(df),
        [(1, *pair) for pair in combinations(texts, 2) if is_one_edit_apart(*pair)],
    )


def test_detects_edit_at_either_end_of_long_string(frame):
    text = "".join(random.Random(0).choices("abc", k=5000))
    variants = [text[:-1] + "z", "z" + text, "zz" + text[2:]]
    pairs_df = find_one_edit_pairs(
        frame([(1, value) for value in (text, *variants)], "block int, text string")
    )
    assert_rows(pairs_df, [(1, text, variant) for variant in variants[:2]])


def test_connected_components_handles_long_chains_and_large_star_graphs(frame):
    nodes = random.Random(0).sample(range(-1000, 1000), 400)
    chain = nodes[:250]
    star = nodes[250:398]
    pair = nodes[398:]
    edges = [
        *pairwise(chain),
        *[(leaf, star[0]) for leaf in star[1:]],
        tuple(pair),
        tuple(reversed(pair)),
    ]
    expected = [
        (node, min(component), len(component))
        for component in (chain, star, pair)
        for node in component
    ]
    assert_rows(connected_components(frame(edges, "a bigint, b bigint")), expected)


@pytest.mark.parametrize("small_basket", [4, 512])
def test_frequent_pairs_and_itemsets_match_brute_force_counts(frame, small_basket):
    rng = random.Random(0)
    transactions = [
        rng.sample("abcdefghijklmn", rng.choice([1, 2, 2, 3, 4, 7, 12]))
        for _ in range(40)
    ]
    rows = [
        (basket_id, item)
        for basket_id, items in enumerate(transactions)
        for item in items + items[:1] + [None]
    ]
    baskets = to_baskets(
        frame([*rows, (None, "a")], "basket int, item string"), "basket", "item"
    )
    counts = Counter(
        itemset
        for items in transactions
        for size in (1, 2, 3, 4)
        for itemset in combinations(sorted(items), size)
    )
    frequent_counts = {
        itemset: count
        for itemset, count in counts.items()
        if count >= 6 and len(itemset) > 1
    }

    expected_pairs = [
        (*pair, frequent_counts[pair], counts[pair[:1]], counts[pair[1:]])
        for pair in frequent_counts
        if len(pair) == 2
    ]
    assert_rows(find_frequent_pairs(baskets, 6, small_basket), expected_pairs)
    itemsets_df = find_frequent_itemsets(baskets, 6, 4, small_basket).selectExpr(
        "array_join(names, '')", "count"
    )
    assert_rows(
        itemsets_df,
        [("".join(itemset), count) for itemset, count in frequent_counts.items()],
    )


def test_large_basket_is_counted_without_enumerating_all_pairs(spark, frame):
    large_basket_df = spark.range(100_000).selectExpr("0L AS basket", "id AS item")
    small_baskets_df = frame(
        [(basket_id, item) for basket_id in (1, 2) for item in (5, 6)],
        "basket bigint, item bigint",
    )
    assert_rows(
        find_frequent_pairs(
            to_baskets(large_basket_df.union(small_baskets_df), "basket", "item"), 3
        ),
        [(5, 6, 3, 3, 3)],
    )


def test_giant_component_labels_are_resolved_across_multiple_tasks(
    spark, frame, as_if_large
):
    labels_df = spark.range(1000).selectExpr("id AS node", "7L AS label")
    resolved_df = components._resolve_labels(
        labels_df, frame([(7, 0)], "node long, label long")
    )
    assert (
        resolved_df.filter("label = 0").select(F.input_file_name()).distinct().count()
        > 1
    )
