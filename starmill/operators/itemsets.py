"""Frequent itemset mining with exact counts, for baskets of any size.

Items are encoded as integer ids, which are cheaper to pair and shuffle than their names.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.operators.columns import drop_null_keys, union_by_name
from starmill.operators.joins import lookup
from starmill.operators.pairs import TILE_SIZE, generate_linked_pairs
from starmill.runtime import run_in_parallel, materialize
from starmill.sizing import repartition_for_fanout

_MAX_DEFERRED = 16


@dataclass(frozen=True)
class Baskets:
    """Distinct (basket, name) rows, an (item, name, count) table, the basket count and the maximum basket size."""

    contents: DataFrame
    items: DataFrame
    count: int
    largest: int

    def members(self, items: DataFrame) -> DataFrame:
        """Return the (basket, item) rows for the given subset of ``items``."""
        return lookup(
            self.contents, items.select("name", "item"), "name", "inner"
        ).drop("name")


def to_baskets(df: DataFrame, basket_col: str, name_col: str) -> Baskets:
    """Build ``Baskets`` from ``df``, dropping duplicates and rows with a null basket or item name."""
    contents = materialize(
        drop_null_keys(df, basket_col, name_col)
        .select(basket_col, name_col)
        .toDF("basket", "name")
        .distinct()
    )
    item_counts = (
        contents.groupBy("name")
        .count()
        .select(F.monotonically_increasing_id().alias("item"), "*")
    )
    basket_stats = (
        contents.groupBy("basket")
        .count()
        .selectExpr("count(*)", "zeroifnull(max(count))")
    )
    items, stats_row = run_in_parallel(
        df.sparkSession, lambda: materialize(item_counts), basket_stats.first
    )
    return Baskets(contents, items, *stats_row)


def find_frequent_pairs(
    baskets: Baskets, min_count: int, small_basket_size: int = TILE_SIZE
) -> DataFrame:
    """Return (a, b, count, count_a, count_b) for each pair of item names a < b in at least ``min_count`` baskets."""
    pairs = _find_frequent_id_pairs(baskets, min_count, small_basket_size)
    first = F.least("about_a", "about_b")
    second = F.greatest("about_a", "about_b")
    named_pairs = pairs.select(
        first["name"], second["name"], "count", first["count"], second["count"]
    )
    return named_pairs.toDF("a", "b", "count", "count_a", "count_b")


def find_frequent_itemsets(
    baskets: Baskets, min_count: int, max_size: int, small_basket_size: int = TILE_SIZE
) -> DataFrame:
    """Return sorted ``names`` and ``count`` for each itemset of 2 to ``max_size`` items in at least ``min_count`` baskets.

    A basket's subsets are never enumerated. Each occurrence of a frequent itemset is extended only with items
    that form a frequent pair with its last item, and a semi-join checks that they are in the basket. Itemsets
    grow from their least to their most frequent item, so the most common items have the fewest extensions.
    """
    pairs = _find_frequent_id_pairs(baskets, min_count, small_basket_size)
    rarer_first = F.expr(
        "if(about_a.count <= about_b.count, array(a, b), array(b, a)) AS items"
    )
    levels = [materialize(pairs.select(rarer_first, "count"))]
    extensions = levels[0].selectExpr("items[0] AS last", "items[1] AS item")
    paired_items = lookup(
        baskets.items,
        levels[0].selectExpr("explode(items) AS item"),
        "item",
        "left_semi",
    )
    members = materialize(baskets.members(paired_items))

    def extend_itemsets(occurrences: DataFrame) -> DataFrame:
        candidates = lookup(
            occurrences.withColumn("last", F.element_at("items", -1)),
            extensions,
            "last",
            "inner",
        )
        matches = lookup(candidates, members, ["basket", "item"], "left_semi")
        return matches.select(
            "basket", F.array_append("items", F.col("item")).alias("items")
        )

    occurrences = extend_itemsets(
        members.select("basket", F.array("item").alias("items"))
    )
    for size in range(3, max_size + 1):
        occurrences = (
            extend_itemsets(occurrences)
            if size == max_size
            else materialize(extend_itemsets(occurrences))
        )
        levels.append(
            materialize(
                occurrences.groupBy("items").count().filter(F.col("count") >= min_count)
            )
        )
        occurrences = lookup(
            occurrences, levels[-1].select("items"), "items", "left_semi"
        )

    exploded = lookup(
        union_by_name(levels).withColumn("item", F.explode("items")),
        baskets.items.drop("count"),
        "item",
        "inner",
    )
    names = F.sort_array(F.collect_list("name")).alias("names")
    return exploded.groupBy("items", "count").agg(names).select("names", "count")


def _find_frequent_id_pairs(
    baskets: Baskets, min_count: int, small_basket_size: int
) -> DataFrame:
    """Return the frequent id pairs as (a, b, count), with each item's name and count in ``about_a`` and ``about_b``.

    Infrequent items are pruned first. Only baskets of at most ``small_basket_size`` items are exploded into pairs
    directly, which bounds the work per row; see ``_count_pairs_with_prefix_filter`` for larger baskets.
    """
    members = baskets.members(baskets.items.filter(F.col("count") >= min_count))
    if baskets.largest <= small_basket_size:
        counts = _generate_small_basket_pairs(members).groupBy("a", "b").count()
    else:
        counts = _count_pairs_with_prefix_filter(members, min_count, small_basket_size)
    pairs = materialize(counts.filter(F.col("count") >= min_count))
    for side in ("a", "b"):
        item_info = baskets.items.select(
            F.col("item").alias(side), F.struct("name", "count").alias(f"about_{side}")
        )
        pairs = lookup(pairs, item_info, side, "inner")
    return pairs


def _generate_small_basket_pairs(members: DataFrame) -> DataFrame:
    item_lists = (
        repartition_for_fanout(members, "basket")
        .groupBy("basket")
        .agg(F.sort_array(F.collect_list("item")).alias("items"))
    )
    exploded = item_lists.selectExpr("items", "posexplode(items) AS (position, a)")
    return exploded.selectExpr(
        "a", "explode(slice(items, position + 2, size(items))) AS b"
    )


def _count_pairs_with_prefix_filter(
    members: DataFrame, min_count: int, small_basket_size: int
) -> DataFrame:
    """Count pairs without enumerating those of the largest baskets. Counts that reach ``min_count`` are exact.

    Uses prefix filtering (Chaudhuri, Ganti and Kaushik, 2006). For each item, fewer than ``min_count`` of its
    largest baskets are deferred. The smallest basket containing a frequent pair cannot be deferred for either
    item, so it yields the pair as a candidate, and deferred baskets are only probed for existing candidates.
    """
    basket_sizes = members.groupBy("basket").agg(F.count("*").alias("size"))
    large_baskets = materialize(basket_sizes.filter(F.col("size") > small_basket_size))
    small_members = lookup(members, large_baskets, "basket", "left_anti")
    large_members = materialize(lookup(members, large_baskets, "basket", "inner"))

    rank = F.row_number().over(
        Window.partitionBy("item").orderBy(F.desc("size"), "basket")
    )
    deferred = materialize(
        large_members.withColumn("rank", rank).filter(
            F.col("rank") <= min(min_count - 1, _MAX_DEFERRED)
        )
    )
    prefix_members = materialize(
        large_members.join(deferred, ["basket", "item"], "left_anti").select(
            "basket", "item"
        )
    )
    self_links = prefix_members.selectExpr(
        "basket AS group_a", "basket AS group_b"
    ).distinct()
    prefix_pairs = generate_linked_pairs(
        prefix_members.toDF("group", "member"), self_links, small_basket_size
    )
    partial_counts = (
        union_by_name([_generate_small_basket_pairs(small_members), prefix_pairs])
        .groupBy("a", "b")
        .count()
    )
    candidates = materialize(
        partial_counts.filter(F.col("count") + large_baskets.count() >= min_count)
    )

    deferred_by_item = materialize(
        deferred.groupBy("item").agg(F.collect_list("basket").alias("baskets"))
    )
    probes = candidates
    for side in ("a", "b"):
        probes = lookup(probes, deferred_by_item.toDF(side, f"deferred_{side}"), side)
    deferred_baskets = F.array_distinct(
        F.flatten(F.array_compact(F.array("deferred_a", "deferred_b")))
    )
    probes = probes.filter(
        F.col("count") + F.size(deferred_baskets) >= min_count
    ).withColumn("basket", F.explode(deferred_baskets))
    probe_keys = probes.selectExpr(
        "a", "b", "basket", "if(array_contains(deferred_a, basket), b, a) AS item"
    )
    matches = lookup(
        probe_keys, large_members, ["basket", "item"], "left_semi"
    ).selectExpr("a", "b", "1L AS count")
    return (
        union_by_name([candidates, matches])
        .groupBy("a", "b")
        .agg(F.sum("count").alias("count"))
    )
