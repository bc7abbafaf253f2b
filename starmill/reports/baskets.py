"""Market basket analysis: products that are frequently ordered together."""

import math
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.itemsets import (
    find_frequent_pairs,
    find_frequent_itemsets,
    to_baskets,
)


def basket_pairs(order_lines: DataFrame, min_orders: int = 3) -> DataFrame:
    """Find product pairs in at least ``min_orders`` orders. ``lift`` is observed over expected co-occurrence."""
    baskets = to_baskets(order_lines, "order_number", "product_number")
    pairs = find_frequent_pairs(baskets, min_orders).toDF(
        "product_a", "product_b", "pair_orders", "orders_a", "orders_b"
    )
    return pairs.withColumn(
        "lift",
        F.expr(
            f"double(pair_orders) * {baskets.count} / (double(orders_a) * orders_b)"
        ),
    )


def bundle_candidates(
    order_lines: DataFrame,
    min_orders: int = 5,
    min_support: Fraction = Fraction(1, 10_000),
    max_size: int = 4,
) -> DataFrame:
    """Find frequent itemsets of two to ``max_size`` products that meet both ``min_orders`` and ``min_support``."""
    baskets = to_baskets(order_lines, "order_number", "product_number")
    itemsets = find_frequent_itemsets(
        baskets, max(min_orders, math.ceil(min_support * baskets.count)), max_size
    )
    return itemsets.select(
        *[
            F.get("names", position).alias(f"product_{position + 1}")
            for position in range(max_size)
        ],
        F.size("names").alias("set_size"),
        F.col("count").alias("order_count"),
        F.try_divide("count", F.lit(baskets.count)).alias("support"),
    )
