"""Product recommendations based on customers with the same favourite product.

A customer's favourite is their product with the most order lines, and customers who share it form a peer group.
A product's score is its purchase rate among peers, shrunk toward its global purchase rate for small groups.

Scoring every product for every customer would require a cross join. But for a customer who has bought n products,
the top k recommendations are within the top n + k of the peer ranking, so the cost stays proportional to the
number of purchases and the result is still exact.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.operators.columns import drop_null_keys, union_by_name
from starmill.operators.joins import lookup
from starmill.operators.ordering import add_row_numbers
from starmill.runtime import materialize
from starmill.sizing import repartition_for_fanout

#: Prior weight of the global purchase rate, as a pseudo-count of peers.
PRIOR_PEERS = 20

_POSITIONS_PER_BLOCK = 10_000


def _explode_positions(
    df: DataFrame, key: str, first: Column, last: Column
) -> DataFrame:
    """Explode each row into one per ``place`` from ``first`` to ``last``, repartitioning long ranges in blocks.

    Spark's size estimate ignores the fan-out, so keep the result on the left side of a left join, where it is
    never broadcast.
    """
    blocks = df.withColumn(
        "block", F.explode(F.sequence(first, last, F.lit(_POSITIONS_PER_BLOCK)))
    )
    positions = F.sequence(
        "block", F.least(F.col("block") + _POSITIONS_PER_BLOCK - 1, last)
    )
    return repartition_for_fanout(blocks, key, "block").withColumn(
        "place", F.explode(positions)
    )


def _build_peer_rankings(
    purchases: DataFrame, customers: DataFrame, bestsellers: DataFrame
) -> DataFrame:
    """Rank each peer group's purchased products, backfilled with bestsellers, in consecutive positions."""
    peer_purchases = lookup(
        purchases, customers.select("customer_id", "favourite"), "customer_id", "inner"
    )
    depths = customers.groupBy("favourite").agg(
        F.least(F.max("depth"), F.lit(bestsellers.count())).alias("depth")
    )
    fallback = lookup(
        _explode_positions(depths, "favourite", F.lit(1), F.col("depth")),
        bestsellers,
        "place",
    )
    prior = F.max("all_buyers") * PRIOR_PEERS / max(customers.count(), 1)
    smoothed_counts = (
        union_by_name([peer_purchases, fallback])
        .groupBy("favourite", "product_number")
        .agg(
            F.count("customer_id").alias("peers"),
            (F.count("customer_id") + prior).alias("votes"),
        )
    )
    return add_row_numbers(
        smoothed_counts, ["favourite", F.desc("votes"), "product_number"], "place"
    )


def _generate_candidates(customers: DataFrame, rankings: DataFrame) -> DataFrame:
    """Return the top ``depth`` products and their scores from each customer's peer ranking."""
    # Every peer has bought the favourite, so the maximum count in a ranking is the peer group size.
    bounds = rankings.groupBy("favourite").agg(
        F.min("place").alias("first"),
        F.max("place").alias("last"),
        F.max("peers").alias("peers"),
    )
    end = F.least("last", F.col("first") + F.col("depth") - 1)
    positions = _explode_positions(
        lookup(customers, bounds, "favourite", "inner"),
        "customer_id",
        F.col("first"),
        end,
    )
    ranked = lookup(
        positions, rankings.select("place", "product_number", "votes"), "place"
    )
    return ranked.withColumn("score", F.col("votes") / (F.col("peers") + PRIOR_PEERS))


def recommend(lines: DataFrame, top_k: int = 10) -> DataFrame:
    """Return the ``top_k`` products in ``lines`` that each customer has not yet bought, with rank and score."""
    keys = ["customer_id", "product_number"]
    purchases = materialize(
        drop_null_keys(lines, *keys).groupBy(*keys).agg(F.count("*").alias("lines"))
    )
    popularity = purchases.groupBy("product_number").agg(
        F.count("*").alias("all_buyers")
    )
    bestsellers = add_row_numbers(
        popularity, [F.desc("all_buyers"), "product_number"], "place"
    )

    enriched = lookup(purchases, bestsellers.drop("place"), "product_number", "inner")
    favourite = F.max(F.struct("lines", "all_buyers", "product_number"))[
        "product_number"
    ]
    depth = F.count("*") + top_k
    customers = materialize(
        enriched.groupBy("customer_id").agg(
            favourite.alias("favourite"), depth.alias("depth")
        )
    )

    candidates = _generate_candidates(
        customers, _build_peer_rankings(enriched, customers, bestsellers)
    )
    return (
        lookup(candidates, purchases, keys, "left_anti")
        .withColumn(
            "offer_rank",
            F.row_number().over(Window.partitionBy("customer_id").orderBy("place")),
        )
        .filter(F.col("offer_rank") <= top_k)
        .select("customer_id", "offer_rank", "product_number", "score")
    )
