"""Single-pass estimates of join key skew and overlap, cheap enough to run before a large join."""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.text import fold
from starmill.operators.columns import union_by_name
from starmill.operators.sketches import hash_sketch_key, aggregate_sketches
from starmill.sources.extracts import Tables
from starmill.sources.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES

# 2**14 entries give a theta sketch a standard error of 0.8%.
_THETA_BITS = 14

#: Maps each of the star schema's four large joins to its left and right key sets.
KEY_RELATIONSHIPS = {
    "customer_demographics": ("customer_numbers", "demographic_ids"),
    "customer_location": ("customer_numbers", "location_ids"),
    "sales_customer": ("buyer_ids", "customer_ids"),
    "sales_product": ("products_sold", "product_numbers"),
}


def estimate_heavy_hitters(
    df: DataFrame, key_columns: dict[str, str], share: float = 0.01
) -> DataFrame:
    """Return the values of each key column that occur in at least ``share`` of the rows, with estimated counts.

    The frequent-items sketch is sized for an error below ``share / 4``, and the reporting threshold is
    ``0.75 * share``. Every value at or above ``share`` is therefore reported, and none below ``share / 2``.
    """
    max_tracked = math.ceil(20 / share)
    top_k = math.ceil(2 / share)
    sketches = {
        name: F.expr(f"approx_top_k_accumulate({column}, {max_tracked})")
        for name, column in key_columns.items()
    }
    # Group by a constant so that an empty table, which has no sketches to combine, produces no row.
    keyed_df = df.withColumn("_whole", F.lit(True))
    summary = aggregate_sketches(
        keyed_df,
        ["_whole"],
        sketches,
        lambda name: F.expr(f"approx_top_k_combine({name}, {max_tracked})"),
    )
    top_k_exprs = [
        f"transform(approx_top_k_estimate({name}, {top_k}), "
        f"entry -> struct('{name}' AS key_type, string(entry.item) AS key_value, entry.count AS line_estimate))"
        for name in key_columns
    ]
    candidates = summary.selectExpr(
        f"inline(concat({', '.join(top_k_exprs)}))", "row_count AS total_lines"
    )
    return candidates.filter(
        F.isnotnull("key_value")
        & (F.col("line_estimate") >= F.col("total_lines") * share * 0.75)
    )


def estimate_key_overlap(silver: Tables) -> DataFrame:
    """Estimate the left, right and shared distinct key counts for each join in ``KEY_RELATIONSHIPS``."""
    key_sets = {
        "customer_numbers": (CUSTOMERS, fold("cst_key")),
        "customer_ids": (CUSTOMERS, "cst_id"),
        "demographic_ids": (DEMOGRAPHICS, fold("cid")),
        "location_ids": (LOCATIONS, fold("cid")),
        "buyer_ids": (SALES, "sls_cust_id"),
        "products_sold": (SALES, fold("sls_prd_key")),
        "product_numbers": (PRODUCTS, fold("prd_key")),
    }
    hashed_keys = union_by_name(
        silver(table).select(
            *[
                hash_sketch_key(key).alias(name)
                for name, (source, key) in key_sets.items()
                if source == table
            ]
        )
        for table in (CUSTOMERS, DEMOGRAPHICS, LOCATIONS, SALES, PRODUCTS)
    )
    sketches = {name: F.theta_sketch_agg(name, _THETA_BITS) for name in key_sets}
    summary = aggregate_sketches(
        hashed_keys, [], sketches, lambda name: F.theta_union_agg(name, _THETA_BITS)
    )

    def estimate_overlap(relationship: str, left: str, right: str) -> Column:
        return F.struct(
            F.lit(relationship).alias("link_name"),
            F.theta_sketch_estimate(left).alias("left_estimate"),
            F.theta_sketch_estimate(right).alias("right_estimate"),
            F.theta_sketch_estimate(F.theta_intersection(left, right)).alias(
                "shared_estimate"
            ),
        )

    return summary.select(
        F.inline(
            F.array(
                *[
                    estimate_overlap(name, *sides)
                    for name, sides in KEY_RELATIONSHIPS.items()
                ]
            )
        )
    )
