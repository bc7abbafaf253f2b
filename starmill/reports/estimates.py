"""Approximate dashboard metrics. Order lines are scanned once and only compact sketches are shuffled."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import truncate_to_month
from starmill.operators.columns import drop_null_keys
from starmill.operators.sketches import hash_sketch_key, aggregate_sketches

# 2**14 registers give a standard error of 0.8% on distinct counts.
_HLL_BITS = 14

# At this size, the KLL sketch's rank error is below 0.02% with 99% confidence.
_KLL_SIZE = 16_384

_DISTINCT_COUNT_COLUMNS = {"customer": "customer_id", "order": "order_number"}


def build_monthly_distinct_sketches(order_lines: DataFrame) -> DataFrame:
    """Build HyperLogLog sketches of customers and orders per order month, along with the line count."""
    dated_lines = drop_null_keys(order_lines, "order_date").withColumn(
        "order_month", truncate_to_month("order_date")
    )
    sketch_aggs = {
        name: F.hll_sketch_agg(hash_sketch_key(key), _HLL_BITS)
        for name, key in _DISTINCT_COUNT_COLUMNS.items()
    }
    return aggregate_sketches(
        dated_lines, ["order_month"], sketch_aggs, F.hll_union_agg
    )


def estimate_distinct_counts(sketches: DataFrame) -> DataFrame:
    """Estimate distinct customers and orders per month, per year and overall, using only the monthly sketches."""
    periods = sketches.selectExpr(
        "stack(3, 'month', order_month, 'year', trunc(order_month, 'year'), 'all', NULL) AS (grain, period_start)",
        "*",
    )
    return periods.groupBy("grain", "period_start").agg(
        F.sum("row_count").alias("line_count"),
        *[
            F.hll_sketch_estimate(F.hll_union_agg(name)).alias(f"{name}_estimate")
            for name in _DISTINCT_COUNT_COLUMNS
        ],
    )


def estimate_amount_quantiles(
    order_lines: DataFrame, percentiles: tuple[int, ...] = (50, 90, 99)
) -> DataFrame:
    """Estimate line amount percentiles per order month. Results are observed values, never interpolated."""
    amounts = drop_null_keys(order_lines, "sales_amount").withColumn(
        "order_month", truncate_to_month("order_date")
    )
    sketch_aggs = {"amounts": F.kll_sketch_agg_bigint("sales_amount", _KLL_SIZE)}
    sketches = aggregate_sketches(
        amounts,
        ["order_month"],
        sketch_aggs,
        lambda name: F.kll_merge_agg_bigint(name, _KLL_SIZE),
    )
    return sketches.select(
        "order_month",
        F.col("row_count").alias("line_count"),
        *[
            F.kll_sketch_get_quantile_bigint("amounts", F.lit(percentile / 100))
            .cast("int")
            .alias(f"p{percentile}_amount")
            for percentile in percentiles
        ],
    )
