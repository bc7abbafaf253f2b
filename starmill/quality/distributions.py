"""Outlier and drift checks based on value distributions instead of fixed thresholds. Both are computed exactly."""

from collections.abc import Sequence
from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.measures import total
from starmill.functions.text import fold
from starmill.operators.columns import union_by_name
from starmill.operators.joins import lookup
from starmill.operators.ordering import (
    compute_exact_quantiles,
    integer_range_bucket,
    add_running_totals,
)
from starmill.runtime import materialize, small_frame


def find_price_outliers(sales: DataFrame, factor: int = 3) -> DataFrame:
    """Return cleansed order lines priced more than ``factor`` times above or below their product's lower median."""
    priced_lines = (
        sales.withColumn("product_number", fold("sls_prd_key"))
        .selectExpr(
            "sls_ord_num AS order_number",
            "product_number",
            "sls_order_dt AS order_date",
            "sls_price AS price",
        )
        .filter("product_number IS NOT NULL AND price > 0")
    )
    medians = materialize(
        compute_exact_quantiles(
            priced_lines, ["product_number"], "price", {"median_price": Fraction(1, 2)}
        )
    )
    price = F.col("price").cast("long")
    median = F.col("median_price").cast("long")
    is_outlier = (price > median * factor) | (price * factor < median)
    return lookup(priced_lines, medians, "product_number", "inner", is_outlier)


def compute_distribution_drift(
    baseline: DataFrame, incoming: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Return both tables' non-null and null counts and their Kolmogorov-Smirnov distance, per 32-bit integer column.

    The distance is the maximum difference between the two CDFs, from 0 (identical) to 1 (non-overlapping).
    """
    sides = {"stored": baseline, "delivered": incoming}
    unpivoted = union_by_name(
        df.select(
            F.posexplode(F.array(*columns)).alias("position", "value"),
            F.lit(True).alias(side),
        )
        for side, df in sides.items()
    )
    histogram = (
        unpivoted.groupBy("position", "value")
        .agg(*[F.count(side).alias(side) for side in sides])
        .withColumn("is_null", F.isnull("value"))
    )
    range_bucket = F.zeroifnull(integer_range_bucket("value"))
    cumulative_counts = add_running_totals(
        histogram, ["value"], list(sides), ["position", "is_null"], range_bucket
    )
    cdf_diff = F.abs(
        F.try_divide("running_stored", "total_stored")
        - F.try_divide("running_delivered", "total_delivered")
    )
    filters = {"values": ~F.col("is_null"), "nulls": F.col("is_null")}
    counts = {
        f"{side}_{suffix}": total(F.when(filters[suffix], F.col(side)))
        for side in sides
        for suffix in filters
    }
    metrics = cumulative_counts.groupBy("position").agg(
        *[count.alias(name) for name, count in counts.items()],
        F.max(F.when(filters["values"], cdf_diff)).alias("distance"),
    )
    column_positions = small_frame(
        baseline.sparkSession, enumerate(columns), "position int, column_name string"
    )
    return (
        column_positions.join(metrics, "position", "left")
        .drop("position")
        .fillna(0, list(counts))
    )
