"""Sales reports: revenue and margin over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.dates import truncate_to_month
from starmill.functions.measures import total
from starmill.functions.text import fold
from starmill.operators.columns import drop_null_keys, union_by_name
from starmill.plans.gold import Star, dimension_rows
from starmill.runtime import materialize
from starmill.session import use_small_partitions


def compute_monthly_sales(star: Star) -> DataFrame:
    """Compute monthly lines, orders, customers and revenue, with year-to-date and same-month prior-year revenue.

    Dimension rows are only counted, so they need no surrogate keys unless the order lines use them.
    """
    star = star.unjoined()
    sum_columns = ("line_count", "quantity", "sales_amount")
    order_lines = star.lines.withColumns(
        {"order_month": truncate_to_month("order_date"), "line_count": F.lit(1)}
    )
    weighted_sums = [
        total(F.col(name) * F.col("copies")).alias(name) for name in sum_columns
    ]
    sales = order_lines.select("order_month", "customer", "product", *sum_columns)
    sales = dimension_rows(sales, star.products, "product", copies_only=True)
    orders = order_lines.select("order_month", "order_number").distinct()
    counts = F.count("order_number").alias("order_count"), total("matches").alias(
        "customer_count"
    )
    with use_small_partitions(order_lines.sparkSession):
        # Materialize both sides because a large lookup reads them twice: to detect skewed keys, then to join.
        purchases = materialize(
            sales.groupBy("order_month", "customer").agg(*weighted_sums)
        )
        customers = dimension_rows(
            purchases, materialize(star.customers.select("customer")), "customer"
        )
        monthly = materialize(
            union_by_name([customers, orders])
            .groupBy("order_month")
            .agg(weighted_sums[0], *counts, *weighted_sums[1:])
        )
    year = F.year("order_month")
    month = F.month("order_month")
    windows = {
        "year_to_date": Window.partitionBy(year).orderBy(month),
        "prior_year_amount": Window.partitionBy(month)
        .orderBy(year)
        .rangeBetween(-1, -1),
    }
    has_date = F.isnotnull("order_month")
    return monthly.withColumns(
        {
            name: F.when(has_date, F.sum("sales_amount").over(window))
            for name, window in windows.items()
        }
    )


def build_sales_cube(star: Star) -> DataFrame:
    """Build a sales cube by year, category and country, with all subtotals.

    ``rollup_level`` is a bitmask of the rolled-up dimensions: 4 for year, 2 for category and 1 for country.
    Each customer has one country, so distinct customer counts are additive across countries. Only four of the
    eight grouping sets aggregate the order lines; the other four are rolled up from those results.
    """
    sales = star.sales("category", "country").withColumns(
        {
            "order_year": F.year("order_date"),
            "category": fold("category"),
            "country": fold("country"),
        }
    )
    grouping_sets = [["order_year", "category"], ["order_year"], ["category"], []]
    by_country = sales.groupingSets(
        [["country", *columns] for columns in grouping_sets],
        "country",
        *grouping_sets[0]
    ).agg(
        F.grouping_id().alias("level"),
        F.count("*").alias("line_count"),
        F.count_distinct("customer_key").alias("customer_count"),
        F.sum("sales_amount").alias("sales_amount"),
    )
    grouping_keys = ["level", *grouping_sets[0]]
    measures = ["line_count", "customer_count", "sales_amount"]
    cube = by_country.groupingSets(
        [[*grouping_keys, "country"], grouping_keys], *grouping_keys, "country"
    ).agg(
        F.grouping("country").alias("all_countries"),
        *[total(name).alias(name) for name in measures]
    )
    return cube.selectExpr(
        "int(2 * level + all_countries) AS rollup_level",
        *grouping_sets[0],
        "country",
        *measures
    )


def compute_monthly_margin(sales_as_of: DataFrame) -> DataFrame:
    """Compute gross margin per month and category, using the product cost effective on each order date."""
    return (
        drop_null_keys(sales_as_of, "version_start", "sales_amount", "quantity")
        .groupBy(
            truncate_to_month("order_date").alias("order_month"),
            fold("category_id").alias("category_id"),
        )
        .agg(
            F.count("*").alias("line_count"),
            F.sum("sales_amount").alias("sales_amount"),
            F.sum(F.col("quantity").cast("long") * F.col("product_cost")).alias(
                "cost_amount"
            ),
        )
        .withColumn("margin", F.col("sales_amount") - F.col("cost_amount"))
        .withColumn("margin_rate", F.try_divide("margin", "sales_amount"))
    )
