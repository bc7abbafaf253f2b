"""Product reports: sales summary, top sellers, ABC classification and sales velocity."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.dates import truncate_to_month
from starmill.functions.measures import total
from starmill.functions.text import fold
from starmill.operators.columns import drop_null_keys
from starmill.operators.ordering import add_running_totals
from starmill.plans.gold import Star, dimension_rows


def summarize_products(star: Star) -> DataFrame:
    """Summarize orders, customers, revenue and average price per product dimension row, including unsold products."""
    star = star.unjoined()
    by_product = star.lines.groupBy("product")
    order_counts = by_product.agg(F.count_distinct("order_number").alias("order_count"))
    activity = by_product.agg(
        F.count_distinct(truncate_to_month("order_date")).alias("months_sold"),
        F.max("order_date").alias("last_order_date"),
    )
    sum_columns = ("quantity", "sales_amount")
    purchases = star.lines.groupBy("product", "customer").agg(
        *[F.sum(name).alias(name) for name in sum_columns]
    )
    product_totals = (
        dimension_rows(purchases, star.customers, "customer")
        .groupBy("product")
        .agg(
            F.sum("matches").alias("customer_count"),
            *[F.sum(F.col(name) * F.col("copies")).alias(name) for name in sum_columns],
        )
    )
    measures = ["order_count", "customer_count", "months_sold", *sum_columns]
    return (
        star.products.join(
            order_counts.join(activity, "product").join(product_totals, "product"),
            "product",
            "left",
        )
        .select(
            "product_key",
            "product_number",
            "category",
            "product_cost",
            *measures,
            "last_order_date",
        )
        .fillna(0, measures)
        .withColumn("average_price", F.try_divide("sales_amount", "quantity"))
    )


def find_top_products(star: Star, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` products by revenue per country and year. Each task applies the limit before the shuffle."""
    rank_window = Window.partitionBy("country", "order_year").orderBy(
        F.desc("sales_amount"), "product_key"
    )
    return (
        drop_null_keys(star.sales("country"), "product_key", "order_date")
        .groupBy(
            fold("country").alias("country"),
            F.year("order_date").alias("order_year"),
            "product_key",
        )
        .agg(total("sales_amount").alias("sales_amount"))
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(F.col("sales_rank") <= top_n)
        .join(star.products, "product_key")
        .select(
            "country",
            "order_year",
            "sales_rank",
            "product_key",
            "product_number",
            "product_name",
            "sales_amount",
        )
    )


def assign_abc_classes(
    order_lines: DataFrame, a_percent: int = 80, b_percent: int = 95
) -> DataFrame:
    """Rank products by revenue and assign ABC classes by the cumulative revenue share of higher-ranked products."""
    revenue = (
        drop_null_keys(order_lines, "product_number")
        .groupBy("product_number")
        .agg(F.sum("sales_amount").alias("sales_amount"), F.lit(1).alias("products"))
        .filter("sales_amount > 0")
    )
    ranked = add_running_totals(
        revenue,
        [F.desc("sales_amount"), "product_number"],
        ["products", "sales_amount"],
    )
    preceding_percent = F.expr(
        "CAST(running_sales_amount - sales_amount AS decimal(20, 0)) * 100 div total_sales_amount"
    )
    abc_class = (
        F.when(preceding_percent < a_percent, "A")
        .when(preceding_percent < b_percent, "B")
        .otherwise("C")
    )
    return ranked.withColumn("abc_class", abc_class).selectExpr(
        "product_number",
        "sales_amount",
        "running_products AS sales_rank",
        "running_sales_amount / total_sales_amount AS cumulative_share",
        "abc_class",
    )


def compute_product_velocity(order_lines: DataFrame) -> DataFrame:
    """Compute units per product and order date, with trailing 7- and 28-day totals and days since the previous sale."""
    epoch_day = F.unix_date("order_date")
    window = Window.partitionBy("product_number").orderBy(epoch_day)
    return (
        drop_null_keys(order_lines, "product_number", "order_date")
        .groupBy("product_number", "order_date")
        .agg(total("quantity").alias("quantity"))
        .select(
            "*",
            *[
                F.sum("quantity")
                .over(window.rangeBetween(1 - days, 0))
                .alias(f"quantity_{days}d")
                for days in (7, 28)
            ],
            (epoch_day - F.lag(epoch_day).over(window)).alias("gap_days"),
        )
    )
