"""Query entry points that compute each report from an extract folder."""

from datetime import date
from fractions import Fraction

from pyspark.sql import DataFrame, SparkSession

from starmill.defaults import TODAY
from starmill.plans.extracted import (
    order_lines_from_extracts,
    silver_from_extracts,
    star_from_extracts,
)
from starmill.plans.gold import Star, integrate_customers, integrate_products
from starmill.plans.queries import fact_sales_as_of
from starmill.reports import baskets, customers, estimates, fulfilment, products, sales
from starmill.runtime import create_scratch_folder
from starmill.sources.schemas import SALES
from starmill.sources.tables import Table


def report_customers(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Report each customer's age, orders and revenue."""
    return customers.summarize_customers(
        star_from_extracts(spark, folder, today, numbered=["customer_key"]), today
    )


def report_demographics(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Report revenue per product line by customer age band, gender and marital status."""
    return customers.compute_revenue_by_demographics(
        star_from_extracts(spark, folder, today, numbered=[])
    )


def report_customer_rfm(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Score each purchasing customer from 1 to 5 on recency, frequency and monetary value (RFM)."""
    return customers.compute_rfm_scores(order_lines_from_extracts(spark, folder), today)


def report_cohort_retention(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly retention and revenue per cohort, grouping customers by the month of their first order."""
    return customers.compute_cohort_retention(order_lines_from_extracts(spark, folder))


def report_active_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Report daily new and active customers, plus distinct customers over the trailing 30 and 365 days."""
    return customers.active_customers(order_lines_from_extracts(spark, folder))


def report_products(spark: SparkSession, folder: str) -> DataFrame:
    """Report each current product's orders, customers, revenue and average selling price."""
    return products.summarize_products(
        star_from_extracts(spark, folder, numbered=["product_key"])
    )


def report_top_products(spark: SparkSession, folder: str, top_n: int = 10) -> DataFrame:
    """Report the ``top_n`` products by revenue per country and year."""
    return products.find_top_products(
        star_from_extracts(spark, folder, numbered=["product_key"]), top_n
    )


def report_product_abc(spark: SparkSession, folder: str) -> DataFrame:
    """Classify products as A, B or C by cumulative revenue share."""
    return products.assign_abc_classes(order_lines_from_extracts(spark, folder))


def report_product_velocity(spark: SparkSession, folder: str) -> DataFrame:
    """Report each product's daily units sold, with trailing totals and days since the previous sale."""
    return products.compute_product_velocity(order_lines_from_extracts(spark, folder))


def report_sales_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly sales, orders and customers, with year-to-date and prior-year revenue."""
    silver = silver_from_extracts(spark, folder)
    return sales.compute_monthly_sales(
        Star(integrate_customers(silver), integrate_products(silver), silver(SALES))
    )


def report_sales_cube(spark: SparkSession, folder: str) -> DataFrame:
    """Report sales by year, category and country, with all subtotals."""
    return sales.build_sales_cube(star_from_extracts(spark, folder, numbered=[]))


def report_margin_monthly(spark: SparkSession, folder: str) -> DataFrame:
    """Report monthly gross margin per category at historical cost."""
    return sales.compute_monthly_margin(fact_sales_as_of(spark, folder))


def report_shipping_times(spark: SparkSession, folder: str) -> DataFrame:
    """Report days to ship and late shipments per country and month."""
    return fulfilment.compute_shipping_times(
        star_from_extracts(spark, folder, numbered=[])
    )


def report_open_backlog(spark: SparkSession, folder: str) -> DataFrame:
    """Report the end-of-day count and value of unshipped order lines."""
    return fulfilment.compute_open_backlog(order_lines_from_extracts(spark, folder))


def report_basket_pairs(
    spark: SparkSession, folder: str, min_orders: int = 3
) -> DataFrame:
    """Report product pairs that are ordered together, with support and lift."""
    return baskets.basket_pairs(order_lines_from_extracts(spark, folder), min_orders)


def frequent_product_sets(
    spark: SparkSession,
    folder: str,
    min_orders: int = 5,
    min_support: Fraction = Fraction(1, 10_000),
) -> DataFrame:
    """Find frequent itemsets of two to four products as bundle candidates."""
    return baskets.bundle_candidates(
        order_lines_from_extracts(spark, folder), min_orders, min_support
    )


def approx_distinct_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct customers and orders per month, per year and overall from persisted monthly sketches."""
    sketch_table = Table(spark, create_scratch_folder(spark, "monthly_sketches"))
    sketch_table.replace(
        estimates.build_monthly_distinct_sketches(
            order_lines_from_extracts(spark, folder)
        )
    )
    return estimates.estimate_distinct_counts(sketch_table.read())


def approx_amount_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and upper percentiles of line amounts per month."""
    return estimates.estimate_amount_quantiles(order_lines_from_extracts(spark, folder))
