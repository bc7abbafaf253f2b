"""Fact tables outside the core star schema: order lines, point-in-time order lines and orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.measures import is_distinct_from, total
from starmill.functions.text import fold
from starmill.operators.columns import rename, drop_null_keys
from starmill.operators.joins import lookup_as_of

#: Cleansed order line columns that point-in-time facts expose, with their values unchanged.
HISTORICAL_LINE_COLUMN_MAP = {
    "sls_ord_num": "order_number",
    "sls_prd_key": "product_number",
    "sls_cust_id": "customer_id",
    "sls_order_dt": "order_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
}


def to_order_lines(sales: DataFrame) -> DataFrame:
    """Rename cleansed sales columns to business names and normalize both string keys for comparison.

    Analyses that need no dimension start here, so they include customers and products missing from the CRM.
    """
    return sales.withColumns(
        {"order_number": fold("sls_ord_num"), "product_number": fold("sls_prd_key")}
    ).selectExpr(
        "order_number",
        "product_number",
        "sls_cust_id AS customer_id",
        "sls_order_dt AS order_date",
        "sls_ship_dt AS shipping_date",
        "sls_due_dt AS due_date",
        "sls_sales AS sales_amount",
        "sls_quantity AS quantity",
        "sls_price AS price",
    )


def join_product_versions(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Return one row per cleansed order line with the product version effective on its order date.

    The star schema joins sales to current versions, but margins need the cost and category as of the order date.
    """
    lines = rename(sales, HISTORICAL_LINE_COLUMN_MAP).withColumn(
        "product", fold("product_number")
    )
    versions = products.withColumn("product", fold("prd_key")).selectExpr(
        "product",
        "prd_id AS product_id",
        "cat_id AS category_id",
        "prd_cost AS product_cost",
        "prd_start_dt AS version_start",
        "prd_end_dt AS version_end",
    )
    joined = lookup_as_of(
        lines, versions, "product", "order_date", "version_start", "version_end"
    )
    return joined.select(
        *HISTORICAL_LINE_COLUMN_MAP.values(),
        "product_id",
        "category_id",
        "product_cost",
        "version_start"
    )


def orders(lines: DataFrame) -> DataFrame:
    """Aggregate ``to_order_lines`` output to one row per order, flagging conflicting customers or order dates."""
    return (
        drop_null_keys(lines, "order_number")
        .groupBy("order_number")
        .agg(
            F.min("customer_id").alias("customer_id"),
            F.min("order_date").alias("order_date"),
            F.count("*").alias("line_count"),
            F.count_distinct("product_number").alias("product_count"),
            total("sales_amount").alias("sales_amount"),
            F.when(
                F.count("shipping_date") == F.count("*"), F.max("shipping_date")
            ).alias("completed_date"),
            (
                is_distinct_from(F.min("customer_id"), F.max("customer_id"))
                | is_distinct_from(F.min("order_date"), F.max("order_date"))
            ).alias("has_conflict"),
        )
    )
