"""Incremental merge queries: load a folder of extracts, apply its deliveries and read back the stored result."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmill.defaults import TODAY
from starmill.incremental.customers import (
    FIELDS,
    CustomerTable,
    diff_delivered_customers,
)
from starmill.incremental.keys import assign_customer_keys
from starmill.incremental.products import ProductHistory
from starmill.incremental.refresh import refresh_incrementally
from starmill.incremental.sales import SalesTable
from starmill.incremental.screening import screen_deliveries
from starmill.incremental.totals import MonthlyTotals, diff_totals
from starmill.runtime import create_scratch_folder
from starmill.sources.extracts import extracts, read_extract
from starmill.sources.schemas import (
    CUSTOMER_DELIVERIES,
    CUSTOMERS,
    PRODUCT_DELIVERIES,
    PRODUCTS,
    SALES,
    SALES_DELIVERIES,
)
from starmill.sources.tables import Layer, Table


def warehouse_incremental_refresh(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Merge all three delivery types, republish the star schema and return its fact table with both business keys."""
    tables = extracts(spark, folder)
    star = refresh_incrementally(
        spark, tables, create_scratch_folder(spark, "warehouse"), today, raw=tables
    )
    return star.sales("customer_id", "product_number")


def validate_deliveries(spark: SparkSession, folder: str) -> DataFrame:
    """Validate all deliveries, quarantine rows with null keys or overlong strings, and return the ledger."""
    return screen_deliveries(
        extracts(spark, folder), Layer(spark, create_scratch_folder(spark, "screened"))
    )


def _build_customer_table(spark: SparkSession, folder: str) -> CustomerTable:
    customers = CustomerTable(Table(spark, create_scratch_folder(spark, CUSTOMERS)))
    customers.load(read_extract(spark, folder, CUSTOMERS))
    return customers


def merge_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered customer records, without letting stale ones overwrite newer ones."""
    customers = _build_customer_table(spark, folder)
    customers.merge(read_extract(spark, folder, CUSTOMER_DELIVERIES))
    return customers.read().select(*FIELDS, "action")


def customer_snapshot_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Return a field-level change log comparing the customer table before and after the deliveries."""
    raw = extracts(spark, folder)
    return diff_delivered_customers(raw(CUSTOMERS), raw(CUSTOMER_DELIVERIES))


def dim_customers_inferred(spark: SparkSession, folder: str) -> DataFrame:
    """Return the inferred members (customers whose sale arrived before their record) and when each was resolved."""
    customers = _build_customer_table(spark, folder)
    raw = extracts(spark, folder)
    customers.add_placeholders(raw(SALES_DELIVERIES), raw(CUSTOMER_DELIVERIES))
    customers.merge(raw(CUSTOMER_DELIVERIES))
    inferred = customers.read().filter("inferred_at IS NOT NULL")
    return inferred.selectExpr(
        "cst_id AS customer_id",
        "inferred_at",
        "early_lines",
        "first_delivered_at AS resolved_at",
        "cst_key AS customer_number",
        "cst_lastname AS last_name",
    )


def dim_customers_stable_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return the mapping from customer ids to surrogate keys after the initial load and the deliveries."""
    key_map = Table(spark, create_scratch_folder(spark, "customer_keys"))
    for name in (CUSTOMERS, CUSTOMER_DELIVERIES):
        assign_customer_keys(key_map, read_extract(spark, folder, name))
    return key_map.read()


def merge_product_versions(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the delivered product versions into the history and recompute the affected validity intervals."""
    layer = Layer(spark, create_scratch_folder(spark, "merge"))
    raw = extracts(spark, folder)
    history = ProductHistory(layer.table(PRODUCTS))
    history.load(raw(PRODUCTS))
    history.merge(raw(PRODUCT_DELIVERIES), layer.table("set_aside"), text_width=None)
    return history.read()


def merge_sales_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert the delivered order lines, rewriting only the affected month partitions."""
    layer = Layer(spark, create_scratch_folder(spark, "merge"))
    raw = extracts(spark, folder)
    sales = SalesTable(layer.table(SALES))
    sales.load(raw(SALES))
    sales.merge(raw(SALES_DELIVERIES), layer.table("set_aside"), text_width=None)
    return sales.read()


def refresh_monthly_totals(spark: SparkSession, folder: str) -> DataFrame:
    """Update the stored monthly product totals for the delivered sales, and return the totals that changed."""
    layer = Layer(spark, create_scratch_folder(spark, "merge"))
    raw = extracts(spark, folder)
    sales = SalesTable(layer.table(SALES))
    totals = MonthlyTotals(layer.table("totals"))
    sales.load(raw(SALES))
    before = totals.follow(sales.table)
    sales.merge(raw(SALES_DELIVERIES), layer.table("set_aside"), text_width=None)
    return diff_totals(before, totals.follow(sales.table))
