"""Warehouse tables computed directly from a folder of extracts."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from starmill.defaults import LOAD_TIME, TODAY
from starmill.operators.columns import with_load_time
from starmill.plans.customer_history import (
    build_customer_versions,
    join_customer_versions,
)
from starmill.plans.date_dimension import build_date_dimension
from starmill.plans.extracted import (
    order_lines_from_extracts,
    silver_from_extracts,
    star_from_extracts,
)
from starmill.plans.facts import orders, join_product_versions
from starmill.plans.gold import dim_customers, dim_products
from starmill.sources.extracts import extracts
from starmill.sources.schemas import (
    CATEGORIES,
    CUSTOMER_DELIVERIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)


def silver_crm_cust_info(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return the latest record for each customer, with names trimmed and codes mapped to labels."""
    return with_load_time(silver_from_extracts(spark, folder)(CUSTOMERS), load_time)


def silver_crm_prd_info(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return product versions with split keys, defaulted costs, decoded product lines and recomputed end dates."""
    return with_load_time(silver_from_extracts(spark, folder)(PRODUCTS), load_time)


def silver_crm_sales_details(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return order lines with parsed dates and corrected amounts and prices."""
    return with_load_time(silver_from_extracts(spark, folder)(SALES), load_time)


def silver_erp_cust_az12(
    spark: SparkSession,
    folder: str,
    today: date = TODAY,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Return demographics with normalized IDs, validated birthdates and standardized genders."""
    return with_load_time(
        silver_from_extracts(spark, folder, today)(DEMOGRAPHICS), load_time
    )


def silver_erp_loc_a101(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return locations with normalized IDs and standardized country names."""
    return with_load_time(silver_from_extracts(spark, folder)(LOCATIONS), load_time)


def silver_erp_px_cat_g1v2(
    spark: SparkSession, folder: str, load_time: datetime = LOAD_TIME
) -> DataFrame:
    """Return the category lookup table with only the load time added."""
    return with_load_time(silver_from_extracts(spark, folder)(CATEGORIES), load_time)


def gold_dim_customers(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Build the customer dimension: CRM records with ERP demographics, locations and sequential surrogate keys."""
    return dim_customers(silver_from_extracts(spark, folder, today))


def gold_dim_products(spark: SparkSession, folder: str) -> DataFrame:
    """Build the product dimension: current versions with their categories and sequential surrogate keys."""
    return dim_products(silver_from_extracts(spark, folder))


def gold_fact_sales(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Build the sales fact table: cleansed order lines with the dimensions' surrogate keys."""
    return star_from_extracts(spark, folder, today).sales()


def fact_sales_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line with the product version effective on its order date."""
    silver = silver_from_extracts(spark, folder)
    return join_product_versions(silver(SALES), silver(PRODUCTS))


def fact_orders(spark: SparkSession, folder: str) -> DataFrame:
    """Return one row per order with its sales amount, shipping status and a flag for conflicting lines."""
    return orders(order_lines_from_extracts(spark, folder))


def dim_customers_history(spark: SparkSession, folder: str) -> DataFrame:
    """Build the SCD Type 2 customer dimension, with version numbers and validity intervals."""
    raw = extracts(spark, folder)
    return build_customer_versions(raw(CUSTOMERS), raw(CUSTOMER_DELIVERIES))


def fact_sales_customer_as_of(spark: SparkSession, folder: str) -> DataFrame:
    """Return each order line with the customer version effective on its order date."""
    return join_customer_versions(
        silver_from_extracts(spark, folder)(SALES), dim_customers_history(spark, folder)
    )


def dim_dates(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date dimension: every day of each month that contains an order, shipping or due date."""
    return build_date_dimension(silver_from_extracts(spark, folder)(SALES))
