"""Warehouse exports for downstream use: a denormalized sales extract and a small, referentially consistent sample."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.joins import lookup
from starmill.plans.gold import Star
from starmill.sources.exports import CsvExport
from starmill.sources.extracts import Tables
from starmill.sources.schemas import CUSTOMERS, SALES, SALES_EXTRACT_SCHEMA
from starmill.sources.tables import Layer

_ATTRIBUTES = (
    "customer_id",
    "first_name",
    "last_name",
    "country",
    "product_number",
    "product_name",
    "category",
)
_SAMPLE_BUCKETS = 2**32


def export_sales(star: Star, export: CsvExport) -> str:
    """Export the fact table and its main dimension attributes as CSV, partitioned by order year; return the output folder."""
    flat_df = (
        star.sales(*_ATTRIBUTES)
        .withColumn("order_year", F.year("order_date"))
        .select(*SALES_EXTRACT_SCHEMA.names)
    )
    return export.replace(
        flat_df,
        "year",
        F.coalesce(F.col("order_year").cast("string"), F.lit("undated")),
    )


def _is_sampled(id_col: str, fraction: float, seed: int) -> Column:
    return F.isnotnull(id_col) & (
        F.pmod(F.xxhash64(id_col, F.lit(seed)), _SAMPLE_BUCKETS)
        < fraction * _SAMPLE_BUCKETS
    )


def copy_customer_sample(
    raw: Tables, target: Layer, fraction: float = 0.1, seed: int = 0
) -> None:
    """Copy a fraction of the customers into ``target``, with all of their raw records and order lines.

    Sampling is based on a hash of the customer id. It is deterministic, independent of other customers, and
    lets the sales scan filter out the lines of unsampled customers before any join.
    """
    customers = (
        target.table(CUSTOMERS)
        .replace(raw(CUSTOMERS).filter(_is_sampled("cst_id", fraction, seed)))
        .read()
    )
    sampled_sales = raw(SALES).filter(_is_sampled("sls_cust_id", fraction, seed))
    matched_sales = lookup(
        sampled_sales,
        customers.selectExpr("cst_id AS sls_cust_id"),
        "sls_cust_id",
        "left_semi",
    )
    target.table(SALES).replace(matched_sales.select(*sampled_sales.columns))


def count_rows_per_customer(tables: Tables) -> DataFrame:
    """Count the customer records and order lines for each customer."""
    records = tables(CUSTOMERS).selectExpr("cst_id AS customer_id", "true AS is_record")
    lines = tables(SALES).selectExpr("sls_cust_id AS customer_id", "false AS is_record")
    return (
        records.unionByName(lines)
        .groupBy("customer_id")
        .agg(
            F.count_if("is_record").alias("record_count"),
            F.count_if(~F.col("is_record")).alias("line_count"),
        )
    )
