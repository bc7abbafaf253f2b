"""Queries that replay a folder of extracts through each streaming job and return the job's output table."""

from pyspark.sql import DataFrame, SparkSession

from starmill.incremental.customers import FIELDS, CustomerTable
from starmill.jobs.bronze import read_ledger
from starmill.jobs.gold import DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES
from starmill.plans.extracted import silver_from_extracts
from starmill.plans.gold import dim_customers, dim_products
from starmill.runtime import run_in_parallel, create_scratch_folder
from starmill.sources.extracts import read_extract
from starmill.sources.schemas import (
    CUSTOMER_DELIVERIES,
    CUSTOMERS,
    FEED_LINES,
    SALES,
    SALES_DELIVERIES,
)
from starmill.sources.tables import Layer, Table
from starmill.streaming.ingest import ingest_files
from starmill.streaming.matching import MATCHES, match_sales_to_changes
from starmill.streaming.monitor import monitor_quality
from starmill.streaming.orders import get_all_order_sessions, assemble_orders
from starmill.streaming.replay import replay_deliveries, replay_files
from starmill.streaming.revenue import DAILY_TOTALS, track_daily_revenue
from starmill.streaming.warehouse import (
    append_fact_rows,
    cleanse_sales_stream,
    upsert_customers,
)


def stream_bronze_ingest(spark: SparkSession, folder: str) -> DataFrame:
    """Ingest each CSV file into the raw tables exactly once as it lands, and return the file ledger."""
    bronze = Layer(spark, create_scratch_folder(spark, "bronze"))
    replay_files(
        lambda inbox: ingest_files(inbox, bronze),
        read_extract(spark, folder, FEED_LINES),
    )
    return read_ledger(bronze)


def stream_silver_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Cleanse a stream of order lines, deduplicating rows that the source resent."""
    target = Table(spark, create_scratch_folder(spark, SALES))
    replay_deliveries(
        lambda sales: cleanse_sales_stream(sales, target),
        read_extract(spark, folder, SALES_DELIVERIES),
    )
    return target.read()


def stream_customer_upsert(spark: SparkSession, folder: str) -> DataFrame:
    """Upsert a stream of new, updated, stale and duplicate records into the customer table."""
    customers = CustomerTable(Table(spark, create_scratch_folder(spark, CUSTOMERS)))
    customers.load(read_extract(spark, folder, CUSTOMERS))
    deliveries = read_extract(spark, folder, CUSTOMER_DELIVERIES)
    replay_deliveries(lambda records: upsert_customers(records, customers), deliveries)
    return customers.read().select(*FIELDS, "delivered_at")


def stream_fact_sales(spark: SparkSession, folder: str) -> DataFrame:
    """Write both dimension tables, then build fact rows from order lines as they arrive."""
    gold = Layer(spark, create_scratch_folder(spark, "gold"))
    silver = silver_from_extracts(spark, folder)
    dimensions = run_in_parallel(
        spark,
        lambda: gold.table(DIM_CUSTOMERS).replace(dim_customers(silver)).read(),
        lambda: gold.table(DIM_PRODUCTS).replace(dim_products(silver)).read(),
    )
    deliveries = read_extract(spark, folder, SALES_DELIVERIES)
    replay_deliveries(
        lambda sales: append_fact_rows(sales, *dimensions, gold.table(FACT_SALES)),
        deliveries,
    )
    return gold.read(FACT_SALES)


def stream_daily_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Aggregate revenue per order date incrementally, with corrections superseding the lines they correct."""
    target = Layer(spark, create_scratch_folder(spark, "revenue"))
    replay_deliveries(
        lambda sales: track_daily_revenue(sales, target),
        read_extract(spark, folder, SALES_DELIVERIES),
    )
    return target.read(DAILY_TOTALS)


def stream_quality_monitor(spark: SparkSession, folder: str) -> DataFrame:
    """Count missing keys, invalid dates, repairs and late orders in incoming sales over sliding 24-hour windows."""
    target = Table(spark, create_scratch_folder(spark, "quality_windows"))
    replay_deliveries(
        lambda sales: monitor_quality(sales, target),
        read_extract(spark, folder, SALES_DELIVERIES),
    )
    return target.read()


def stream_order_assembly(
    spark: SparkSession, folder: str, quiet_hours: int = 6
) -> DataFrame:
    """Sessionize each order's lines by delivery time, including sessions still open when the stream ends."""
    target = Layer(spark, create_scratch_folder(spark, "orders"))
    deliveries = read_extract(spark, folder, SALES_DELIVERIES)
    partial_sessions = target.table("burst_parts")
    replay_deliveries(
        lambda sales: assemble_orders(sales, partial_sessions, quiet_hours), deliveries
    )
    return (
        target.table("bursts").replace(get_all_order_sessions(partial_sessions)).read()
    )


def stream_sales_customer_match(
    spark: SparkSession, folder: str, hours: int = 72
) -> DataFrame:
    """Join each sale to the changes to its customer's record that arrived within ``hours`` of it."""
    target = Layer(spark, create_scratch_folder(spark, "matching"))
    replay_deliveries(
        lambda sales, changes: match_sales_to_changes(sales, changes, target, hours),
        read_extract(spark, folder, SALES_DELIVERIES),
        read_extract(spark, folder, CUSTOMER_DELIVERIES),
    )
    return target.read(MATCHES)
