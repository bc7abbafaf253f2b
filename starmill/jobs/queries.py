"""Queries that run the batch jobs on a folder of extracts and return their output from a scratch warehouse.

For jobs that read landed files, those files are restored from the folder's archive of landed lines.
"""

import logging
from contextlib import ExitStack
from datetime import date, datetime
from functools import partial
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.defaults import LOAD_TIME, TODAY
from starmill.jobs import bronze, gold, silver
from starmill.jobs.audit import LoadError, LoadRun, read_audit
from starmill.jobs.catalog import Databases, describe_catalog
from starmill.jobs.extracts import (
    copy_customer_sample,
    export_sales,
    count_rows_per_customer,
)
from starmill.jobs.landing_check import check_landing
from starmill.jobs.refresh import refresh_warehouse
from starmill.operators.columns import union_by_name
from starmill.plans.extracted import silver_from_extracts, star_from_extracts
from starmill.plans.gold import derive_star
from starmill.plans.silver import cleanse_tables
from starmill.runtime import run_in_parallel, create_scratch_folder, small_frame
from starmill.session import create_isolated_session
from starmill.sources.exports import CsvExport
from starmill.sources.extracts import extracts, read_extract
from starmill.sources.feeds import rejected_lines
from starmill.sources.landing import restore_files
from starmill.sources.schemas import (
    CATEGORIES,
    CUSTOMER_DELIVERIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    FEED_LINES,
    LOCATIONS,
    PRODUCTS,
    RAW_SCHEMAS,
    SALES,
    SALES_EXTRACT_SCHEMA,
)
from starmill.sources.tables import Layer, Table, Warehouse
from starmill.sources.views import create_views

log = logging.getLogger(__name__)

_REFRESH_ATTRIBUTES = (
    "customer_id",
    "last_name",
    "country",
    "gender",
    "birthdate",
    "product_number",
    "category",
    "product_cost",
)


def _prepare_landing_and_target(
    spark: SparkSession, folder: str, *feeds: str
) -> tuple[str, str]:
    scratch = create_scratch_folder(spark, "load")
    archive = read_extract(spark, folder, FEED_LINES)
    restore_files(archive.filter(F.col("feed").isin(*feeds)), f"{scratch}/landing")
    return f"{scratch}/landing", f"{scratch}/warehouse"


def _stored_rows_by_run(last_run: LoadRun) -> DataFrame:
    steps = read_audit(last_run.layer).filter(F.isnotnull("step"))
    return steps.selectExpr(
        "run_no", "step", "table_name", "status", "rows_loaded AS rows_stored"
    )


def warehouse_full_refresh(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Run a full refresh from the landed files and return the published fact with its main dimension attributes.

    If a feed has too many bad lines, nothing is published and the result is empty.
    """
    try:
        star = refresh_warehouse(
            spark,
            *_prepare_landing_and_target(spark, folder, *RAW_SCHEMAS),
            today,
            required=(),
        )
    except LoadError as error:
        if not isinstance(error.__cause__, bronze.TooManyBadLines):
            raise
        log.error("The warehouse was not refreshed. %s", error)
        star = derive_star(
            cleanse_tables(
                lambda name: small_frame(spark, [], RAW_SCHEMAS[name]), today
            )
        )
    return star.sales(*_REFRESH_ATTRIBUTES)


def check_landed_files(spark: SparkSession, folder: str) -> DataFrame:
    """Check the landed files before a load for missing feeds, unexpected files, header mismatches and empty files."""
    scratch = create_scratch_folder(spark, "landing")
    restore_files(read_extract(spark, folder, FEED_LINES), f"{scratch}/landing")
    return check_landing(
        spark, f"{scratch}/landing", Table(spark, f"{scratch}/findings")
    )


def load_bronze(spark: SparkSession, folder: str) -> DataFrame:
    """Reload the six bronze tables from the landed files and return the load audit."""
    run = bronze.load_bronze(
        spark,
        *_prepare_landing_and_target(spark, folder, *RAW_SCHEMAS),
        on_error="record",
    )
    return run.steps().select(
        "step", "table_name", "status", "rows_loaded", "rows_rejected"
    )


def load_bronze_restart(
    spark: SparkSession, folder: str, first_limit: int = 5
) -> DataFrame:
    """Load bronze with a low bad-line limit, resume with the default limit, and return the audit of both runs."""
    source, target = _prepare_landing_and_target(spark, folder, *RAW_SCHEMAS)
    bronze.load_bronze(
        spark,
        source,
        target,
        max_bad_lines=first_limit,
        side_by_side=False,
        on_error="record",
    )
    return _stored_rows_by_run(
        bronze.load_bronze(spark, source, target, resume=True, on_error="record")
    )


def _load_feed(spark: SparkSession, folder: str, feed: str) -> DataFrame:
    run = bronze.load_bronze(
        spark,
        *_prepare_landing_and_target(spark, folder, feed),
        feeds=[feed],
        max_bad_lines=None,
    )
    return run.layer.read(feed)


def bronze_crm_cust_info(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed customer files into a typed bronze table."""
    return _load_feed(spark, folder, CUSTOMERS)


def bronze_crm_prd_info(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed product files into a typed bronze table."""
    return _load_feed(spark, folder, PRODUCTS)


def bronze_crm_sales_details(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed order line files into a typed bronze table."""
    return _load_feed(spark, folder, SALES)


def bronze_erp_cust_az12(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed demographics files into a typed bronze table."""
    return _load_feed(spark, folder, DEMOGRAPHICS)


def bronze_erp_loc_a101(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed location files into a typed bronze table."""
    return _load_feed(spark, folder, LOCATIONS)


def bronze_erp_px_cat_g1v2(spark: SparkSession, folder: str) -> DataFrame:
    """Load the landed category files into a typed bronze table."""
    return _load_feed(spark, folder, CATEGORIES)


def bronze_rejected_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Quarantine every landed line that does not match its feed's schema, with the rejection reason."""
    quarantine = Table(spark, create_scratch_folder(spark, bronze.REJECTED_LINES))
    return quarantine.replace(
        rejected_lines(read_extract(spark, folder, FEED_LINES))
    ).read()


def load_silver(
    spark: SparkSession,
    folder: str,
    today: date = TODAY,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Rebuild the six silver tables and return the load audit."""
    target = create_scratch_folder(spark, "load")
    raw = extracts(spark, folder)
    run = silver.load_silver(spark, target, today, load_time, raw=raw, text_width=None)
    return run.steps().select("step", "table_name", "rows_read", "rows_loaded")


def load_silver_restart(
    spark: SparkSession,
    folder: str,
    today: date = TODAY,
    load_time: datetime = LOAD_TIME,
) -> DataFrame:
    """Load silver in strict mode, resume with invalid values set to null, and return the audit of both runs."""
    target = create_scratch_folder(spark, "load")
    raw = extracts(spark, folder)
    load = partial(
        silver.load_silver, spark, target, today, load_time, raw=raw, text_width=None
    )
    load(strict=True, side_by_side=False, on_error="record")
    return _stored_rows_by_run(load(resume=True))


def load_gold(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Publish dim_customers, dim_products and fact_sales as views, and return their row and key counts."""
    gold.load_gold(
        spark,
        create_scratch_folder(spark, "load"),
        silver=silver_from_extracts(spark, folder, today),
    )
    return gold.describe_published(spark)


def warehouse_catalog(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Publish all three layers to the catalog and describe every column from a new session.

    The databases are created for this run and dropped afterwards, because they reference scratch storage.
    """
    target = create_scratch_folder(spark, "load")
    raw = extracts(spark, folder)
    warehouse = Warehouse(spark, target)
    databases = Databases.around(f"starmill_{uuid4().hex}")
    with ExitStack() as cleanup:
        for database in databases:
            spark.sql(
                f"CREATE DATABASE {database} LOCATION {{path}}",
                path=f"{target}/{database}",
            )
            cleanup.callback(spark.sql, f"DROP DATABASE {database} CASCADE")
        run_in_parallel(
            spark,
            *[
                partial(warehouse.bronze.table(name).replace, raw(name))
                for name in RAW_SCHEMAS
            ],
        )
        create_views(warehouse.bronze, databases.bronze)
        silver.load_silver(
            spark, target, today, LOAD_TIME, text_width=None, database=databases.silver
        )
        gold.load_gold(spark, target, database=databases.gold)
        return (
            warehouse.quality.table("catalog")
            .replace(describe_catalog(create_isolated_session(spark, {}), databases))
            .read()
        )


def append_customer_load(
    spark: SparkSession,
    folder: str,
    first_load: datetime = datetime(2025, 12, 1),
    second_load: datetime = LOAD_TIME,
) -> DataFrame:
    """Load the cleansed customers, append the customer deliveries as a second batch, and return the table."""
    table = Table(spark, create_scratch_folder(spark, CUSTOMERS))
    raw = extracts(spark, folder)
    silver.append_customers(table, raw(CUSTOMERS), first_load)
    silver.append_customers(table, raw(CUSTOMER_DELIVERIES), second_load)
    return table.read()


def sales_quarantine_load(spark: SparkSession, folder: str) -> DataFrame:
    """Load valid order lines, quarantine the rest, and return each line with its target and rejection reasons."""
    layer = Layer(spark, create_scratch_folder(spark, "validated"))
    targets = ("accepted", "quarantine")
    silver.load_validated_sales(
        silver_from_extracts(spark, folder), *map(layer.table, targets)
    )
    return union_by_name(
        layer.read(target).withColumn("target", F.lit(target)) for target in targets
    )


def export_sales_extract(spark: SparkSession, folder: str) -> DataFrame:
    """Export the star schema as denormalised CSV files partitioned by order year, and read them back."""
    export = CsvExport(spark, create_scratch_folder(spark, "sales_extract"))
    export_sales(star_from_extracts(spark, folder, numbered=[]), export)
    return export.read(SALES_EXTRACT_SCHEMA)


def sample_customer_slice(
    spark: SparkSession, folder: str, fraction: float = 0.1
) -> DataFrame:
    """Copy a deterministic sample of customers with all related rows, and return row counts per sampled customer."""
    sample_layer = Layer(spark, create_scratch_folder(spark, "sample"))
    copy_customer_sample(extracts(spark, folder), sample_layer, fraction)
    return count_rows_per_customer(sample_layer.read)
