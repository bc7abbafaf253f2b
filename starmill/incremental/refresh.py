"""The incremental job that runs between full refreshes: merge the deliveries and update the star schema."""

from datetime import date
from functools import partial
from hashlib import sha256

from pyspark.sql import DataFrame, SparkSession

from starmill.incremental.customers import CustomerTable
from starmill.incremental.products import ProductHistory
from starmill.incremental.sales import SalesTable
from starmill.incremental.screening import screened
from starmill.incremental.star import update_star
from starmill.jobs.gold import DIM_CUSTOMERS, DIM_PRODUCTS, read_star
from starmill.plans.gold import Star
from starmill.plans.silver import cleanse_tables
from starmill.quality.suite import run_star_checks
from starmill.runtime import run_in_parallel
from starmill.sources import schemas
from starmill.sources.extracts import Tables
from starmill.sources.tables import Table, Warehouse


def _compute_input_digest(today: date, *tables: Table) -> str:
    """Hash the date and the data paths of ``tables``. Folders are write-once, so any data change alters the digest."""
    return sha256(
        repr((today, [table.snapshot().paths() for table in tables])).encode()
    ).hexdigest()


def refresh_incrementally(
    spark: SparkSession,
    deliveries: Tables,
    location: str,
    today: date,
    *,
    raw: Tables | None = None,
    database: str | None = None,
) -> Star:
    """Merge customer, product and sales deliveries into the ``merged`` layer, then validate and publish the star schema.

    Each merged table is initialized from its table in ``raw`` (the bronze layer by default) and reinitialized after
    bronze is reloaded. Rows with null keys or overlong strings are quarantined. Published surrogate keys are preserved,
    and only the affected months of the fact table are rewritten. After the day's first run, a dimension is rebuilt
    only if its sources have changed or come from ``raw``. The job is idempotent, so rerun it after a failure.
    """
    warehouse = Warehouse(spark, location)
    from_bronze = raw is None
    raw, merged = raw or warehouse.bronze.read, warehouse.merged
    targets = {
        schemas.CUSTOMERS: CustomerTable(merged.table("customer_log")),
        schemas.PRODUCTS: ProductHistory(merged.table(schemas.PRODUCTS)),
        schemas.SALES: SalesTable(merged.table(schemas.SALES)),
    }
    customers, products, sales = targets.values()

    def load_if_stale(name: str) -> None:
        # A raw table's notes identify its load or streaming batch, so they change whenever its rows do.
        source_notes = warehouse.bronze.table(name).snapshot().notes
        if targets[name].table.snapshot().notes.get("source") != source_notes:
            targets[name].load(raw(name), source=source_notes)

    def merge_customers() -> None:
        records = deliveries(schemas.CUSTOMER_DELIVERIES)
        customers.merge(
            screened(records, ["cst_id"], merged.table("customers_set_aside"))
        )

    def read_cleansed(name: str) -> DataFrame:
        return (
            targets[name].read()
            if name in targets
            else cleanse_tables(raw, today)(name)
        )

    run_in_parallel(spark, *[partial(load_if_stale, name) for name in targets])
    run_in_parallel(
        spark,
        merge_customers,
        partial(
            products.merge,
            deliveries(schemas.PRODUCT_DELIVERIES),
            merged.table("products_set_aside"),
        ),
        partial(
            sales.merge,
            deliveries(schemas.SALES_DELIVERIES),
            merged.table("sales_set_aside"),
        ),
    )
    bronze_table = warehouse.bronze.table
    digests = {
        DIM_CUSTOMERS: _compute_input_digest(
            today,
            customers.table,
            bronze_table(schemas.DEMOGRAPHICS),
            bronze_table(schemas.LOCATIONS),
        ),
        DIM_PRODUCTS: _compute_input_digest(
            today, products.table, bronze_table(schemas.CATEGORIES)
        ),
    }
    quality_gate = partial(run_star_checks, target=warehouse.quality)
    update_star(
        warehouse.gold,
        read_cleansed,
        sales.table,
        digests if from_bronze else {},
        database,
        quality_gate,
    )
    return read_star(warehouse.gold)
