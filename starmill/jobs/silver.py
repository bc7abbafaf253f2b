"""Load jobs for the cleansed (silver) layer."""

from collections.abc import Iterable
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.jobs.audit import AuditEntry, LoadRun, OnError, plan_load_phases, run_load
from starmill.operators.columns import enforce_schema, with_load_time
from starmill.plans.silver import cleanse_customers, cleanse_tables
from starmill.quality.integrity import with_rejection_reasons
from starmill.sources.extracts import Tables
from starmill.sources.schemas import (
    CUSTOMERS,
    PRODUCTS,
    SALES,
    SILVER_SCHEMAS,
    TEXT_WIDTH,
)
from starmill.sources.tables import Snapshot, Table, Warehouse
from starmill.sources.views import create_views


def load_silver(
    spark: SparkSession,
    location: str,
    today: date,
    load_time: datetime,
    *,
    raw: Tables | None = None,
    tables: Iterable[str] = tuple(SILVER_SCHEMAS),
    strict: bool = False,
    text_width: int | None = TEXT_WIDTH,
    database: str | None = None,
    side_by_side: bool = True,
    resume: bool = False,
    on_error: OnError = "raise",
) -> LoadRun:
    """Rebuild the silver tables of the warehouse at ``location`` from ``raw``, by default its bronze layer.

    With ``strict``, an invalid date or a 32-bit overflow fails the sales load instead of becoming null.
    A string longer than ``text_width`` fails its table's load. Sales are partitioned by order month.
    If ``database`` is given, the tables are published as views in it.
    """
    warehouse = Warehouse(spark, location)
    sources = raw or warehouse.bronze.read
    silver = cleanse_tables(sources, today, strict)

    def stage(table: Table, entry: AuditEntry) -> Snapshot:
        name = entry.table_name
        df = enforce_schema(
            with_load_time(silver(name), load_time), SILVER_SCHEMAS[name], text_width
        )
        staged = (
            table.stage_by_month(df, "sls_order_dt")
            if name == SALES
            else table.stage(df)
        )
        # Cleansing only drops rows from the customer table, so the others can reuse the staged count.
        entry.rows_read = (
            sources(name).count() if name == CUSTOMERS else staged.row_count
        )
        entry.rows_loaded = staged.row_count
        return staged.noting(
            source=None if raw else warehouse.bronze.table(name).snapshot().notes
        )

    run = run_load(
        warehouse.silver,
        plan_load_phases(tables, side_by_side),
        stage,
        resume,
        on_error,
    )
    if database:
        create_views(warehouse.silver, database)
    return run


def append_customers(table: Table, raw: DataFrame, load_time: datetime) -> None:
    """Cleanse a batch of customer records and append it to ``table`` without deduplicating against existing rows."""
    table.append(
        enforce_schema(
            with_load_time(cleanse_customers(raw), load_time), SILVER_SCHEMAS[CUSTOMERS]
        )
    )


def load_validated_sales(silver: Tables, accepted: Table, quarantine: Table) -> None:
    """Overwrite ``accepted`` with the cleansed order lines that pass every check, and ``quarantine`` with the rest."""
    sales = silver(SALES)
    checked = with_rejection_reasons(sales, silver(CUSTOMERS), silver(PRODUCTS))
    valid_snapshot, full_snapshot = accepted.stage_valid(
        checked, F.isnull("reasons"), sales.schema
    )
    quarantine.replace(full_snapshot.read(["invalid"]))
    accepted.replace(valid_snapshot)
