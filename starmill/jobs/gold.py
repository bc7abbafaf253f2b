"""Load the star schema (gold layer) and publish it as SQL views."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.jobs.audit import AuditEntry, LoadRun, OnError, run_load
from starmill.operators.columns import union_by_name
from starmill.plans.gold import Star, dim_customers, dim_products, fact_sales
from starmill.quality.rules import any_null
from starmill.runtime import scratch_scope
from starmill.sources.extracts import Tables
from starmill.sources.schemas import SALES
from starmill.sources.tables import Layer, Snapshot, Table, Warehouse
from starmill.sources.views import create_views, view_definition

DIM_CUSTOMERS, DIM_PRODUCTS, FACT_SALES = STAR_OBJECTS = (
    "dim_customers",
    "dim_products",
    "fact_sales",
)

#: Validates a staged star schema before it is visible to readers. Raises an error to block the commit.
QualityGate = Callable[[Star], object]


def store_star(
    gold: Layer,
    build_snapshot: Callable[[str, Table], Snapshot],
    database: str | None,
    gate: QualityGate | None = None,
    on_error: OnError = "raise",
) -> LoadRun:
    """Stage both dimensions, then the fact, with ``build_snapshot``. The fact commit makes all three visible."""
    staged = {}

    @scratch_scope()
    def stage(table: Table, entry: AuditEntry) -> Snapshot:
        snapshot = staged[entry.table_name] = build_snapshot(entry.table_name, table)
        entry.rows_loaded = snapshot.row_count
        return snapshot

    def run_quality_gate(entry: AuditEntry) -> None:
        if gate and entry.table_name == FACT_SALES:
            gate(Star(*[staged[name].read() for name in STAR_OBJECTS]))

    run = run_load(
        gold,
        [[DIM_CUSTOMERS, DIM_PRODUCTS], [FACT_SALES]],
        stage,
        on_error=on_error,
        approve=run_quality_gate,
    )
    if run.error is None:
        publish(gold, database)
    return run


def load_gold(
    spark: SparkSession,
    location: str,
    *,
    silver: Tables | None = None,
    database: str | None = None,
    gate: QualityGate | None = None,
    on_error: OnError = "raise",
) -> LoadRun:
    """Load both dimensions, then the fact table with their surrogate keys, and ``publish`` all three.

    The fact is partitioned by order month. ``silver`` defaults to the silver layer of the warehouse at ``location``.
    """
    warehouse = Warehouse(spark, location)
    source = (
        None if silver else warehouse.silver.table(SALES).snapshot().notes.get("source")
    )
    silver, gold = silver or warehouse.silver.read, warehouse.gold

    def build_snapshot(name: str, table: Table) -> Snapshot:
        if name != FACT_SALES:
            return table.stage(
                {DIM_CUSTOMERS: dim_customers, DIM_PRODUCTS: dim_products}[name](silver)
            )
        fact = fact_sales(
            silver(SALES), gold.read(DIM_CUSTOMERS), gold.read(DIM_PRODUCTS)
        )
        return table.stage_by_month(fact, "order_date").noting(
            source=source, sales_version=None, dimension_inputs={}
        )

    return store_star(gold, build_snapshot, database, gate, on_error)


def get_latest_complete_load(gold: Layer) -> dict[str, Snapshot]:
    """Return the latest fact snapshot and the dimension snapshots it was built from.

    Surrogate keys change between loads, so snapshots from different loads must not be mixed.
    """
    fact = gold.table(FACT_SALES).snapshot()
    if fact.version == 0:
        raise FileNotFoundError(f"No star has been loaded into {gold.root.path}")
    snapshots = {}
    for name in STAR_OBJECTS:
        snapshots[name] = gold.table(name).snapshot()
        while snapshots[name].notes["load_no"] > fact.notes["load_no"]:
            snapshots[name] = gold.table(name).snapshot(snapshots[name].version - 1)
    return snapshots


def read_star(gold: Layer) -> Star:
    """Read the latest committed star schema for reporting, ignoring in-progress and failed loads."""
    return Star(
        *[snapshot.read() for snapshot in get_latest_complete_load(gold).values()]
    )


def publish(gold: Layer, database: str | None = None) -> None:
    """Register the gold tables as temp views and, if ``database`` is given, as persistent views in it."""
    snapshots = get_latest_complete_load(gold)
    for name, snapshot in snapshots.items():
        df = (
            gold.spark.sql(view_definition(snapshot))
            if name == FACT_SALES
            else snapshot.read()
        )
        df.createOrReplaceTempView(name)
    if database:
        create_views(gold, database, snapshots)


def describe_published(spark: SparkSession) -> DataFrame:
    """Return the row, distinct key and unmatched row counts of each published view."""

    def profile_view(name: str) -> DataFrame:
        df = spark.table(name)
        keys = [key for key in ("customer_key", "product_key") if key in df.columns]

        def count_distinct_keys(key: str) -> Column:
            return (
                F.count_distinct(key) if key in keys else F.lit(None).cast("long")
            ).alias(f"{key}s")

        return df.agg(
            F.lit(name).alias("object_name"),
            F.count("*").alias("row_count"),
            count_distinct_keys("customer_key"),
            count_distinct_keys("product_key"),
            F.count_if(any_null(*keys)).alias("unmatched_rows"),
        )

    return union_by_name(map(profile_view, STAR_OBJECTS))
