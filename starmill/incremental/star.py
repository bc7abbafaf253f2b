"""Incremental star schema updates that preserve surrogate keys and rewrite only the affected fact partitions."""

from collections.abc import Mapping
from dataclasses import replace
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.text import fold
from starmill.incremental.keys import assign_stable_keys
from starmill.jobs.audit import LoadRun
from starmill.jobs.gold import (
    DIM_CUSTOMERS,
    DIM_PRODUCTS,
    FACT_SALES,
    QualityGate,
    get_latest_complete_load,
    store_star,
)
from starmill.operators.columns import union_by_name
from starmill.operators.joins import lookup
from starmill.plans import gold as plans
from starmill.plans.facts import to_order_lines
from starmill.runtime import materialize
from starmill.sources.extracts import Tables
from starmill.sources.tables import (
    Layer,
    Snapshot,
    Table,
    gathered,
    month_label,
    collect_partition_labels,
)


def _find_months_to_relink(
    sales: DataFrame, dimension: str, old_dim: DataFrame, new_dim: DataFrame
) -> set[str]:
    """Return the months with an order line whose customer or product had a row added to or removed from ``dimension``."""
    key_name = "customer_id" if dimension == DIM_CUSTOMERS else "product_number"
    key = F.col(key_name) if dimension == DIM_CUSTOMERS else fold(key_name)
    deltas = union_by_name(
        df.select(key.alias(key_name), F.lit(sign).alias("sign"))
        for df, sign in ((old_dim, -1), (new_dim, 1))
    )
    changed_keys = materialize(
        deltas.groupBy(key_name)
        .agg(F.sum("sign").alias("gain"))
        .filter("gain <> 0")
        .select(key_name)
    )
    if changed_keys.isEmpty():
        return set()
    lines = to_order_lines(sales).select(key_name, "order_date")
    return collect_partition_labels(
        lookup(lines, changed_keys, key_name, "left_semi"), month_label("order_date")
    )


def update_star(
    gold: Layer,
    silver: Tables,
    sales: Table,
    input_digests: Mapping[str, str],
    database: str | None,
    quality_gate: QualityGate | None = None,
) -> LoadRun:
    """Publish the star schema from the ``silver`` tables and the merged ``sales``, preserving published surrogate keys.

    ``input_digests`` optionally maps a dimension to a digest of all its inputs. If the published dimension
    has the same digest, its files are reused and the audit shows no rows loaded.

    The fact table is rebuilt for the months whose sales or dimension keys have changed. It is rebuilt in full
    if it was not derived from the same raw load as ``sales``.
    """
    fact = gold.table(FACT_SALES).snapshot()
    latest_sales = sales.snapshot()
    published = get_latest_complete_load(gold) if fact.version else {}
    unchanged_dims = {
        name
        for name, _ in input_digests.items()
        & fact.notes.get("dimension_inputs", {}).items()
    }

    def build_dim_customers() -> DataFrame:
        if not published:
            return plans.dim_customers(silver)
        existing = published[DIM_CUSTOMERS].read()
        incoming = plans.integrate_customers(silver)
        return assign_stable_keys(
            existing,
            incoming,
            "customer_key",
            F.col("customer_id"),
            plans.CUSTOMER_KEY_ORDER,
        )

    def build_dim_products() -> DataFrame:
        if not published:
            return plans.dim_products(silver)
        existing = published[DIM_PRODUCTS].read()
        incoming = plans.integrate_products(silver)
        return assign_stable_keys(
            existing,
            incoming,
            "product_key",
            fold("product_number"),
            plans.PRODUCT_KEY_ORDER,
        )

    def find_stale_months() -> set[str]:
        if not published or fact.notes.get("source") != latest_sales.notes["source"]:
            return {*fact.folders, *latest_sales.folders}
        months = latest_sales.changed_since(
            sales.snapshot(
                fact.notes["sales_version"] or latest_sales.notes["first_version"]
            )
        )
        for name in {DIM_CUSTOMERS, DIM_PRODUCTS} - unchanged_dims:
            months |= _find_months_to_relink(
                latest_sales.read(), name, published[name].read(), gold.read(name)
            )
        return months

    def stage_table(name: str, table: Table) -> Snapshot:
        if name in unchanged_dims:
            return replace(published[name], measures={"row_count": 0})
        if name != FACT_SALES:
            return table.stage(
                build_dim_customers() if name == DIM_CUSTOMERS else build_dim_products()
            )
        dimensions = (gold.read(DIM_CUSTOMERS), gold.read(DIM_PRODUCTS))
        months = find_stale_months()
        # Sales are already partitioned by month, so only the lines shuffled by a lookup need repartitioning.
        repartition_by_month = partial(gathered, partition=month_label("sls_order_dt"))
        fact_df = plans.fact_sales(
            latest_sales.read(months), *dimensions, regroup=repartition_by_month
        )
        rebuilt = table.stage_by_month(fact_df, "order_date", in_place=True)
        unchanged_folders = {
            month: folders
            for month, folders in fact.folders.items()
            if month not in months
        }
        return replace(
            rebuilt, folders={**unchanged_folders, **rebuilt.folders}
        ).noting(
            source=latest_sales.notes["source"],
            sales_version=latest_sales.version,
            dimension_inputs=dict(input_digests),
        )

    return store_star(gold, stage_table, database, quality_gate)
