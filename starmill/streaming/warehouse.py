"""Keep the warehouse tables up to date from delivery streams."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmill.incremental.customers import CustomerTable
from starmill.incremental.screening import screened
from starmill.plans.gold import fact_sales
from starmill.plans.silver import cleanse_sales
from starmill.runtime import materialize
from starmill.sources.schemas import RAW_SCHEMAS, SALES
from starmill.sources.tables import Table
from starmill.streaming.runner import append_stream, is_new_batch, start_stream


def cleanse_sales_stream(
    deliveries: DataFrame,
    target: Table,
    interval: str | None = None,
    set_aside: Table | None = None,
) -> StreamingQuery:
    """Deduplicate, cleanse and append order lines. Duplicates can arrive at any time, so state never expires.

    ``dropDuplicates`` would send all duplicates of a row to one task, whereas an aggregation combines them before the
    shuffle. The state holds each row's first and latest batch timestamps; the row is new when they are equal.
    If ``set_aside`` is given, rows with text over the length limit are quarantined there instead.
    """

    def cleanse_batch(batch: DataFrame) -> DataFrame:
        return cleanse_sales(
            screened(materialize(batch), [], set_aside) if set_aside else batch
        )

    grouped = deliveries.withColumn("batch_time", F.current_timestamp()).groupBy(
        *RAW_SCHEMAS[SALES].names
    )
    deduplicated = (
        grouped.agg(F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .filter("is_new")
        .drop("is_new")
    )
    return append_stream(
        deduplicated, target, interval, cleanse_batch, output_mode="update"
    )


def upsert_customers(
    deliveries: DataFrame,
    customers: CustomerTable,
    interval: str | None = None,
    set_aside: Table | None = None,
) -> StreamingQuery:
    """Upsert each batch of customers. ``set_aside``, if given, quarantines rows with no key or overlong text."""

    def upsert_batch(batch: DataFrame, batch_id: int) -> None:
        if is_new_batch(customers.table, batch_id):
            customers.merge(
                screened(batch, ["cst_id"], set_aside) if set_aside else batch,
                batch_id=batch_id,
            )

    return start_stream(deliveries, upsert_batch, customers.table.root, interval)


def append_fact_rows(
    deliveries: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    target: Table,
    interval: str | None = None,
) -> StreamingQuery:
    """Append a fact row for each delivered line, looking up its keys in the given stored dimensions."""

    def build_fact_rows(batch: DataFrame) -> DataFrame:
        return fact_sales(cleanse_sales(batch), customers, products, "delivered_at")

    return append_stream(deliveries, target, interval, build_fact_rows)
