"""Sessionize order lines that arrive separately, with no limit on lateness.

Each batch appends partial sessions built from its own rows. These can be merged in any order, so they are
merged on read, and a late row can still extend a session or connect two sessions.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmill.functions.dates import ntz_to_instant
from starmill.functions.text import fold
from starmill.operators.columns import drop_null_keys
from starmill.plans.silver import cleanse_sales
from starmill.sources.tables import Table
from starmill.streaming.runner import is_new_batch, start_stream

_MICROS_PER_HOUR = 3600 * 10**6


def _to_epoch_micros(timestamp_col: str) -> Column:
    return F.unix_micros(ntz_to_instant(F.col(timestamp_col)))


def _aggregate_partial_sessions(parts: DataFrame, group_key: Column) -> DataFrame:
    return (
        parts.withColumn("group", group_key)
        .groupBy("order_number", "group")
        .agg(
            F.min("first_delivered_at").alias("first_delivered_at"),
            F.max("last_delivered_at").alias("last_delivered_at"),
            *[F.sum(name).alias(name) for name in ("line_count", "sales_amount")],
        )
        .drop("group")
    )


def _merge_partial_sessions(parts: DataFrame, quiet_hours: int) -> DataFrame:
    """Merge an order's partial sessions that are at most ``quiet_hours`` apart.

    Pre-aggregating by start time into buckets of that length bounds an order's window partition by its time span.
    """
    gap = quiet_hours * _MICROS_PER_HOUR
    start = _to_epoch_micros("first_delivered_at")
    order_window = Window.partitionBy("order_number").orderBy("first_delivered_at")
    max_prior_end = F.max(_to_epoch_micros("last_delivered_at")).over(
        order_window.rowsBetween(Window.unboundedPreceding, -1)
    )
    time_buckets = _aggregate_partial_sessions(
        parts, start - F.pmod(start, F.lit(gap + 1))
    ).withColumn("apart", start - max_prior_end > gap)
    return _aggregate_partial_sessions(
        time_buckets, F.count_if("apart").over(order_window)
    )


def assemble_orders(
    deliveries: DataFrame,
    parts: Table,
    quiet_hours: int = 6,
    interval: str | None = None,
) -> StreamingQuery:
    """Append each order's partial sessions to ``parts``. A gap of more than ``quiet_hours`` starts a new session.

    An order's first session is the original order; any later session is an amendment.
    """
    lines = cleanse_sales(drop_null_keys(deliveries, "sls_ord_num")).select(
        fold("sls_ord_num").alias("order_number"),
        F.col("delivered_at").alias("first_delivered_at"),
        F.col("delivered_at").alias("last_delivered_at"),
        F.lit(1).cast("long").alias("line_count"),
        F.zeroifnull("sls_sales").cast("long").alias("sales_amount"),
    )
    parts.create_if_missing(lines.schema)

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        if is_new_batch(parts, batch_id):
            parts.append(
                _merge_partial_sessions(batch, quiet_hours),
                batch_id=batch_id,
                quiet_hours=quiet_hours,
            )

    return start_stream(lines, append_batch, parts.root, interval)


def get_all_order_sessions(parts: Table) -> DataFrame:
    """Return one row per order session, including sessions that are still open."""
    snapshot = parts.snapshot()
    return _merge_partial_sessions(
        snapshot.read(), snapshot.notes.get("quiet_hours", 0)
    )


def get_closed_order_sessions(parts: Table) -> DataFrame:
    """Return the sessions inactive for longer than the session gap, as of the latest delivery across all orders."""
    snapshot = parts.snapshot()
    end = _to_epoch_micros("last_delivered_at")
    (max_event_time,) = snapshot.read().agg(F.max(end)).first()
    return get_all_order_sessions(parts).filter(
        F.lit(max_event_time) - end
        > snapshot.notes.get("quiet_hours", 0) * _MICROS_PER_HOUR
    )
