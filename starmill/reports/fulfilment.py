"""Fulfilment reports: shipping times and open order backlog."""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.dates import truncate_to_month
from starmill.functions.measures import total
from starmill.functions.text import fold
from starmill.operators.ordering import add_running_totals, quantile_from_histogram
from starmill.plans.gold import Star
from starmill.runtime import materialize


def compute_shipping_times(star: Star) -> DataFrame:
    """Compute mean, median and 95th percentile days to ship, and the late line count, per country and month.

    Order lines are first aggregated into a histogram of days to ship, from which exact percentiles are derived.
    """
    days_to_ship = F.datediff("shipping_date", "order_date")
    histogram = (
        star.sales("country")
        .groupBy(
            fold("country").alias("country"),
            truncate_to_month("order_date").alias("order_month"),
            days_to_ship.alias("days"),
        )
        .agg(
            F.count("*").alias("lines"),
            F.count_if(F.col("shipping_date") > F.col("due_date")).alias("late"),
        )
        .filter("days >= 0")
    )
    window = Window.partitionBy("country", "order_month")
    return (
        histogram.withColumns(
            {
                "so_far": F.sum("lines").over(window.orderBy("days")),
                "all": F.sum("lines").over(window),
            }
        )
        .groupBy("country", "order_month")
        .agg(
            F.sum("lines").alias("line_count"),
            F.expr("sum(days * lines) / sum(lines)").alias("mean_days"),
            quantile_from_histogram("days", Fraction(1, 2), "so_far", "all").alias(
                "median_days"
            ),
            quantile_from_histogram("days", Fraction(95, 100), "so_far", "all").alias(
                "p95_days"
            ),
            F.sum("late").alias("late_count"),
        )
    )


def compute_open_backlog(order_lines: DataFrame) -> DataFrame:
    """Compute the end-of-day backlog of unshipped order lines for each day with an order or shipment.

    Each line produces at most three events: ordered, overdue and shipped.
    Their deltas are summed per day and accumulated into running totals.
    """
    overdue_from = F.when(
        F.isnotnull("due_date"), F.greatest("order_date", F.date_add("due_date", 1))
    )
    is_still_open = F.isnull("shipping_date") | (
        F.col("shipping_date") > F.col("overdue_from")
    )
    event_dates = F.array(
        "order_date", F.when(is_still_open, F.col("overdue_from")), "shipping_date"
    )
    is_order_event, is_overdue_event, is_ship_event = (
        F.col("event") == event for event in range(3)
    )
    amount = F.col("sales_amount")
    deltas = {
        "open_lines": F.count_if(is_order_event) - F.count_if(is_ship_event),
        "open_amount": total(F.when(is_order_event, amount))
        - total(F.when(is_ship_event, amount)),
        "overdue_lines": F.count_if(is_overdue_event)
        - F.count_if(is_ship_event & is_still_open),
    }
    daily_deltas = (
        order_lines.filter("order_date <= coalesce(shipping_date, DATE '9999-12-31')")
        .withColumn("overdue_from", overdue_from)
        .select("*", F.posexplode(event_dates).alias("event", "backlog_date"))
        .filter(F.isnotnull("backlog_date"))
        .groupBy("backlog_date")
        .agg(
            F.count_if(is_order_event).alias("ordered_lines"),
            F.count_if(is_ship_event).alias("shipped_lines"),
            *[delta.alias(name) for name, delta in deltas.items()],
        )
    )
    running_totals = [F.col(f"running_{name}").alias(name) for name in deltas]
    return (
        add_running_totals(
            materialize(daily_deltas),
            ["backlog_date"],
            list(deltas),
            range_of=F.year("backlog_date"),
        )
        .filter("ordered_lines + shipped_lines > 0")
        .select("backlog_date", "ordered_lines", "shipped_lines", *running_totals)
    )
