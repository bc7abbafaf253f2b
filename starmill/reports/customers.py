"""Customer reports: revenue, demographics, RFM scores, retention and activity."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.dates import age_in_year, date_literal, truncate_to_month
from starmill.functions.measures import total
from starmill.functions.text import NOT_AVAILABLE
from starmill.operators.columns import drop_null_keys
from starmill.operators.ordering import add_running_totals
from starmill.plans.gold import Star, dimension_rows
from starmill.runtime import materialize

# Maps each product line to its revenue column.
_LINE_COLUMNS = {
    "Mountain": "mountain_amount",
    "Road": "road_amount",
    "Touring": "touring_amount",
    "Other Sales": "other_sales_amount",
    NOT_AVAILABLE: "unknown_amount",
}


def summarize_customers(star: Star, today: date) -> DataFrame:
    """Summarize age, orders, products and revenue for each customer dimension row, including those with no sales."""
    star = star.unjoined()
    order_counts = star.lines.groupBy("customer").agg(
        F.count_distinct("order_number").alias("order_count")
    )
    purchases = star.lines.groupBy("customer", "product").agg(
        *[F.sum(name).alias(name) for name in ("quantity", "sales_amount")],
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )
    customer_totals = (
        dimension_rows(purchases, star.products, "product")
        .groupBy("customer")
        .agg(
            F.sum("matches").alias("product_count"),
            *[
                F.sum(F.col(name) * F.col("copies")).alias(name)
                for name in ("quantity", "sales_amount")
            ],
            F.min("first_order_date").alias("first_order_date"),
            F.max("last_order_date").alias("last_order_date"),
        )
    )
    age = age_in_year(today.year, "birthdate").alias("age")
    return (
        star.customers.select("customer", "customer_key", "customer_id", "country", age)
        .join(order_counts, "customer", "left")
        .join(customer_totals, "customer", "left")
        .drop("customer")
        .fillna(0, ["order_count", "product_count", "quantity", "sales_amount"])
        .withColumn("average_order_value", F.try_divide("sales_amount", "order_count"))
    )


def compute_revenue_by_demographics(star: Star) -> DataFrame:
    """Compute revenue per product line by customer gender, marital status and ten-year age band at order time."""
    sales = drop_null_keys(
        star.sales("gender", "marital_status", "birthdate", "product_line"),
        "customer_key",
    )
    age = age_in_year(F.year("order_date"), "birthdate")
    product_line = F.coalesce("product_line", F.lit(NOT_AVAILABLE))
    return sales.groupBy(
        F.when(age >= 0, age - age % 10).alias("age_band"), "gender", "marital_status"
    ).agg(
        F.count_distinct("customer_key").alias("customer_count"),
        *[
            total(F.when(product_line == label, F.col("sales_amount"))).alias(name)
            for label, name in _LINE_COLUMNS.items()
        ],
    )


def compute_rfm_measures(order_lines: DataFrame, today: date) -> DataFrame:
    """Compute each customer's days since last order, order count and total spend (RFM) as of ``today``."""
    return (
        drop_null_keys(order_lines, "customer_id")
        .filter(F.col("order_date") <= date_literal(today))
        .groupBy("customer_id")
        .agg(
            F.datediff(date_literal(today), F.max("order_date")).alias("recency_days"),
            F.count_distinct("order_number").alias("order_count"),
            total("sales_amount").alias("sales_amount"),
        )
    )


def compute_rfm_scores(
    order_lines: DataFrame, today: date, num_buckets: int = 5
) -> DataFrame:
    """Score each RFM measure from 1 to ``num_buckets`` by the exact fraction of customers ranking strictly lower.

    Scores are monotonic in the measures from ``compute_rfm_measures``, so the cumulative histograms reduce to
    one threshold per score. Comparing against these few constants avoids ranking individual customers.
    """
    rfm_df = materialize(compute_rfm_measures(order_lines, today))
    score_inputs = {
        "recency_score": -F.col("recency_days"),
        "frequency_score": F.col("order_count"),
        "monetary_score": F.col("sales_amount"),
    }
    unpivoted = rfm_df.select(
        F.posexplode(F.array(*score_inputs.values())).alias("measure", "merit")
    )
    cumulative_counts = add_running_totals(
        unpivoted.groupBy("measure", "merit").count(), ["merit"], ["count"], ["measure"]
    )
    bucket = F.expr(f"1 + ({num_buckets} * (running_count - count)) div total_count")
    thresholds = sorted(
        cumulative_counts.groupBy("measure", bucket).agg(F.min("merit")).collect()
    )

    def assign_score(measure_index: int, value: Column) -> Column:
        cases = [
            F.when(value >= threshold, score)
            for index, score, threshold in thresholds
            if index == measure_index
        ]
        return F.coalesce(*reversed(cases), F.lit(1))

    return rfm_df.withColumns(
        {
            name: assign_score(index, value)
            for index, (name, value) in enumerate(score_inputs.items())
        }
    )


def compute_cohort_retention(order_lines: DataFrame) -> DataFrame:
    """Compute monthly retention and revenue per cohort, grouping customers by the month of their first order."""
    monthly_sales = (
        drop_null_keys(order_lines, "customer_id", "order_date")
        .groupBy("customer_id", truncate_to_month("order_date").alias("month"))
        .agg(F.sum("sales_amount").alias("sales_amount"))
        .withColumn(
            "cohort_month", F.min("month").over(Window.partitionBy("customer_id"))
        )
    )
    months_since = (
        F.months_between("month", "cohort_month").cast("int").alias("months_since")
    )
    return (
        monthly_sales.groupBy("cohort_month", months_since)
        .agg(
            F.count("*").alias("active_customers"),
            total("sales_amount").alias("sales_amount"),
        )
        .withColumn(
            "cohort_size",
            F.max("active_customers").over(Window.partitionBy("cohort_month")),
        )
        .withColumn("retention", F.col("active_customers") / F.col("cohort_size"))
        .select(
            "cohort_month",
            "months_since",
            "cohort_size",
            "active_customers",
            "retention",
            "sales_amount",
        )
    )


def active_customers(
    order_lines: DataFrame, window_days: Sequence[int] = (30, 365)
) -> DataFrame:
    """Count new and active customers per order date, plus exact distinct customers over each trailing window.

    A customer is counted from an order date until the window expires or they order again. Entry and exit
    events are netted per day, which turns a sliding-window distinct count into a running total.
    """
    customer_window = Window.partitionBy("customer_id").orderBy("order_date")
    customer_days = (
        drop_null_keys(order_lines, "customer_id", "order_date")
        .select("customer_id", "order_date")
        .distinct()
        .withColumns(
            {
                "previous": F.lag("order_date").over(customer_window),
                "next": F.lead("order_date").over(customer_window),
            }
        )
    )
    event_dates = F.array(
        "order_date",
        *[F.least(F.date_add("order_date", days), "next") for days in window_days],
    )
    is_entry = F.col("event") == 0
    deltas = {
        f"customers_{days}d": F.count_if(is_entry)
        - F.count_if(F.col("event") == exit_event)
        for exit_event, days in enumerate(window_days, 1)
    }
    daily_deltas = (
        customer_days.select(
            "previous", F.posexplode(event_dates).alias("event", "order_date")
        )
        .groupBy("order_date")
        .agg(
            F.count_if(is_entry & F.isnull("previous")).alias("new_customers"),
            F.count_if(is_entry).alias("day_customers"),
            *[delta.alias(name) for name, delta in deltas.items()],
        )
    )
    return (
        add_running_totals(
            materialize(daily_deltas),
            ["order_date"],
            list(deltas),
            range_of=F.year("order_date"),
        )
        .filter("day_customers > 0")
        .selectExpr(
            "order_date",
            "new_customers",
            "day_customers",
            *[f"running_{name} AS {name}" for name in deltas],
        )
    )
