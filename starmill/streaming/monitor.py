"""Monitor the data quality of incoming sales over sliding windows."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmill.functions.dates import ntz_to_instant, instant_to_ntz
from starmill.functions.measures import is_distinct_from
from starmill.operators.columns import union_by_name
from starmill.plans.silver import sales_rules
from starmill.quality.checks import sales_checks
from starmill.runtime import materialize
from starmill.sources.tables import Table, month_label, collect_partition_labels
from starmill.streaming.runner import is_new_batch, start_stream


def quality_windows(
    deliveries: DataFrame, length: str, slide: str, late_days: int
) -> DataFrame:
    """Count total, missing-key, undated, repaired and late order lines per delivery-time window."""
    rules = sales_rules()
    issue_flags = {
        "missing_key_count": sales_checks()["sales_required_keys"],
        "undated_count": F.isnull(rules["sls_order_dt"]),
        "repaired_count": is_distinct_from("sls_sales", rules["sls_sales"])
        | is_distinct_from("sls_price", rules["sls_price"]),
        "late_count": F.datediff(F.to_date("delivered_at"), rules["sls_order_dt"])
        > late_days,
    }
    window_counts = (
        deliveries.withColumns(
            {"instant": ntz_to_instant(F.col("delivered_at")), **issue_flags}
        )
        .groupBy(F.window("instant", length, slide))
        .agg(
            F.count("*").alias("line_count"),
            *[F.count_if(name).alias(name) for name in issue_flags],
        )
    )
    bounds = [
        instant_to_ntz(f"window.{bound}").alias(f"window_{bound}")
        for bound in ("start", "end")
    ]
    return window_counts.select(*bounds, "line_count", *issue_flags)


def monitor_quality(
    deliveries: DataFrame,
    target: Table,
    length: str = "24 hours",
    slide: str = "6 hours",
    late_days: int = 7,
    interval: str | None = None,
) -> StreamingQuery:
    """Maintain the ``quality_windows`` counts in ``target``, including windows that are still open.

    Each batch's counts are added to the stored counts for the affected months, so late rows are never dropped.
    """
    windows = quality_windows(deliveries, length, slide, late_days)
    bounds = windows.columns[:2]
    sums = [F.sum(name).alias(name) for name in windows.columns[2:]]
    target.create_if_missing(windows.schema)

    def merge_batch(batch: DataFrame, batch_id: int) -> None:
        if not is_new_batch(target, batch_id):
            return
        batch_counts = materialize(quality_windows(batch, length, slide, late_days))
        month = month_label("window_start")
        affected_months = collect_partition_labels(batch_counts, month)
        merged_counts = (
            union_by_name([target.read(affected_months), batch_counts])
            .groupBy(*bounds)
            .agg(*sums)
        )
        target.replace_partitions(
            target.stage(merged_counts, month), affected_months, batch_id=batch_id
        )

    return start_stream(deliveries, merge_batch, target.root, interval)
