"""Sales totals per month and product, maintained incrementally from the stored order lines."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import truncate_to_month
from starmill.functions.measures import total
from starmill.operators.columns import union_by_name
from starmill.plans.facts import to_order_lines
from starmill.sources.tables import Snapshot, Table, gathered, month_label

GROUP = ("order_month", "product_number")


class MonthlyTotals:
    """Line count and sales amount per order month and product, partitioned by month."""

    def __init__(self, table: Table):
        self.table = table

    def follow(self, sales: Table) -> Snapshot:
        """Refresh the totals from a month-partitioned table of order lines, aggregating only the rewritten months.

        The version of ``sales`` is committed with the totals, so they reflect the changes that merges actually
        applied, regardless of delivery order, and nothing is double-counted.
        """
        last_processed = sales.snapshot(
            self.table.snapshot().notes.get("sales_version", 0)
        )
        latest = sales.snapshot()
        changed_months = latest.changed_since(last_processed)
        month = month_label("order_month")
        totals = (
            to_order_lines(latest.read(changed_months))
            .groupBy(
                truncate_to_month("order_date").alias("order_month"), "product_number"
            )
            .agg(
                F.count("*").alias("line_count"),
                total("sales_amount").alias("sales_amount"),
            )
        )
        staged = self.table.stage(gathered(totals, month), month)
        return self.table.replace_partitions(
            staged, changed_months, sales_version=latest.version
        )


def diff_totals(before: Snapshot, after: Snapshot) -> DataFrame:
    """Return the groups whose totals differ between two snapshots. Unchanged month partitions are not read."""
    changed_months = after.changed_since(before)
    combined = union_by_name(
        snapshot.read(changed_months).toDF(
            *GROUP, f"lines_{suffix}", f"amount_{suffix}"
        )
        for suffix, snapshot in (("before", before), ("after", after))
    )
    comparison = combined.groupBy(*GROUP).agg(
        *[total(name).alias(name) for name in combined.drop(*GROUP).columns]
    )
    return comparison.filter(
        "lines_before <> lines_after OR amount_before <> amount_after"
    )
