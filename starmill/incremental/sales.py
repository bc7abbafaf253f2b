"""The sales table, partitioned by order month and maintained from new, late-arriving and corrected order lines."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.text import fold
from starmill.incremental.screening import screened
from starmill.incremental.upsert import plan_upsert, with_delivery
from starmill.operators.columns import drop_null_keys
from starmill.operators.history import keep_latest
from starmill.operators.joins import observe_key_skew
from starmill.plans.silver import cleanse_sales
from starmill.runtime import scratch_scope
from starmill.sources.schemas import DELIVERY_KEYS, SALES_DELIVERIES, TEXT_WIDTH
from starmill.sources.tables import Table, month_label

#: The composite key of an order line, compared after normalization with ``fold``.
LINE_KEYS = DELIVERY_KEYS[SALES_DELIVERIES]


def get_latest_lines(deliveries: DataFrame) -> DataFrame:
    """Return the most recently delivered raw row for each order line."""
    return keep_latest(
        drop_null_keys(deliveries, *LINE_KEYS),
        [fold(key) for key in LINE_KEYS],
        ["delivered_at"],
    )


class SalesTable:
    """Cleansed order lines, each stored with its ``action`` and source ``delivery``."""

    def __init__(self, table: Table):
        self.table = table

    def read(self) -> DataFrame:
        return self.table.read().drop("delivery")

    def load(self, raw: DataFrame, **notes: Any) -> None:
        """Overwrite the table with a full load of the CRM order lines."""
        raw, get_rows_per_key = observe_key_skew(raw, [fold(key) for key in LINE_KEYS])
        lines = cleanse_sales(with_delivery(raw)).withColumn("action", F.lit("kept"))
        staged = self.table.stage_by_month(lines, "sls_order_dt")
        staged = staged.noting(
            rows_per_identity=get_rows_per_key() if staged.row_count else 1
        )
        self.table.replace(
            staged, first_version=self.table.snapshot().version + 1, **notes
        )

    @scratch_scope()
    def merge(
        self,
        deliveries: DataFrame,
        quarantine: Table,
        text_width: int | None = TEXT_WIDTH,
    ) -> None:
        """Upsert new, late-arriving and corrected lines. Rows with null keys or overlong strings go to ``quarantine``."""
        accepted = screened(deliveries, LINE_KEYS, quarantine, text_width)
        month = month_label("sls_order_dt")
        merge_keys = [fold(key) for key in LINE_KEYS]
        changes = cleanse_sales(with_delivery(get_latest_lines(accepted)))
        lines, affected_months = plan_upsert(
            self.table.snapshot(), changes, merge_keys, month
        )
        if affected_months:
            self.table.replace_partitions(
                self.table.stage_in_place(lines, month), affected_months
            )
