"""Incrementally maintain the customer table from delivered changes and early-arriving sales."""

from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.operators.columns import drop_null_keys, union_by_name
from starmill.operators.history import diff_fields, recency_rank
from starmill.operators.joins import lookup
from starmill.plans.silver import cleanse_customers, customer_rules
from starmill.runtime import scratch_scope
from starmill.sources.schemas import CUSTOMERS, RAW_SCHEMAS
from starmill.sources.tables import Table

FIELDS = RAW_SCHEMAS[CUSTOMERS].names

_BASE, _CHANGES = "base", "changes"


def _to_change_records(records: DataFrame) -> DataFrame:
    """Convert raw records to the change schema used for merging. A null ``delivered_at`` marks the initial load."""
    return drop_null_keys(records, "cst_id").selectExpr(
        "cst_id",
        "cst_create_date",
        f"struct({', '.join(FIELDS[1:])}, delivered_at) AS received",
        "delivered_at",
        "delivered_at IS NULL AS in_first_load",
        "delivered_at AS first_delivered_at",
        "CAST(NULL AS timestamp_ntz) AS inferred_at",
        "CAST(NULL AS bigint) AS early_lines",
    )


def _merge_changes(changes: DataFrame) -> DataFrame:
    """Merge stored rows, change records and placeholders into one row per customer, regardless of input order."""
    rank = recency_rank(["cst_create_date", "delivered_at"], F.col("received"))
    latest_record = F.min(F.when(F.isnotnull("received"), rank))
    merged = changes.groupBy("cst_id").agg(
        latest_record["payload"].alias("received"),
        F.bool_or("in_first_load").alias("in_first_load"),
        F.min("first_delivered_at").alias("first_delivered_at"),
        F.min("inferred_at").alias("inferred_at"),
        F.sum("early_lines").alias("early_lines"),
    )
    action = (
        F.when(F.isnull("received"), "placeholder")
        .when(F.isnull("delivered_at"), "kept")
        .when(F.col("in_first_load"), "updated")
        .otherwise("inserted")
    )
    flattened = merged.select("cst_id", "received.*", *merged.columns[1:])
    return flattened.withColumns({**customer_rules(), "action": action})


def diff_delivered_customers(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Return a field-level diff of the cleansed customers before and after merging ``deliveries``.

    Only customers in ``deliveries`` can change, so the before and after states are built for those alone.
    """
    affected_records = lookup(raw, deliveries.select("cst_id"), "cst_id", "left_semi")
    merged = _merge_changes(
        _to_change_records(union_by_name([affected_records, deliveries]))
    )
    return diff_fields(
        cleanse_customers(affected_records), merged, "cst_id", FIELDS[1:]
    )


class CustomerTable:
    """A merge-on-read table with one row per customer: the cleansed ``FIELDS`` followed by merge metadata.

    ``received`` is the latest record in raw form, kept because ties are broken on raw values. A row whose
    ``action`` is 'placeholder' is an inferred member: a customer seen in sales whose record has not arrived yet.

    A merge only appends change rows, and ``read`` resolves them against the base. The table is compacted once change
    rows outnumber base rows, so the amortized cost of a merge scales with the delivery size, not the table size.
    """

    def __init__(self, table: Table):
        self.table = table

    def read(self) -> DataFrame:
        """Return the current row for each customer. Only customers with changes are aggregated."""
        snapshot = self.table.snapshot()
        base = snapshot.read([_BASE])
        changes = snapshot.read([_CHANGES])
        changed, unchanged = (
            base.join(changes.select("cst_id"), "cst_id", how)
            for how in ("left_semi", "left_anti")
        )
        return (
            union_by_name(
                [unchanged, _merge_changes(union_by_name([changed, changes]))]
            )
            if snapshot.notes["changed_rows"]
            else base
        )

    def load(self, raw: DataFrame, **notes: Any) -> None:
        """Overwrite the table with a full load of raw CRM records."""
        records = raw.withColumn("delivered_at", F.lit(None).cast("timestamp_ntz"))
        self._rebase(
            _merge_changes(_to_change_records(records)), sales_batch=None, **notes
        )

    def compact(self) -> None:
        """Merge the accumulated changes into the base partition."""
        self._rebase(self.read())

    def merge(self, deliveries: DataFrame, **notes: Any) -> None:
        """Upsert delivered records by latest create date, then delivery time, so stale records never overwrite."""
        self._absorb(_to_change_records(deliveries), notes)

    @scratch_scope()
    def add_placeholders(
        self, sales: DataFrame, pending_deliveries: DataFrame, batch: int = 0
    ) -> None:
        """Add a placeholder for each customer in delivered ``sales`` who was unknown when an order line arrived.

        ``pending_deliveries`` holds the unmerged customer deliveries for the same period. A line delivered with or
        after its customer's record is not early-arriving. ``batch`` must increase on each call; replays are ignored.
        """
        snapshot = self.table.snapshot()
        if (
            snapshot.notes["sales_batch"] is not None
            and snapshot.notes["sales_batch"] >= batch
        ):
            return
        known_ids = snapshot.read().filter("action <> 'placeholder'").select("cst_id")
        first_deliveries = pending_deliveries.groupBy("cst_id").agg(
            F.min("delivered_at").alias("known_at")
        )
        order_lines = drop_null_keys(
            sales.selectExpr("sls_cust_id AS cst_id", "delivered_at"), "cst_id"
        )
        unmatched_counts = lookup(
            order_lines.groupBy("cst_id", "delivered_at").count(),
            known_ids,
            "cst_id",
            "left_anti",
        )
        early_line_counts = lookup(
            unmatched_counts,
            first_deliveries,
            "cst_id",
            "left_anti",
            F.col("known_at") <= F.col("delivered_at"),
        )
        placeholders = early_line_counts.groupBy("cst_id").agg(
            F.min("delivered_at").alias("inferred_at"),
            F.sum("count").alias("early_lines"),
        )
        self._absorb(placeholders, {"sales_batch": batch})

    def _rebase(self, rows: DataFrame, **notes: Any) -> None:
        staged = self.table.stage(rows, F.lit(_BASE))
        self.table.replace(staged, base_rows=staged.row_count, changed_rows=0, **notes)

    def _absorb(self, changes: DataFrame, notes: dict[str, Any]) -> None:
        snapshot = self.table.snapshot()
        staged = self.table.stage(
            _merge_changes(union_by_name([snapshot.read([]), changes])), F.lit(_CHANGES)
        )
        change_count = snapshot.notes["changed_rows"] + staged.row_count
        self.table.append(staged, changed_rows=change_count, **notes)
        if change_count > snapshot.notes["base_rows"]:
            self.compact()
