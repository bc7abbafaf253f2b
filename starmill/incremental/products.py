"""The product history table, maintained incrementally from new, backdated and corrected versions."""

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.text import fold
from starmill.incremental.buckets import estimate_bucket_count, compute_bucket_id
from starmill.incremental.screening import screened
from starmill.incremental.upsert import plan_upsert, with_delivery
from starmill.operators.history import keep_latest
from starmill.plans.silver import cleanse_products
from starmill.runtime import scratch_scope
from starmill.sources.schemas import PRODUCTS, RAW_SCHEMAS, TEXT_WIDTH
from starmill.sources.tables import Snapshot, Table, gathered


def _received_struct() -> Column:
    return F.struct(*RAW_SCHEMAS[PRODUCTS].names).alias("received")


def _product_bucket(num_buckets: int) -> Column:
    return compute_bucket_id(fold("received.prd_key"), num_buckets)


class ProductHistory:
    """Cleansed product versions, each stored with its ``action`` and its raw row in ``received``.

    The raw row determines how versions are grouped and ordered. All versions of a product share a bucket,
    so validity intervals can be recomputed within the buckets that a merge affects.
    """

    def __init__(self, table: Table):
        self.table = table

    def read(self) -> DataFrame:
        return self.table.read().drop("received", "delivery")

    def load(self, raw: DataFrame, **notes: Any) -> None:
        """Overwrite the history with a full load of the CRM product versions."""
        num_buckets = estimate_bucket_count(raw)
        versions = with_delivery(raw).select(
            _received_struct(), "delivery", F.lit("kept").alias("action")
        )
        self.table.replace(
            self._stage(versions, _product_bucket(num_buckets)),
            buckets=num_buckets,
            **notes
        )

    @scratch_scope()
    def merge(
        self,
        deliveries: DataFrame,
        quarantine: Table,
        text_width: int | None = TEXT_WIDTH,
    ) -> None:
        """Replace each id's stored versions with its latest delivered one, unless a later delivery was already merged.

        Rows with a null id or a string longer than ``text_width`` are appended to ``quarantine``.
        """
        snapshot = self.table.snapshot()
        bucket = _product_bucket(snapshot.notes["buckets"])
        latest = keep_latest(
            screened(deliveries, ["prd_id"], quarantine, text_width),
            ["prd_id"],
            ["delivered_at"],
        )
        changes = with_delivery(latest).select("prd_id", _received_struct(), "delivery")
        versions, affected_buckets = plan_upsert(
            snapshot, changes, [F.col("prd_id")], bucket
        )
        if affected_buckets:
            self.table.replace_partitions(
                self._stage(versions, bucket), affected_buckets
            )

    def _stage(self, versions: DataFrame, bucket: Column) -> Snapshot:
        cleansed = cleanse_products(
            versions.select("received.*", "action", "received", "delivery")
        )
        return self.table.stage(gathered(cleansed, bucket), bucket)
