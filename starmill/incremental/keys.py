"""Assign surrogate keys that are stable across loads, so stored facts do not need rebuilding."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.columns import drop_null_keys, union_by_name
from starmill.operators.ordering import add_row_numbers, add_running_totals
from starmill.runtime import materialize, scratch_scope
from starmill.sources.tables import Table


@scratch_scope()
def assign_customer_keys(key_map: Table, records: DataFrame) -> None:
    """Assign the next surrogate keys to ids in ``records`` missing from ``key_map``, by first delivery and then id.

    Records from the initial load have no ``delivered_at``. The map is append-only, so existing keys never change.
    """
    first_delivered_at = (
        F.min("delivered_at")
        if "delivered_at" in records.columns
        else F.lit(None).cast("timestamp_ntz")
    )
    by_customer = drop_null_keys(records, "cst_id").groupBy(
        F.col("cst_id").alias("customer_id")
    )
    new_customers = by_customer.agg(first_delivered_at.alias("first_delivered_at"))
    assigned_count = 0
    if key_map.exists():
        existing_keys = key_map.read()
        new_customers = new_customers.join(existing_keys, "customer_id", "left_anti")
        assigned_count = existing_keys.count()
    new_keys = add_row_numbers(
        new_customers,
        ["first_delivered_at", "customer_id"],
        "customer_key",
        first=assigned_count + 1,
    )
    key_map.append(new_keys.select("customer_id", "customer_key", "first_delivered_at"))


def assign_stable_keys(
    existing: DataFrame,
    incoming: DataFrame,
    surrogate_key: str,
    business_key: Column,
    order_by: Sequence[str],
) -> DataFrame:
    """Assign surrogate keys to ``incoming`` dimension rows, reusing the keys in ``existing`` by business key.

    Rows that share a business key reuse its keys in ``order_by`` order. Unmatched rows get new keys above the
    existing maximum, so the fact table stays valid for every business key whose row count is unchanged.
    """

    def add_join_key(df: DataFrame, sort_cols: Sequence[str]) -> DataFrame:
        keyed = df.withColumns({"_business": business_key, "_one": F.lit(1)})
        numbered = add_running_totals(keyed, sort_cols, ["_one"], ["_business"])
        return numbered.withColumn("_slot", F.struct("_business", "running__one"))

    existing_keys = add_join_key(existing, [surrogate_key]).select(
        "_slot", surrogate_key
    )
    joined = materialize(
        add_join_key(incoming, order_by)
        .join(existing_keys, "_slot", "left")
        .select(surrogate_key, *incoming.columns)
    )
    (max_key,) = existing.agg(F.zeroifnull(F.max(surrogate_key))).first()
    new_rows = add_row_numbers(
        joined.filter(F.isnull(surrogate_key)).drop(surrogate_key),
        order_by,
        surrogate_key,
        first=max_key + 1,
    )
    return union_by_name([drop_null_keys(joined, surrogate_key), new_rows])
