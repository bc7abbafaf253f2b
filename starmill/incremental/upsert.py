"""Upserts by merge key into a partitioned table, where an update may move a row to another partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.operators.columns import union_by_name
from starmill.operators.history import recency_rank
from starmill.operators.joins import lookup
from starmill.operators.sieve import split_by_bloom_filter
from starmill.runtime import materialize
from starmill.sizing import (
    broadcast_threshold_bytes,
    fits_broadcast,
    largest_input_bytes,
)
from starmill.sources.tables import Snapshot, gathered, collect_partition_labels


def with_delivery(df: DataFrame) -> DataFrame:
    """Add ``delivery``, a struct of the row as delivered. It is null for initial-load rows, which have no delivery time."""
    if "delivered_at" in df.columns:
        return df.withColumn("delivery", F.struct("*")).drop("delivered_at")
    delivery_struct = F.struct(
        "*", F.lit(None).cast("timestamp_ntz").alias("delivered_at")
    )
    return df.withColumn("delivery", F.when(F.lit(False), delivery_struct))


def _delivery_rank(delivery_col: str) -> Column:
    return recency_rank([f"{delivery_col}.delivered_at"], F.col(delivery_col))


def _find_most_updated_partitions(replaced: DataFrame) -> set[str]:
    """Return the partitions with the most replaced rows, leaving few enough in all the others to broadcast."""
    counts = replaced.groupBy("_partition").agg(F.count("*").alias("rows")).collect()
    counts.sort(key=lambda row: row.rows)
    row_limit = (
        sum(row.rows for row in counts)
        * broadcast_threshold_bytes(replaced.sparkSession)
        / largest_input_bytes(replaced)
    )
    running_totals = accumulate(row.rows for row in counts)
    return {
        str(label)
        for (label, _), total in zip(counts, running_totals, strict=True)
        if total > row_limit
    }


def plan_upsert(
    target: Snapshot,
    changes: DataFrame,
    merge_keys: Sequence[Column],
    partition: Column,
) -> tuple[DataFrame, set[str]]:
    """Return the new contents of the partitions affected by ``changes``, clustered for writing, and their labels.

    ``changes`` must have one row per merge key. That row is assigned an ``action`` and replaces all stored rows with
    its key, in any partition. Rows record their source ``delivery``, and a change that does not rank as more recent
    than the stored row is dropped, so merges are idempotent and order-independent. The full table scan reads only
    these columns; the others are read only from the partitions where rows are added or removed.

    Merges never introduce duplicate keys. If the table's load recorded the maximum ``rows_per_identity``, that
    bound therefore stays valid and lets each merge skip the hot key scans.
    """
    key_exprs = {
        f"_identity_{position}": column for position, column in enumerate(merge_keys)
    }
    join_keys = list(key_exprs)
    rows_per_key = target.notes.get("rows_per_identity")
    changes = materialize(changes.withColumns(key_exprs))
    existing = target.read().withColumns(key_exprs)
    change_keys = changes.selectExpr(*join_keys, "delivery AS _offered")
    if not fits_broadcast(change_keys):
        existing, _ = split_by_bloom_filter(existing, change_keys, join_keys)
    joined = lookup(
        existing, change_keys, join_keys, "inner", rows_per_key=rows_per_key
    )
    is_superseded = F.isnull("delivery") | (
        _delivery_rank("_offered") < _delivery_rank("delivery")
    )
    matched = materialize(
        joined.select(
            *join_keys,
            "action",
            partition.alias("_partition"),
            is_superseded.alias("_goes"),
        ).distinct()
    )
    changes = changes.join(matched.filter("NOT _goes"), join_keys, "left_anti")
    replaced = matched.filter("_goes")
    labels = replaced.select("_partition").union(changes.select(partition))
    affected = collect_partition_labels(labels, F.col("_partition"))

    # Replacing a row that an earlier merge inserted still counts as an insert, which keeps reruns idempotent.
    updated_keys = (
        replaced.filter("action <> 'inserted'")
        .select(*join_keys, F.lit("updated").alias("action"))
        .distinct()
    )
    incoming = (
        changes.join(updated_keys, join_keys, "left")
        .fillna({"action": "inserted"})
        .drop(*join_keys)
    )
    replaced_keys = replaced.select(*join_keys)

    def read_partitions(partitions: set[str]) -> DataFrame:
        return target.read(partitions).withColumns(key_exprs)

    def drop_replaced(df: DataFrame) -> DataFrame:
        return lookup(
            df, replaced_keys, join_keys, "left_anti", rows_per_key=rows_per_key
        ).select(*target.schema.names)

    # Rows that can be retained without a shuffle are copied directly from each partition's old files to its new ones.
    if fits_broadcast(replaced_keys):
        return (
            union_by_name(
                [
                    drop_replaced(read_partitions(affected)),
                    gathered(incoming, partition),
                ]
            ),
            affected,
        )
    # The Bloom filter split scans its input twice, so apply it only to the partitions that need it.
    hot_partitions = _find_most_updated_partitions(replaced)
    broadcast_keys = replaced.filter(
        ~F.col("_partition").cast("string").isin(hot_partitions)
    ).select(*join_keys)
    retained = (
        read_partitions(affected - hot_partitions)
        .join(F.broadcast(broadcast_keys), join_keys, "left_anti")
        .drop(*join_keys)
    )
    candidates, unmatched = split_by_bloom_filter(
        read_partitions(hot_partitions), replaced_keys, join_keys
    )
    return (
        union_by_name(
            [
                retained,
                unmatched.drop(*join_keys),
                gathered(
                    union_by_name([drop_replaced(candidates), incoming]), partition
                ),
            ]
        ),
        affected,
    )
