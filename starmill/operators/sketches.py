"""Aggregation helpers for mergeable, bounded-size sketches."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_MERGE_BUCKETS = 512


def aggregate_sketches(
    df: DataFrame,
    group_by: Sequence[str],
    sketches: Mapping[str, Column],
    merge: Callable[[str], Column],
) -> DataFrame:
    """Return one row per group with its exact ``row_count`` and the named sketches.

    Each input partition produces one sketch per group. These are merged in two stages, so no single task
    has to merge the sketches from every partition of a very large table.
    """
    merge_bucket = (F.spark_partition_id() % _MERGE_BUCKETS).alias("_lane")
    partial_sketches = (
        df.select("*", merge_bucket)
        .groupBy(*group_by, "_lane")
        .agg(
            F.count("*").alias("row_count"),
            *[sketch.alias(name) for name, sketch in sketches.items()]
        )
    )
    row_count = F.zeroifnull(F.sum("row_count")).alias("row_count")
    return partial_sketches.groupBy(*group_by).agg(
        row_count, *[merge(name).alias(name) for name in sketches]
    )


def hash_sketch_key(key: Column | str) -> Column:
    """Hash a key to 64 bits, preserving nulls. Distinct-count sketches would otherwise ignore empty strings."""
    return F.when(F.isnotnull(key), F.xxhash64(key))
