"""Operators for versioned records: deduplication, SCD Type 2 history and snapshot diffs."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.dates import descending_time_key

_SALT_BUCKETS = 256


def recency_rank(recency_cols: Sequence[str], payload: Column) -> Column:
    """Build a sort key struct that holds ``payload`` and is smallest for the latest row.

    ``recency_cols`` lists date or timestamp columns by priority; null is older than any value. Remaining ties
    go to the smallest payload, so the result never depends on row order.
    """
    sort_keys = [
        key
        for name in recency_cols
        for key in (F.isnull(name), descending_time_key(F.col(name)))
    ]
    return F.struct(*sort_keys, payload.alias("payload"))


def keep_latest(
    df: DataFrame, keys: Sequence[Column | str], recency_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key. Ties go to the smallest row, comparing columns left to right.

    Partial aggregation means each task shuffles only one row per key, even for hot keys.
    """
    latest = F.min(recency_rank(recency_cols, F.struct(*df.columns)))
    return df.groupBy(*keys).agg(latest.alias("_newest")).select("_newest.payload.*")


def close_intervals(
    df: DataFrame, key: Column, start_col: str, end_col: str
) -> DataFrame:
    """Add the date ``end_col``: the day before the key's next version starts, or null for its last version.

    Versions are ordered by ``start_col``, then by all columns from left to right.

    A plain ``lead`` would sort all versions of a key in one task. But a version superseded on the same day can
    take its end date from its own start. So each day is first salted into buckets, and only the last version in
    each bucket enters the per-key window, which is then bounded by the number of days times the bucket count.
    """
    order_cols = [start_col, *df.columns]
    salted = df.withColumns(
        {
            "_key": key,
            "_day": F.col(start_col).cast("date"),
            "_lane": F.spark_partition_id() % _SALT_BUCKETS,
        }
    )
    has_successor = F.isnotnull(
        F.lead("_lane").over(
            Window.partitionBy("_key", "_day", "_lane").orderBy(*order_cols)
        )
    )
    flagged = salted.withColumn(
        "_settled", F.when(has_successor, F.hash("_day", "_lane"))
    )
    next_start = F.lead("_day").over(
        Window.partitionBy("_key", "_settled").orderBy(*order_cols)
    )
    with_end_date = flagged.withColumn(
        end_col, F.date_sub(F.nvl2("_settled", "_day", next_start), 1)
    )
    return with_end_date.drop("_key", "_day", "_lane", "_settled")


def filter_current_rows(versions: DataFrame, end_col: str) -> DataFrame:
    """Return the current versions: those whose ``end_col`` is null."""
    return versions.filter(F.isnull(end_col))


def build_scd2_versions(
    snapshots: DataFrame, key: str, date_col: str, tracked_cols: Sequence[str]
) -> DataFrame:
    """Convert daily snapshots into numbered SCD Type 2 versions with contiguous validity intervals.

    A snapshot that matches the previous one in all ``tracked_cols`` does not start a new version. Each key has
    at most one snapshot per day, so the number of days bounds its window partition.
    """
    window = Window.partitionBy(key).orderBy(date_col)
    values = F.struct(*tracked_cols)
    changes = snapshots.withColumn(
        "_repeat", F.equal_null(values, F.lag(values).over(window))
    ).filter("NOT _repeat")
    return changes.select(
        key,
        F.row_number().over(window).alias("version_no"),
        *tracked_cols,
        F.col(date_col).alias("valid_from"),
        F.date_sub(F.lead(date_col).over(window), 1).alias("valid_to"),
    )


def diff_fields(
    old_df: DataFrame, new_df: DataFrame, key: str, fields: Sequence[str]
) -> DataFrame:
    """Return one row per key and field that differs between two snapshots of a table with unique keys.

    A key missing from one snapshot is treated as null in every field and reported as 'added' or 'removed'.
    """
    string_values = F.array(*[F.col(field).cast("string") for field in fields])
    joined = old_df.select(key, string_values.alias("old")).join(
        new_df.select(key, string_values.alias("new")), key, "full"
    )
    change_type = (
        F.when(F.isnull("old"), "added")
        .when(F.isnull("new"), "removed")
        .otherwise("changed")
    )
    return (
        joined.filter(~F.equal_null("old", "new"))
        .select("*", F.posexplode(F.lit(list(fields))).alias("position", "column_name"))
        .select(
            key,
            "column_name",
            change_type.alias("change_type"),
            F.get("old", "position").alias("old_value"),
            F.get("new", "position").alias("new_value"),
        )
        .filter(~F.equal_null("old_value", "new_value"))
    )
