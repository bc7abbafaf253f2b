"""Skew-aware joins that stay parallel when one key holds a large share of the rows."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from starmill.operators.columns import drop_null_keys, union_by_name
from starmill.runtime import materialize
from starmill.sizing import (
    broadcast_threshold_bytes,
    fits_broadcast,
    largest_input_bytes,
    shuffle_partitions,
    target_partition_bytes,
    estimate_shuffle_tasks,
)

# Approximate size of a shuffled row, in bytes.
_ROW_BYTES = 128

_SAMPLES_PER_SALT_BUCKET = 100
_MAX_HOT_KEYS = 10_000
_SALT_COUNT_COLUMNS = ("_row_lanes", "_table_lanes")

_SPANS_PER_YEAR = 366


def lookup(
    rows: DataFrame,
    table: DataFrame,
    on: str | Sequence[str],
    how: str = "left",
    condition: Column | None = None,
    rows_per_key: int | None = None,
) -> DataFrame:
    """Equi-join ``rows`` to ``table``. Supports 'left', 'inner', 'left_semi' and 'left_anti' joins.

    Standard join semantics apply: null keys never match and duplicate keys in ``table`` multiply rows.
    ``condition`` is an optional extra join predicate. The two sides must share no column names other than
    ``on``. The columns of ``rows`` come first in the result.

    Neither input is forced to broadcast; Spark broadcasts a side if it is under the session threshold.
    Otherwise, for large inputs, each hot key is salted across as many tasks as it needs. Detecting hot keys
    scans both sides, and is skipped if ``rows_per_key``, the maximum on either side, is given and fits in one task.
    """
    on = [on] if isinstance(on, str) else list(on)
    hot = None
    is_balanced = rows_per_key is not None and rows_per_key <= _rows_per_salt_bucket(
        rows.sparkSession
    )
    if (
        not is_balanced
        and _may_skew(rows, table)
        and not (how == "inner" and fits_broadcast(rows))
    ):
        # Salting the table side is only correct if no salt bucket depends on the matches found in the others.
        can_salt_table = how == "inner" or (how == "left" and condition is None)
        hot = _find_skewed_keys(
            _sample_rows(rows.select(*on)),
            table if can_salt_table else table.limit(0),
            on,
        )
        if condition is None and how in ("left_semi", "left_anti"):
            table = table.select(*on).distinct()
    return _lookup(rows, table, on, how, condition, hot)


def observe_key_skew(
    rows: DataFrame, keys: Sequence[Column]
) -> tuple[DataFrame, Callable[[], int]]:
    """Return the observed rows and a callback that estimates the maximum ``rows_per_key`` after they are written.

    No extra scan is needed: sampled keys are added to a bounded-size sketch during the write.
    Only invoke the callback for non-empty input, since Spark may prune an empty input from the plan.
    """
    observation = Observation()
    fraction = _sample_fraction(rows.sparkSession)
    sampled = rows.withColumn(
        "_key", F.when(F.rand(seed=0) < fraction, F.xxhash64(*keys))
    )
    # Take the top two, since one may be the null key assigned to unsampled rows.
    observed = sampled.observe(
        observation, F.expr(f"approx_top_k(_key, 2, {_MAX_HOT_KEYS})").alias("top")
    )

    def estimate_rows_per_key() -> int:
        return round(
            max(
                (count for key, count in observation.get["top"] if key is not None),
                default=1,
            )
            / fraction
        )

    return observed.drop("_key"), estimate_rows_per_key


def lookup_each(rows: DataFrame, *tables: DataFrame) -> DataFrame:
    """Apply a left ``lookup`` to each of ``tables``, joining on its first column, which must also exist in ``rows``.

    Hot keys for all joins are detected from one sample of the input ``rows``, which takes a single scan.
    """
    for table, hot in zip(tables, _find_hot_keys_per_table(rows, tables), strict=True):
        rows = _lookup(rows, table, table.columns[:1], "left", None, hot)
    return rows


def lookup_dimensions(
    rows: DataFrame,
    *tables: DataFrame,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Join like ``lookup_each``, for input that has many rows per key, is cheap to scan and is deterministic.

    If a table is too large to broadcast, its most frequently used keys are still broadcast, up to the
    session threshold. Rows matching those keys are joined without a shuffle. Only the remaining rows
    are shuffled and then passed through ``regroup``.
    """
    unshuffled, shuffled = [rows], []
    for table, hot in zip(tables, _find_hot_keys_per_table(rows, tables), strict=True):
        on, table_with_counts = table.columns[:1], None
        if (
            hot is not None
            and broadcast_threshold_bytes(rows.sparkSession) > 0
            and largest_input_bytes(rows) > largest_input_bytes(table)
        ):
            table_with_counts = materialize(
                table.join(rows.groupBy(*on).agg(F.count("*").alias("_uses")), on)
            )
            table = table_with_counts.drop("_uses")
        if fits_broadcast(table):
            unshuffled, hot = [
                _lookup(part, table, on, "left", None, None) for part in unshuffled
            ], None
        elif table_with_counts is None:
            unshuffled, shuffled = [], unshuffled + shuffled
        else:
            broadcast_subset = F.broadcast(_select_broadcast_subset(table_with_counts))
            shuffled += [
                _lookup(part, broadcast_subset, on, "left_anti", None, None)
                for part in unshuffled
            ]
            unshuffled = [
                _lookup(part, broadcast_subset, on, "inner", None, None)
                for part in unshuffled
            ]
        if shuffled:
            shuffled = [_lookup(union_by_name(shuffled), table, on, "left", None, hot)]
    return union_by_name(
        [*unshuffled, *(map(regroup, shuffled) if regroup else shuffled)]
    )


def _select_broadcast_subset(table_with_counts: DataFrame) -> DataFrame:
    """Return a materialized table's top rows by ``_uses`` that fit in a broadcast, never splitting a key's rows."""
    fraction = min(
        broadcast_threshold_bytes(table_with_counts.sparkSession)
        / largest_input_bytes(table_with_counts),
        1.0,
    )
    # Counts that sum to n have fewer than sqrt(2n) distinct values, so an exact percentile needs little memory.
    (cutoff,) = table_with_counts.agg(
        F.zeroifnull(F.percentile("_uses", 1 - fraction))
    ).first()
    return table_with_counts.filter(F.col("_uses") > cutoff).drop("_uses")


def _find_hot_keys_per_table(
    rows: DataFrame, tables: Sequence[DataFrame]
) -> list[DataFrame | None]:
    """Return the hot keys for joining each table on its first column, or None where the join cannot be skewed."""
    key_columns = [table.columns[0] for table in tables if _may_skew(rows, table)]
    sample = _sample_rows(rows.select(*dict.fromkeys(key_columns)))
    sample = materialize(sample) if len(key_columns) > 1 else sample
    return [
        (
            _find_skewed_keys(sample, table, table.columns[:1])
            if table.columns[0] in key_columns
            else None
        )
        for table in tables
    ]


def _may_skew(rows: DataFrame, table: DataFrame) -> bool:
    return (
        estimate_shuffle_tasks(rows) > 1 or estimate_shuffle_tasks(table) > 1
    ) and not fits_broadcast(table)


def _lookup(
    rows: DataFrame,
    table: DataFrame,
    on: list[str],
    how: str,
    condition: Column | None,
    hot: DataFrame | None,
) -> DataFrame:
    if hot is None or hot.isEmpty():
        joined = _join(rows, table, on, how, condition)
    else:
        joined = _salted_join(rows, table, on, how, condition, F.broadcast(hot))
    columns = list(dict.fromkeys([*rows.columns, *joined.columns]))
    return (
        joined
        if joined.columns == columns
        else joined.selectExpr(*[f"`{name}`" for name in columns])
    )


def _join(
    rows: DataFrame, table: DataFrame, on: list[str], how: str, condition: Column | None
) -> DataFrame:
    if condition is None:
        return rows.join(table, on, how)
    key_aliases = {name: f"_table_{name}" for name in on}
    key_conditions = [
        F.col(name) == F.col(alias) for name, alias in key_aliases.items()
    ]
    return rows.join(
        table.withColumnsRenamed(key_aliases), [*key_conditions, condition], how
    ).drop(*key_aliases.values())


def _rows_per_salt_bucket(spark: SparkSession) -> int:
    return max(target_partition_bytes(spark) // _ROW_BYTES, 1)


def _sample_fraction(spark: SparkSession) -> float:
    return min(1.0, _SAMPLES_PER_SALT_BUCKET / _rows_per_salt_bucket(spark))


def _sample_rows(rows: DataFrame) -> DataFrame:
    return rows.sample(_sample_fraction(rows.sparkSession), seed=0)


def _find_skewed_keys(sample: DataFrame, table: DataFrame, on: list[str]) -> DataFrame:
    """Return the keys with too many rows or matches for one task, with the salt bucket count for each side.

    The estimates come from a sample and only affect performance, never results. The number of keys is
    capped; any key beyond the cap accounts for a negligible share of the work.
    """
    spark = sample.sparkSession
    rows_per_bucket = _rows_per_salt_bucket(spark)
    fraction = _sample_fraction(spark)

    def estimate_row_count(side: str) -> Column:
        # Don't scale up a key's first occurrence, since every sample contains some rare keys.
        return F.greatest((F.count(side) - 1) / fraction + 1, F.lit(1))

    def estimate_bucket_count(row_count: Column) -> Column:
        return F.least(
            F.ceil(row_count / rows_per_bucket), F.lit(shuffle_partitions(spark))
        ).cast("int")

    samples_by_side = {
        "_in_rows": sample,
        "_in_table": _sample_rows(drop_null_keys(table, *on).select(*on)),
    }
    sampled_keys = union_by_name(
        side.selectExpr(*on, f"true AS {name}")
        for name, side in samples_by_side.items()
    )
    bucket_counts = sampled_keys.groupBy(*on).agg(
        estimate_bucket_count(
            estimate_row_count("_in_rows")
            * F.least(estimate_row_count("_in_table"), F.lit(rows_per_bucket))
        ).alias("_row_lanes"),
        estimate_bucket_count(estimate_row_count("_in_table")).alias("_table_lanes"),
    )
    task_count = F.col("_row_lanes").cast("long") * F.col("_table_lanes")
    return materialize(
        bucket_counts.filter(task_count > 1)
        .orderBy(task_count.desc())
        .limit(_MAX_HOT_KEYS)
    )


def _salted_join(
    rows: DataFrame,
    table: DataFrame,
    on: list[str],
    how: str,
    condition: Column | None,
    hot: DataFrame,
) -> DataFrame:
    """Join by spreading each hot key's rows across salt buckets and replicating their matches into every bucket.

    The salt is a hash of the row's values and input partition ID. This spreads both distinct rows within a
    partition and duplicate rows across partitions, and stays deterministic when a task is retried.
    """

    def compute_salt(df: DataFrame) -> Column:
        return F.hash(
            F.spark_partition_id(),
            *[f"`{name}`" for name, dtype in df.dtypes if "map<" not in dtype],
        )

    def assign_bucket(df: DataFrame, count_col: str) -> Column:
        return F.when(
            F.col(count_col) > 1, F.pmod(compute_salt(df), F.col(count_col))
        ).otherwise(0)

    def explode_buckets(count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.zeroifnull(F.col(count_col) - 1)))

    has_null_key = F.array_contains(F.array(*map(F.isnull, on)), True)
    left = (
        rows.join(hot, on, "left")
        .withColumn(
            "_row_lane",
            F.when(has_null_key, compute_salt(rows)).otherwise(
                assign_bucket(rows, "_row_lanes")
            ),
        )
        .withColumn("_table_lane", explode_buckets("_table_lanes"))
    )
    right = (
        drop_null_keys(table, *on)
        .join(hot, on, "left")
        .withColumns(
            {"_table_lane": assign_bucket(table, "_table_lanes"), "_found": F.lit(True)}
        )
        .withColumn("_row_lane", explode_buckets("_row_lanes"))
        .drop(*_SALT_COUNT_COLUMNS)
    )
    joined = _join(left, right, [*on, "_row_lane", "_table_lane"], how, condition)
    if how == "left":
        # A key that is hot in the table always has matches, so drop the unmatched rows from empty buckets.
        joined = joined.filter(
            F.isnotnull("_found") | (F.zeroifnull("_table_lanes") <= 1)
        )
    return joined.drop(*_SALT_COUNT_COLUMNS, "_row_lane", "_table_lane", "_found")


def lookup_as_of(
    rows: DataFrame, versions: DataFrame, key: str, day: str, start: str, end: str
) -> DataFrame:
    """As-of join each row to the version of its key effective on ``day``, or to nulls if there is none.

    A version is valid from ``start`` to ``end`` inclusive (null means open-ended), or until a later one starts.
    Ties on ``start`` resolve to the smallest version, comparing the other columns left to right.

    Versions are trimmed to non-overlapping intervals. If any key has very many, the year is added to the
    join key, so a row is never compared with more intervals than there are days in a year.
    """
    attributes = [name for name in versions.columns if name not in (key, start, end)]
    valid_versions = drop_null_keys(versions, key, start).filter(
        F.isnull(end) | (F.col(end) >= F.col(start))
    )
    deduplicated = valid_versions.groupBy(key, start).agg(
        F.min(F.struct(*attributes, end)).alias("_version")
    )
    implied_end = F.date_sub(
        F.lead(start).over(Window.partitionBy(key).orderBy(start)), 1
    )
    intervals = materialize(
        deduplicated.select(key, start, "_version.*").withColumn(
            end, F.least(end, implied_end)
        )
    )

    def is_in_range(value: Column, lower: Column, upper: Column) -> Column:
        return (value >= lower) & (F.isnull(upper) | (value <= upper))

    is_effective = is_in_range(F.col(day), F.col(start), F.col(end))
    if (
        intervals.groupBy(key)
        .count()
        .filter(F.col("count") > _SPANS_PER_YEAR)
        .isEmpty()
    ):
        return lookup(rows, intervals, key, "left", is_effective).drop(end)
    rows_with_year = rows.withColumn("_year", F.year(day))
    key_years = rows_with_year.select(key, "_year").distinct()
    intervals_by_year = key_years.join(intervals, key).filter(
        is_in_range(F.col("_year"), F.year(start), F.year(end))
    )
    return lookup(
        rows_with_year,
        materialize(intervals_by_year),
        [key, "_year"],
        "left",
        is_effective,
    ).drop("_year", end)
