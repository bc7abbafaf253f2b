"""Row numbers, running totals and exact quantiles without a window over a whole table or group.

Rows are range-partitioned by the sort order. Each range is processed independently, and one summary
row per range supplies the offset from the preceding ranges.
"""

from collections.abc import Mapping, Sequence
from fractions import Fraction
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.measures import total
from starmill.runtime import materialize, small_frame


def _repartition_by_range(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Range-partition by ``order_by``, breaking ties by input partition ID to avoid skew."""
    return (
        df.withColumn("_origin", F.spark_partition_id())
        .repartitionByRange(*order_by, "_origin")
        .drop("_origin")
    )


def add_row_numbers(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str, first: int = 1
) -> DataFrame:
    """Prepend the bigint column ``output_col``, numbering rows consecutively from ``first`` in ``order_by`` order.

    Range bounds are sampled, so the sorted rows are materialized to keep the numbers stable across reads.
    """
    partitioned = materialize(
        _repartition_by_range(df, order_by)
        .sortWithinPartitions(*order_by)
        .withColumns(
            {
                "_range": F.spark_partition_id(),
                "_serial": F.monotonically_increasing_id(),
            }
        )
    )
    # IDs are consecutive within a range (one shuffle partition), so one offset per range closes the gaps.
    partition_stats = sorted(
        partitioned.groupBy("_range").agg(F.min("_serial"), F.count("*")).collect()
    )
    offsets = [0] * (partition_stats[-1][0] + 1 if partition_stats else 1)
    for partition_id, min_serial, row_count in partition_stats:
        offsets[partition_id] = first - min_serial
        first += row_count
    offset = F.get(
        F.expr(f"array({', '.join(f'{value}L' for value in offsets)})"), "_range"
    )
    return partitioned.select(
        (F.col("_serial") + offset).alias(output_col), *df.columns
    )


def add_running_totals(
    df: DataFrame,
    order_by: Sequence[Column | str],
    measures: Sequence[str],
    group_by: Sequence[str] = (),
    range_of: Column | None = None,
) -> DataFrame:
    """Add ``running_<measure>``, the cumulative sum through the current row, and ``total_<measure>`` per measure.

    Sums restart for each ``group_by`` group, within which ``order_by`` must be unique. ``range_of`` is an
    optional non-null bucket expression that increases with the sort order and has a bounded number of rows
    per bucket in each group, such as the year of a daily series. Without it, range bounds are sampled and
    the rows are materialized.
    """
    if range_of is None:
        bucketed = materialize(
            _repartition_by_range(df, [*group_by, *order_by]).withColumn(
                "_range", F.spark_partition_id()
            )
        )
    else:
        bucketed = df.withColumn("_range", range_of)
    # A struct join key also matches when a grouping column is null.
    bucketed = bucketed.withColumn("_cell", F.struct(*group_by, "_range"))
    range_sums = bucketed.groupBy("_cell").agg(
        *[total(name).alias(name) for name in measures]
    )
    offsets = (
        _compute_group_offsets(range_sums, measures, group_by)
        if group_by
        else _compute_global_offsets(range_sums, measures)
    )

    running_window = (
        Window.partitionBy("_cell")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    df = bucketed.join(offsets, "_cell")
    running_totals = {
        f"running_{name}": df[f"running_{name}"]
        + F.zeroifnull(F.sum(name).over(running_window))
        for name in measures
    }
    return df.withColumns(running_totals).drop("_cell", "_range")


def _compute_group_offsets(
    range_sums: DataFrame, measures: Sequence[str], group_by: Sequence[str]
) -> DataFrame:
    """For each range, compute the sum of the preceding ranges in its group and the group total."""
    group_window = Window.partitionBy(*[f"_cell.{name}" for name in group_by]).orderBy(
        "_cell._range"
    )
    preceding_window = group_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = group_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return range_sums.select(
        "_cell",
        *[
            F.zeroifnull(F.sum(name).over(preceding_window)).alias(f"running_{name}")
            for name in measures
        ],
        *[F.sum(name).over(full_window).alias(f"total_{name}") for name in measures],
    )


def _compute_global_offsets(
    range_sums: DataFrame, measures: Sequence[str]
) -> DataFrame:
    """Compute ungrouped offsets and totals on the driver, since there is only one row per range to collect."""
    range_rows = sorted(range_sums.collect())
    prefix_sums = [
        list(accumulate((row[name] for row in range_rows), initial=0))
        for name in measures
    ]
    offsets = [
        (
            row["_cell"].asDict(),
            *[values[index] for values in prefix_sums],
            *[values[-1] for values in prefix_sums],
        )
        for index, row in enumerate(range_rows)
    ]
    columns = [
        F.col(name).alias(f"{prefix}_{name}")
        for prefix in ("running", "total")
        for name in measures
    ]
    return small_frame(
        range_sums.sparkSession, offsets, range_sums.select("_cell", *columns).schema
    )


def integer_range_bucket(value_col: str) -> Column:
    """Return a ``range_of`` expression for distinct 32-bit integers: at most 65,536 ranges of 65,536 values."""
    return F.shiftright(value_col, 16)


def quantile_from_histogram(
    value_col: str, quantile: Fraction, running_col: str, total_col: str
) -> Column:
    """Aggregate a cumulative histogram to the value at rank ``ceil(quantile * n)``."""
    reaches_quantile = (
        F.col(running_col) * quantile.denominator
        >= F.col(total_col) * quantile.numerator
    )
    return F.min(F.when(reaches_quantile, F.col(value_col)))


def compute_exact_quantiles(
    df: DataFrame,
    group_by: Sequence[str],
    value_col: str,
    quantiles: Mapping[str, Fraction],
) -> DataFrame:
    """Return one row per group with the named quantiles of a non-null 32-bit column, computed from its histogram."""
    histogram = df.groupBy(*group_by, value_col).count()
    cumulative_histogram = add_running_totals(
        histogram, [value_col], ["count"], group_by, integer_range_bucket(value_col)
    )
    return cumulative_histogram.groupBy(*group_by).agg(
        *[
            quantile_from_histogram(
                value_col, quantile, "running_count", "total_count"
            ).alias(name)
            for name, quantile in quantiles.items()
        ]
    )
