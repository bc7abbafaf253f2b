"""Reusable data quality checks. A check returns the violating rows and passes if there are none."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

from starmill.functions.text import fold

#: Row-level predicates keyed by check name. A row fails when the predicate is true; null does not count as a failure.
RowChecks = Mapping[str, Column]


def is_padded(column: str) -> Column:
    """Check whether the value has leading or trailing spaces."""
    return F.col(column) != F.trim(column)


def is_blank(column: str) -> Column:
    """Check whether the value is empty or all spaces. Nulls are not flagged."""
    return F.trim(column) == ""


def is_missing(column: str) -> Column:
    """Check whether the value is null, empty or all spaces."""
    return F.isnull(column) | is_blank(column)


def any_null(*columns: str) -> Column:
    """Check whether any of the columns is null."""
    return reduce(or_, map(F.isnull, columns))


def outside(
    column: str, lower_bound: Column | int, upper_bound: Column | int
) -> Column:
    """Check whether the value is below ``lower_bound`` or above ``upper_bound``."""
    return ~F.col(column).between(lower_bound, upper_bound)


def is_out_of_order(first_column: str, *later_columns: str) -> Column:
    """Check whether ``first_column`` is greater than any of ``later_columns``."""
    return reduce(or_, [F.col(first_column) > F.col(name) for name in later_columns])


def not_accepted(column: str, accepted_values: Iterable[str]) -> Column:
    """Check whether the value is null or not in ``accepted_values``, ignoring case and trailing spaces."""
    return F.isnull(column) | ~fold(column).isin(
        [value.upper() for value in accepted_values]
    )


def failed_check_names(checks: RowChecks) -> Column:
    """Return a row's failed check names as a sorted, comma-separated string, or null if all checks pass."""
    return F.nullif(
        F.concat_ws(",", *[F.when(checks[name], name) for name in sorted(checks)]),
        F.lit(""),
    )


def find_check_failures(df: DataFrame, checks: RowChecks) -> DataFrame:
    """Return one row per input row and failed check, with ``check_name`` first. All checks share one scan."""
    # Predicate pushdown would move a filter below the cleansing step and re-evaluate it in every condition.
    # Use explode instead, which drops the rows where the array is null.
    failed_checks = F.when(
        reduce(or_, checks.values()), F.split(failed_check_names(checks), ",")
    )
    return df.select(F.explode(failed_checks).alias("check_name"), "*")


def filter_violations(df: DataFrame, check: Column) -> DataFrame:
    """Return the rows that fail ``check``. Cheaper than ``where`` if the check reuses several expensive columns."""
    return find_check_failures(df, {"check": check}).drop("check_name")


def count_by_key(df: DataFrame, keys: Sequence[str], size: str) -> DataFrame:
    """Count rows per key, including null keys.

    String keys are grouped ignoring case and trailing spaces, and reported as the group's minimum original value.
    """
    string_keys = [key for key in keys if df.schema[key].dataType == StringType()]
    grouping_keys = [fold(key) if key in string_keys else key for key in keys]
    counts = df.groupBy(*grouping_keys).agg(
        F.count("*").alias(size), *[F.min(key).alias(key) for key in string_keys]
    )
    return counts.select(*keys, size)


def find_duplicate_keys(
    df: DataFrame,
    keys: Sequence[str],
    size: str = "duplicate_count",
    flag_null: bool = False,
) -> DataFrame:
    """Return duplicate keys with their row counts. ``flag_null`` also includes null keys that occur only once."""
    is_duplicate = F.col(size) > 1
    return count_by_key(df, keys, size).filter(
        is_duplicate | any_null(*keys) if flag_null else is_duplicate
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Return the distinct values of a column, using the same comparison as ``count_by_key``."""
    return count_by_key(df.select(column).distinct(), [column], "_spellings").select(
        column
    )
