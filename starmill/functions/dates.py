"""Column expressions for dates and TIMESTAMP_NTZ values, all independent of the session time zone."""

from datetime import date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

_EPOCH = datetime(1970, 1, 1)
_DAYS_BY_MONTH = "array(0, 31, 28, 31, 30, 31, 30, 31, 31, 30, 31, 30, 31)"


def date_from_int(number: Column) -> Column:
    """Convert a yyyymmdd integer to a date; return null unless it is a valid eight-digit date.

    This runs three times per order line, so the date is validated arithmetically, at a tenth of the cost of parsing.
    """
    year = F.call_function("div", number, F.lit(10_000))
    month = F.call_function("div", number % 10_000, F.lit(100))
    day = number % 100
    is_regular_day = day.between(1, F.get(F.expr(_DAYS_BY_MONTH), month))
    # 29 February is valid in years divisible by 4, except century years not divisible by 400.
    is_leap_day = (number % 4_00_00 == 2_29) & ~(number % 400_00_00).isin(
        100_02_29, 200_02_29, 300_02_29
    )
    return F.when(
        number.between(1000_01_01, 9999_12_31) & (is_regular_day | is_leap_day),
        F.make_date(year, month, day),
    )


def looks_like_date(number: Column) -> Column:
    """Check whether an integer is eight characters long, including any minus sign."""
    return number.between(10_000_000, 99_999_999) | number.between(
        -9_999_999, -1_000_000
    )


def nullify_out_of_range(date_col: Column, min_date: date, max_date: date) -> Column:
    """Replace dates before ``min_date`` or after ``max_date`` with null."""
    return F.when(
        date_col.between(date_literal(min_date), date_literal(max_date)), date_col
    )


def age_in_year(year: Column | int, birthdate: Column | str) -> Column:
    """Return the age reached during ``year``, regardless of birth month."""
    return year - F.year(birthdate)


def truncate_to_month(date_col: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(date_col, "month")


def date_literal(value: date) -> Column:
    """Return a DATE literal."""
    return F.expr(f"DATE '{value.isoformat()}'")


def timestamp_literal(value: datetime) -> Column:
    """Return a TIMESTAMP_NTZ literal."""
    return F.expr(f"TIMESTAMP_NTZ '{value.isoformat(sep=' ')}'")


def descending_time_key(timestamp: Column) -> Column:
    """Return an ascending sort key that orders dates or TIMESTAMP_NTZ values from latest to earliest."""
    return timestamp_literal(_EPOCH) - timestamp.cast("timestamp_ntz")


def ntz_to_instant(timestamp: Column) -> Column:
    """Interpret a TIMESTAMP_NTZ as UTC. Time windows need instants, and a cast would apply daylight saving."""
    return F.timestamp_seconds(
        (timestamp - timestamp_literal(_EPOCH)).cast("decimal(18, 6)")
    )


def instant_to_ntz(instant: Column | str) -> Column:
    """Convert an instant to a TIMESTAMP_NTZ in UTC; the inverse of ``ntz_to_instant``."""
    return timestamp_literal(_EPOCH) + F.expr(
        "INTERVAL '0.000001' SECOND"
    ) * F.unix_micros(instant)
