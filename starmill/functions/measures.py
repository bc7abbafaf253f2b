"""Cleansing rules for amounts, quantities and prices, which are 32-bit integers.

Both repairs expect the raw values, so apply them in a single ``select`` rather than sequentially.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

_INT_RANGE = (-(2**31), 2**31 - 1)


def _abs_price(price: Column) -> Column:
    return F.abs(price.cast("long"))


def _derive_price(amount: Column, quantity: Column, price: Column) -> Column:
    return F.when(price > 0, price).otherwise(
        F.call_function("div", amount, F.nullifzero(quantity))
    )


def repair_amount(amount: Column, quantity: Column, price: Column) -> Column:
    """Return quantity * abs(price), falling back to the amount if positive. Null on 32-bit overflow."""
    return F.coalesce(
        quantity * _abs_price(price), F.when(amount > 0, amount)
    ).try_cast("int")


def repair_price(amount: Column, quantity: Column, price: Column) -> Column:
    """Return the price if positive, otherwise amount / quantity truncated toward zero. Null on 32-bit overflow."""
    return _derive_price(amount, quantity, price).try_cast("int")


def repair_overflows(amount: Column, quantity: Column, price: Column) -> Column:
    """Check whether any intermediate value in either repair overflows a 32-bit integer."""
    intermediates = (
        _abs_price(price),
        quantity * _abs_price(price),
        _derive_price(amount, quantity, price),
    )
    return (F.least(*intermediates) < _INT_RANGE[0]) | (
        F.greatest(*intermediates) > _INT_RANGE[1]
    )


def is_distinct_from(left: Column | str, right: Column | str) -> Column:
    """Test for null-safe inequality, like SQL ``IS DISTINCT FROM``."""
    return ~F.equal_null(left, right)


def total(value: Column | str) -> Column:
    """Sum a column, returning 0 for a group with no non-null values."""
    return F.zeroifnull(F.sum(value))
