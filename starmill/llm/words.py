"""Word and n-gram helpers built from native Spark expressions."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Matches one or more characters other than ASCII whitespace.
NON_WHITESPACE_PATTERN = r"[^\x20\x09-\x0D]+"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return F.transform(F.array(value), lambda x: body(x))[0]


def ascii_lower(text: Column | str) -> Column:
    """Lowercase only the letters A-Z. Pure ASCII text uses the much faster ``lower``."""
    is_ascii = F.length(text) == F.octet_length(text)
    return F.when(is_ascii, F.lower(text)).otherwise(
        F.translate(text, ascii_uppercase, ascii_lowercase)
    )


def find_all(text: Column | str, pattern: str) -> Column:
    """Return all non-overlapping matches of ``pattern``, scanning left to right."""
    return F.regexp_extract_all(text, F.lit(pattern), 0)


def explode_word_positions(df: DataFrame) -> DataFrame:
    """Explode ``words`` into one row per zero-based ``position``, or one row with a null position if there are none.

    The outer explode also stops Spark from computing ``words`` a second time just to filter out empty arrays.
    """
    return df.select("*", F.posexplode_outer("words").alias("position", "word"))


def gram(size: int) -> list[Column]:
    """Return the ``size`` words starting at a row of ``explode_word_positions``; null past the end of the text."""
    return [F.get("words", F.col("position") + offset) for offset in range(size)]


def count_covered_positions(starts: Column, width: Column | int) -> Column:
    """Count the positions covered by at least one of the windows of length ``width`` that begin at ``starts``."""

    def merge_window(acc: Column, start: Column) -> Column:
        end = start + width
        return F.struct(
            (acc["count"] + end - F.greatest(start, acc["end"])).alias("count"),
            end.alias("end"),
        )

    initial = F.struct(F.lit(0).alias("count"), F.lit(0).alias("end"))
    return F.aggregate(
        F.sort_array(starts), initial, merge_window, lambda acc: acc["count"]
    )
