"""Cleansing rules for codes, names and string keys. Only U+0020 is trimmed; tabs and no-break spaces are kept."""

import string
from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

NOT_AVAILABLE = "n/a"


def fold(text: Column | str) -> Column:
    """Normalize a string key for comparison: uppercase it and strip trailing spaces."""
    return F.upper(F.rtrim(text))


def _lookup_label(code: Column | str, labels: Mapping[str, str]) -> Column:
    entries = [
        F.lit(part) for key, label in labels.items() for part in (key.upper(), label)
    ]
    return F.try_element_at(F.create_map(*entries), F.upper(F.trim(code)))


def decode(
    code: Column | str, labels: Mapping[str, str], default: str = NOT_AVAILABLE
) -> Column:
    """Map a trimmed code to its label, ignoring case. Unknown and null codes return ``default``."""
    return F.coalesce(_lookup_label(code, labels), F.lit(default))


def standardize(
    text: Column | str, labels: Mapping[str, str], fill_value: str = NOT_AVAILABLE
) -> Column:
    """Expand known abbreviations and trim other values. Null and blank values become ``fill_value``."""
    return F.coalesce(
        _lookup_label(text, {**labels, "": fill_value}), F.trim(text), F.lit(fill_value)
    )


def strip_prefix(text: Column | str, prefix: str) -> Column:
    """Remove one leading occurrence of ``prefix``, ignoring case."""
    has_prefix = F.upper(F.substring(text, 1, len(prefix))) == prefix.upper()
    return F.substr(text, F.when(has_prefix, len(prefix) + 1).otherwise(1))


def remove_text(text: Column | str, substring: str) -> Column:
    """Remove every occurrence of ``substring``."""
    return F.replace(text, F.lit(substring))


def extract_key_part(key: Column | str, start: int, end: int | None = None) -> Column:
    """Extract characters ``start`` to ``end`` (1-based, inclusive) of a composite key.

    ``end`` defaults to the end of the key. The result is empty if ``start`` is past the end of the key.
    """
    return (
        F.substr(key, F.lit(start))
        if end is None
        else F.substring(key, start, end - start + 1)
    )


def coalesce_known(*columns: Column | str, unknown: str = NOT_AVAILABLE) -> Column:
    """Return the first value that is neither null nor ``unknown``, falling back to ``unknown``."""
    return F.coalesce(
        *[F.nullif(column, F.lit(unknown)) for column in columns], F.lit(unknown)
    )


def shape(text: Column | str) -> Column:
    """Return a value's format mask: ``9`` for digits, ``A`` or ``a`` for ASCII letters, other characters unchanged."""
    alphabet = string.digits + string.ascii_uppercase + string.ascii_lowercase
    return F.translate(text, alphabet, "9" * 10 + "A" * 26 + "a" * 26)
