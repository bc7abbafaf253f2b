"""Parse landed CSV lines into typed rows, rejecting invalid lines with a reason.

Feeds are comma-delimited and never quoted. Spark's CSV reader is not used because it silently drops
empty lines and cannot report the reason or location of a parse failure.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructField, StructType

from starmill.operators.columns import union_by_name
from starmill.sources.schemas import (
    BIGINT,
    DATE,
    INT,
    RAW_SCHEMAS,
    TEXT,
    TEXT_WIDTH,
    TIMESTAMP,
)

# The only accepted formats for each type. Calendar validity and range checks are left to the cast.
_INTEGER_PATTERN = "[+-]?[0-9]+"
_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TYPE_PATTERNS = {
    INT: _INTEGER_PATTERN,
    BIGINT: _INTEGER_PATTERN,
    DATE: _DATE_PATTERN,
    TIMESTAMP: _DATE_PATTERN + "( [0-9]{2}:[0-9]{2}:[0-9]{2})?",
}


def _invalid_cast_sql(raw_expr: str, field: StructField) -> str:
    """Build a SQL predicate that is true if a non-empty ``raw_expr`` failed to cast or has a disallowed format."""
    format_check = rf"{raw_expr} RLIKE r'\A *{_TYPE_PATTERNS[field.dataType]} *\z'"
    if field.dataType in (INT, BIGINT):
        # Fast path: most integers round-trip to the same string, which is much cheaper to check than the regex.
        format_check = f"string(`{field.name}`) = {raw_expr} OR {format_check}"
    return f"({raw_expr} <> '' AND (`{field.name}` IS NULL OR NOT ({format_check})))"


def with_typed_fields(
    lines_df: DataFrame, schema: StructType, text_width: int = TEXT_WIDTH
) -> DataFrame:
    """Parse ``line`` into the columns of ``schema`` by position and add ``reason``. Empty fields become null.

    ``reason`` is null for a valid line, otherwise the first failed check: 'field_count', 'bad_value' or 'too_long'.
    """
    raw_exprs = [
        *(f"get(_fields, {position})" for position in range(len(schema) - 1)),
        "_last",
    ]
    cast_exprs = []
    bad_value_checks = ["false"]
    too_long_checks = ["false"]
    for field, raw_expr in zip(schema, raw_exprs, strict=True):
        cast_exprs.append(
            f"try_cast(nullif({raw_expr}, '') AS {field.dataType.simpleString()}) AS `{field.name}`"
        )
        if field.dataType == TEXT:
            too_long_checks.append(f"length(`{field.name}`) > {text_width}")
        else:
            bad_value_checks.append(_invalid_cast_sql(raw_expr, field))
    reason_expr = f"""
        CASE WHEN size(_fields) <> {len(schema)} THEN 'field_count'
             WHEN {" OR ".join(bad_value_checks)} THEN 'bad_value'
             WHEN {" OR ".join(too_long_checks)} THEN 'too_long'
        END
    """
    last_field = "element_at(_fields, -1)"
    return (
        lines_df.selectExpr("*", "split(line, ',') AS _fields")
        .selectExpr(
            "*",
            rf"left({last_field}, length({last_field}) - int(endswith(line, '\r'))) AS _last",
        )
        .selectExpr("*", *cast_exprs)
        .selectExpr("* EXCEPT (_fields, _last)", f"{reason_expr} AS reason")
    )


def parse_lines(
    lines_df: DataFrame, schema: StructType, text_width: int = TEXT_WIDTH
) -> DataFrame:
    """Parse numbered lines (file_name, line_no, feed, line) into typed columns plus ``rejection``, skipping headers.

    ``rejection`` is null for a valid line, otherwise a struct of the four input columns and the reason.
    """
    rejection_expr = "if(reason IS NULL, NULL, struct(file_name, line_no, feed, line, reason)) AS rejection"
    typed_df = with_typed_fields(lines_df.filter("line_no <> 1"), schema, text_width)
    return typed_df.selectExpr(*[f"`{name}`" for name in schema.names], rejection_expr)


def get_rejected_lines(parsed_df: DataFrame) -> DataFrame:
    """Return the rejected lines from the output of ``parse_lines``."""
    # A plain filter would be pushed down below the parsing and re-split each line for every field it checks.
    return parsed_df.select(
        F.inline(F.when(F.isnotnull("rejection"), F.array("rejection")))
    )


def rejected_lines(lines_df: DataFrame) -> DataFrame:
    """Return the rejected lines of all six feeds with their reasons. Lines from unknown feeds are ignored."""
    return union_by_name(
        get_rejected_lines(parse_lines(lines_df.filter(F.col("feed") == feed), schema))
        for feed, schema in RAW_SCHEMAS.items()
    )
