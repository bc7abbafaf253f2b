"""Exact column profiling, for exploring source data before cleansing it."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, StructField, TimestampNTZType

from starmill.functions.measures import total
from starmill.functions.text import shape
from starmill.operators.columns import union_by_name
from starmill.sources.extracts import Tables
from starmill.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)

#: The string join key column of each raw table.
JOIN_KEYS = {
    CUSTOMERS: "cst_key",
    PRODUCTS: "prd_key",
    SALES: "sls_prd_key",
    DEMOGRAPHICS: "cid",
    LOCATIONS: "cid",
    CATEGORIES: "id",
}


def _cast_to_string(column: Column, data_type: DataType) -> Column:
    text = column.cast("string")
    return F.substring_index(text, ".", 1) if data_type == TimestampNTZType() else text


def _profile_column(table_name: str, df: DataFrame, field: StructField) -> DataFrame:
    value_counts = df.groupBy(F.col(f"`{field.name}`").alias("value")).count()
    is_not_null = F.isnotnull("value")
    count = F.col("count")
    top_value = F.min(F.when(is_not_null, F.struct(-count, "value")))["value"]
    value_stats = {
        "min_value": F.min("value"),
        "max_value": F.max("value"),
        "top_value": top_value,
    }
    return value_counts.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(field.name).alias("column_name"),
        total(count).alias("row_count"),
        total(F.when(~is_not_null, count)).alias("null_count"),
        F.count("value").alias("distinct_count"),
        *[
            _cast_to_string(stat, field.dataType).alias(name)
            for name, stat in value_stats.items()
        ],
        F.zeroifnull(F.max(F.when(is_not_null, count))).alias("top_count"),
    )


def profile_columns(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row per table and column with its null count, distinct count, min, max and most frequent value.

    All statistics are derived from value counts. Each column is scanned and aggregated separately, so a task holds
    only one column's values and needs no sort. Materialize a table first if it is expensive to compute.
    """
    return union_by_name(
        _profile_column(name, df, field)
        for name, df in tables.items()
        for field in df.schema
    )


def key_formats(raw: Tables, join_keys: Mapping[str, str] = JOIN_KEYS) -> DataFrame:
    """Return the format patterns of each join key, with a row count and an example per pattern."""
    return union_by_name(
        raw(table)
        .groupBy(shape(column).alias("shape"))
        .agg(F.count("*").alias("row_count"), F.min(column).alias("example"))
        .select(
            F.lit(table).alias("table_name"), F.lit(column).alias("column_name"), "*"
        )
        for table, column in join_keys.items()
    )
