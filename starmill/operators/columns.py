"""Prepare DataFrames for loading: rename columns, enforce schemas, drop null keys and add the load time."""

from collections.abc import Iterable, Mapping
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from starmill.functions.dates import timestamp_literal

LOAD_TIME_COLUMN = "dwh_create_date"


def rename(df: DataFrame, mapping: Mapping[str, str]) -> DataFrame:
    """Select and rename the columns in ``mapping``, in the order listed."""
    return df.select(*mapping).toDF(*mapping.values())


def drop_null_keys(df: DataFrame, *keys: str) -> DataFrame:
    """Drop rows where any of ``keys`` is null. Unlike ``dropna``, this filter is pushed down to the scan."""
    return df.filter(reduce(lambda a, b: a & b, map(F.isnotnull, keys)))


def with_load_time(df: DataFrame, load_time: datetime) -> DataFrame:
    """Add the load timestamp column."""
    return df.withColumn(LOAD_TIME_COLUMN, timestamp_literal(load_time))


def enforce_schema(
    df: DataFrame, schema: StructType, text_width: int | None = None
) -> DataFrame:
    """Select, order and cast columns to match ``schema``. Strings longer than ``text_width`` fail the job."""

    def cast_and_validate(field: StructField) -> Column:
        value = F.col(field.name).cast(field.dataType)
        if text_width is not None and field.dataType == StringType():
            length_error = F.raise_error(
                f"{field.name} is longer than {text_width} characters"
            )
            value = F.when(F.length(value) > text_width, length_error).otherwise(value)
        return value.alias(field.name)

    return df.select(*map(cast_and_validate, schema))


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union ``dfs`` by column name, filling missing columns with null."""
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), dfs)
