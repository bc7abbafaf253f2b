"""Readers for Parquet source extracts and incremental deliveries, stored as ``<folder>/<table>.parquet``."""

from collections.abc import Callable
from functools import cache

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmill.runtime import small_frame
from starmill.sources.folders import Folder
from starmill.sources.schemas import EXTRACT_SCHEMAS

#: A table reader: any callable that maps a table name to a DataFrame, such as ``extracts(...)`` or ``layer.read``.
Tables = Callable[[str], DataFrame]


def read_extract(spark: SparkSession, folder: str, table_name: str) -> DataFrame:
    """Read one extracted table with its declared schema."""
    return spark.read.schema(EXTRACT_SCHEMAS[table_name]).parquet(
        f"{folder}/{table_name}.parquet"
    )


def extracts(spark: SparkSession, folder: str) -> Tables:
    """Return a memoized reader for the extracts in ``folder``."""
    return cache(lambda table_name: read_extract(spark, folder, table_name))


def delivered(spark: SparkSession, folder: str) -> Tables:
    """Return a reader for the incremental deliveries in ``folder``. A missing table is read as empty."""
    if not Folder(spark, folder).exists():
        raise FileNotFoundError(f"There is no folder {folder}")

    def read_or_empty(table_name: str) -> DataFrame:
        exists = Folder(spark, f"{folder}/{table_name}.parquet").exists()
        return (
            read_extract(spark, folder, table_name)
            if exists
            else small_frame(spark, [], EXTRACT_SCHEMAS[table_name])
        )

    return read_or_empty


def read_deliveries(
    spark: SparkSession, source_dir: str, schema: StructType
) -> DataFrame:
    """Stream Parquet files from ``source_dir`` and its subfolders with an explicit schema."""
    return (
        spark.readStream.schema(schema)
        .option("recursiveFileLookup", "true")
        .parquet(source_dir)
    )
