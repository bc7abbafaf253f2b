"""Readers for the Parquet tables in a corpus folder."""

from pyspark.sql import DataFrame, SparkSession


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table: (doc_id, text, source) plus any additional columns."""
    return spark.read.parquet(f"{folder}/documents.parquet")


def read_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """Read the benchmark items (item_id, text) that must be excluded from the training data."""
    return spark.read.parquet(f"{folder}/benchmark.parquet")
