"""Helpers that compare results as multisets of rows."""

import re
from collections import Counter

import duckdb
import pyarrow as pa
from pyspark.sql import DataFrame

from starmill.portable_sql import statement
from starmill.sources.schemas import EXTRACT_SCHEMAS

#: Forces large-data code paths on small inputs: no broadcasts, many partitions, and about five rows per task.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "640",
}


def to_multiset(data: DataFrame | pa.Table) -> Counter:
    """Count the occurrences of each row tuple, rounding floats to twelve significant digits."""
    table = data.toArrow() if isinstance(data, DataFrame) else data
    columns = [column.to_pylist() for column in table.columns]
    return Counter(
        tuple(
            float(f"{value:.12g}") if isinstance(value, float) else value
            for value in row
        )
        for row in zip(*columns, strict=True)
    )


def run_sql(sql: str, folder: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in EXTRACT_SCHEMAS:
            connection.read_parquet(f"{folder}/{name}.parquet").create_view(name)
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result: DataFrame, name: str, folder: str) -> None:
    """Assert that ``result`` has the same columns, types and rows as the reference SQL statement ``name``."""
    actual = result.toArrow()
    expected = run_sql(statement(name), folder)
    assert [(field.name, field.type) for field in actual.schema] == [
        (field.name, field.type) for field in expected.schema
    ]
    actual_rows = to_multiset(actual)
    expected_rows = to_multiset(expected)
    unexpected = list(actual_rows - expected_rows)[:5]
    missing = list(expected_rows - actual_rows)[:5]
    assert (unexpected, missing) == ([], [])


def physical_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_rows(result: DataFrame, expected) -> None:
    """Assert that ``result`` contains exactly the expected tuples, in any order."""
    assert to_multiset(result) == Counter(expected)


def assert_scalable(df: DataFrame) -> None:
    """Assert that the plan has no Cartesian or nested loop joins, Python UDFs or unpartitioned windows."""
    plan = physical_plan(df)
    assert not re.search(r"CartesianProduct|NestedLoopJoin|EvalPython", plan)
    assert not re.search(r"Window .*\n.*Sort .*\n.*Exchange SinglePartition", plan)
