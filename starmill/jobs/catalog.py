"""SQL catalog database names for the warehouse layers, and a column-level profile of their tables."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.jobs.gold import STAR_OBJECTS
from starmill.operators.columns import union_by_name
from starmill.sources.schemas import RAW_SCHEMAS


class Databases(NamedTuple):
    """The catalog database of each layer, or None if the layer is not published."""

    bronze: str | None = None
    silver: str | None = None
    gold: str | None = None

    @classmethod
    def around(cls, gold: str | None) -> "Databases":
        """Derive the database names from the gold one: ``<gold>_bronze``, ``<gold>_silver`` and ``<gold>``."""
        return cls(f"{gold}_bronze", f"{gold}_silver", gold) if gold else cls()


def describe_catalog(spark: SparkSession, databases: Databases) -> DataFrame:
    """Return the position, type, row count and null count of each column in the 15 catalog tables, except ``order_month``."""

    def describe_table(layer: str, name: str) -> DataFrame:
        df = spark.table(f"`{getattr(databases, layer)}`.{name}").drop("order_month")
        column_stats = [
            f"""struct('{layer}' AS layer, '{name}' AS object_name, '{column}' AS column_name, {position} AS column_no,
                '{dtype}' AS data_type, count(*) AS row_count, count(*) - count({column}) AS null_count)"""
            for position, (column, dtype) in enumerate(df.dtypes, 1)
        ]
        return df.selectExpr(f"array({', '.join(column_stats)}) AS columns").select(
            F.inline("columns")
        )

    tables_by_layer = {
        "bronze": RAW_SCHEMAS,
        "silver": RAW_SCHEMAS,
        "gold": STAR_OBJECTS,
    }
    return union_by_name(
        describe_table(layer, name)
        for layer in tables_by_layer
        for name in tables_by_layer[layer]
    )
