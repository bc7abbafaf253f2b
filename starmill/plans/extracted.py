"""Warehouse layers as lazy plans over a folder of extracts, for use without a persisted warehouse."""

from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmill.defaults import TODAY
from starmill.plans.facts import to_order_lines
from starmill.plans.gold import SURROGATE_KEYS, Star, derive_star
from starmill.plans.silver import cleanse_tables
from starmill.sources.extracts import Tables, extracts
from starmill.sources.schemas import SALES


def silver_from_extracts(
    spark: SparkSession, folder: str, today: date = TODAY
) -> Tables:
    """Return the cleansed (silver) tables for the extracts in ``folder``."""
    return cleanse_tables(extracts(spark, folder), today)


def star_from_extracts(
    spark: SparkSession,
    folder: str,
    today: date = TODAY,
    numbered: Collection[str] = SURROGATE_KEYS,
) -> Star:
    """Build the star schema. ``numbered`` lists the surrogate keys that appear in output and must be sequential."""
    return derive_star(silver_from_extracts(spark, folder, today), numbered)


def order_lines_from_extracts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the cleansed order lines with business column names."""
    return to_order_lines(silver_from_extracts(spark, folder)(SALES))
