"""Identity resolution queries on a folder of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from starmill.defaults import TODAY
from starmill.identity.clusters import build_golden_records, build_identity_clusters
from starmill.identity.matching import find_match_candidates
from starmill.identity.probabilities import compute_match_probabilities
from starmill.plans.extracted import silver_from_extracts
from starmill.plans.gold import integrate_customers
from starmill.runtime import materialize
from starmill.sources.extracts import read_extract
from starmill.sources.schemas import CUSTOMERS


def _build_integrated_customers(
    spark: SparkSession, extracts_dir: str, today: date
) -> DataFrame:
    return materialize(
        integrate_customers(silver_from_extracts(spark, extracts_dir, today))
    )


def customer_match_candidates(
    spark: SparkSession, extracts_dir: str, today: date = TODAY
) -> DataFrame:
    """Find customer id pairs with the same birthdate and first name, and last names within edit distance 1."""
    return find_match_candidates(
        _build_integrated_customers(spark, extracts_dir, today)
    )


def customer_identity_clusters(
    spark: SparkSession, extracts_dir: str, today: date = TODAY
) -> DataFrame:
    """Cluster customer ids by shared customer numbers and name matches."""
    return build_identity_clusters(
        read_extract(spark, extracts_dir, CUSTOMERS),
        _build_integrated_customers(spark, extracts_dir, today),
    )


def customer_golden_records(
    spark: SparkSession, extracts_dir: str, today: date = TODAY
) -> DataFrame:
    """Build one golden record per person with the latest non-missing value of each attribute."""
    customers = _build_integrated_customers(spark, extracts_dir, today)
    return build_golden_records(
        customers,
        build_identity_clusters(
            read_extract(spark, extracts_dir, CUSTOMERS), customers
        ),
    )


def customer_match_probabilities(
    spark: SparkSession, extracts_dir: str, today: date = TODAY
) -> DataFrame:
    """Estimate match probabilities for similar accounts without labels, and report which attributes agree."""
    return compute_match_probabilities(
        integrate_customers(silver_from_extracts(spark, extracts_dir, today))
    )
