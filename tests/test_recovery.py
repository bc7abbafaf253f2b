"""Tests that results are unchanged when shuffle output is lost mid-job and Spark recomputes the missing partitions."""

import pytest

from starmill.registry import discover_queries
from starmill.session import session_settings
from tests.compare import assert_matches_sql


@pytest.mark.parametrize(
    "name", ["gold_fact_sales", "merge_sales_lines", "report_product_abc"]
)
def test_results_are_unchanged_after_shuffle_output_loss(
    spark, small_folder, as_if_large, retried_stages, name
):
    with session_settings(
        spark,
        {
            "spark.sql.shuffle.partitions": str(
                3 * spark.sparkContext.defaultParallelism
            )
        },
    ):
        assert_matches_sql(
            discover_queries()[name](spark, small_folder), name, small_folder
        )
    assert retried_stages
