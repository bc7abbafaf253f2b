"""Tests that the monthly report matches the fact table without shuffling or materializing most of its rows."""

from datetime import date

import pytest

from starmill.plans.gold import Star
from starmill.reports.queries import report_sales_monthly
from starmill.reports.sales import compute_monthly_sales
from starmill.session import session_settings, use_small_partitions
from starmill.sources import schemas
from tests.compare import assert_matches_sql, assert_rows
from tests.datasets import write_extracts
from tests.workload import ORDER_LINE_COUNT, recorded_writes

BROADCAST_THRESHOLD_KEY = "spark.sql.autoBroadcastJoinThreshold"
FACT_SCHEMA = "order_number string, product_key long, customer_key long, order_date date, sales_amount int, quantity int"


@pytest.mark.parametrize(
    "repeated", [10, 2_000], ids=["repeats broadcast", "too many repeats to broadcast"]
)
def test_counting_product_matches_avoids_bulk_shuffle(spark, tmp_path, repeated):
    product_keys = [f"AA-01-P{n}" for n in range(20_000)] + [
        f"AA-02-P{n}" for n in range(repeated)
    ]
    tables = {
        schemas.CUSTOMERS: [(n, f"CU{n}", *[None] * 5) for n in range(5)],
        schemas.PRODUCTS: [(n, key, *[None] * 5) for n, key in enumerate(product_keys)],
        schemas.SALES: [
            (f"SO{n // 20}", f"p{n % 21_000} ", n % 7, 20250101, 0, 0, 6, 2, 3)
            for n in range(ORDER_LINE_COUNT)
        ],
    }
    folder = write_extracts(tmp_path, tables)
    with session_settings(
        spark, {BROADCAST_THRESHOLD_KEY: "8k"}
    ), recorded_writes() as workload:
        report_df = report_sales_monthly(spark, folder)
        assert workload.run(report_df).bulk_shuffles() == []
    assert_matches_sql(report_df, "report_sales_monthly", folder)


@pytest.mark.parametrize("threshold", ["10m", "100", "-1"])
def test_duplicate_join_keys_fan_out_and_null_or_unmatched_keys_count_once(
    spark, frame, threshold
):
    order_date = date(2025, 3, 9)
    fact_rows = [
        ("SO1", 1, 7, order_date, 10, 1),
        *[("so1 ", 2, 8, order_date, 100, 2)] * 2,
        ("", 3, 9, order_date, None, 4),
        (None,) * 6,
    ]
    star = Star(
        frame([(7,), (7,), (8,), (None,), (None,)], "customer_key long"),
        frame([(1,), (1,), (1,), (2,), (None,), (None,)], "product_key long"),
        frame(fact_rows, FACT_SCHEMA),
    )
    with session_settings(spark, {BROADCAST_THRESHOLD_KEY: threshold}):
        expected = [
            (date(2025, 3, 1), 9, 2, 3, 14, 260, 260, None),
            (None, 1, 0, 0, 0, 0, None, None),
        ]
        assert_rows(compute_monthly_sales(star), expected)


def test_use_small_partitions_increases_parallelism_only_within_context(spark):
    def count_partitions() -> int:
        return (
            spark.range(100_000)
            .selectExpr("string(id)")
            .distinct()
            .rdd.getNumPartitions()
        )

    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1m",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        "spark.sql.adaptive.coalescePartitions.parallelismFirst": "false",
    }
    with session_settings(spark, settings):
        with use_small_partitions(spark):
            assert count_partitions() == 4
        assert count_partitions() == 1
