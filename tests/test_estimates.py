"""Tests that compare sketch-based estimates with exact results."""

from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from starmill.plans.extracted import order_lines_from_extracts, silver_from_extracts
from starmill.quality.estimates import estimate_heavy_hitters
from starmill.quality.queries import approx_heavy_keys, approx_key_overlap
from starmill.reports.estimates import estimate_amount_quantiles
from starmill.reports.queries import approx_amount_quantiles, approx_distinct_customers
from starmill.sources.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES


@pytest.fixture(params=["medium_folder", "awkward_folder", "empty_folder"])
def folder(request) -> str:
    return request.getfixturevalue(request.param)


def approx_count(count: int):
    return pytest.approx(count, rel=0.04, abs=1)


def test_distinct_counts_are_within_tolerance_at_every_grain(spark, folder):
    lines_by_period = {}
    for line in (
        order_lines_from_extracts(spark, folder)
        .filter("order_date IS NOT NULL")
        .collect()
    ):
        month = line.order_date.replace(day=1)
        for period in [
            ("month", month),
            ("year", month.replace(month=1)),
            ("all", None),
        ]:
            lines_by_period.setdefault(period, []).append(line)
    keys = ("customer_id", "order_number")
    expected = {
        period: (
            len(lines),
            *[
                approx_count(len({line[key] for line in lines} - {None}))
                for key in keys
            ],
        )
        for period, lines in lines_by_period.items()
    }
    assert {
        row[:2]: row[2:] for row in approx_distinct_customers(spark, folder).collect()
    } == expected


def assert_ranks_are_close(estimates_df, lines_df):
    grouped = lines_df.filter("sales_amount IS NOT NULL").groupBy(
        F.trunc("order_date", "month")
    )
    amounts_by_month = dict(
        grouped.agg(F.sort_array(F.collect_list("sales_amount"))).collect()
    )
    rows = estimates_df.collect()
    assert {row.order_month: row.line_count for row in rows} == {
        month: len(amounts) for month, amounts in amounts_by_month.items()
    }
    for month, count, *quantiles in rows:
        for probability, amount in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            min_rank = bisect_left(amounts_by_month[month], amount) + 1
            max_rank = bisect_right(amounts_by_month[month], amount)
            assert min_rank <= max_rank
            assert (
                min_rank - count / 1000 - 1
                <= probability * count
                <= max_rank + count / 1000 + 1
            )


def test_quantiles_are_observed_amounts_within_rank_tolerance(spark, folder):
    assert_ranks_are_close(
        approx_amount_quantiles(spark, folder), order_lines_from_extracts(spark, folder)
    )


def test_quantiles_are_within_tolerance_when_month_exceeds_sketch_capacity(spark):
    lines_df = spark.range(500_000).selectExpr(
        "DATE '2025-01-01' AS order_date", "hash(id) AS sales_amount"
    )
    assert_ranks_are_close(estimate_amount_quantiles(lines_df), lines_df)


def test_detects_all_heavy_hitters_and_excludes_infrequent_keys(spark, folder):
    lines_df = order_lines_from_extracts(spark, folder)
    row_count = lines_df.count()
    heavy_hitters = {
        row[:2]: row[2:] for row in approx_heavy_keys(spark, folder).collect()
    }
    exact_counts = {
        (kind, str(value)): count
        for kind, key in (("customer", "customer_id"), ("product", "product_number"))
        for value, count in lines_df.filter(F.isnotnull(key))
        .groupBy(key)
        .count()
        .collect()
    }
    assert {
        key for key, count in exact_counts.items() if count >= row_count / 100
    } <= set(heavy_hitters)
    assert all(exact_counts[key] >= row_count / 200 for key in heavy_hitters)
    assert heavy_hitters == {
        key: (pytest.approx(exact_counts[key], abs=row_count / 200), row_count)
        for key in heavy_hitters
    }


def test_detects_key_at_threshold_when_cardinality_exceeds_sketch_capacity(spark):
    keys_df = spark.range(500_000).selectExpr(
        "if(id % 100 = 0, -1, if(id % 250 = 1, -2, id)) AS key"
    )
    assert [
        row.key_value
        for row in estimate_heavy_hitters(keys_df, {"customer": "key"}).collect()
    ] == ["-1"]


def test_join_key_overlaps_are_within_tolerance(spark, folder):
    def collect_keys(table: str, column: str) -> set:
        values = (
            silver_from_extracts(spark, folder)(table)
            .select(column)
            .dropna()
            .distinct()
            .collect()
        )
        return {
            value.upper().rstrip(" ") if isinstance(value, str) else value
            for (value,) in values
        }

    join_keys = {
        "customer_demographics": (
            collect_keys(CUSTOMERS, "cst_key"),
            collect_keys(DEMOGRAPHICS, "cid"),
        ),
        "customer_location": (
            collect_keys(CUSTOMERS, "cst_key"),
            collect_keys(LOCATIONS, "cid"),
        ),
        "sales_customer": (
            collect_keys(SALES, "sls_cust_id"),
            collect_keys(CUSTOMERS, "cst_id"),
        ),
        "sales_product": (
            collect_keys(SALES, "sls_prd_key"),
            collect_keys(PRODUCTS, "prd_key"),
        ),
    }
    expected = {
        name: (approx_count(len(a)), approx_count(len(b)), approx_count(len(a & b)))
        for name, (a, b) in join_keys.items()
    }
    assert {
        row[0]: row[1:] for row in approx_key_overlap(spark, folder).collect()
    } == expected
