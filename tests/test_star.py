"""Tests for the silver tables and star schema, covering hand-computed results and physical plans."""

from datetime import date, datetime

import pytest

from starmill.defaults import TODAY
from starmill.plans import queries
from starmill.plans.gold import Star, derive_star
from starmill.plans.silver import cleanse_products, cleanse_sales, cleanse_tables
from starmill.quality.queries import dq_sales_due_date
from starmill.reports.queries import report_cohort_retention
from starmill.sources.extracts import extracts
from starmill.sources.schemas import (
    CUSTOMERS,
    DEMOGRAPHICS,
    PRODUCTS,
    RAW_SCHEMAS,
    SALES,
)
from tests.compare import assert_matches_sql, assert_rows, to_multiset, physical_plan
from tests.datasets import INT_MIN


def test_product_end_date_is_derived_from_next_start_date(frame):
    raw_end_date = datetime(2007, 12, 28)
    raw_rows = [
        (year, "SH-TE-X-1", "Tent", None, "R ", datetime(year, 7, 1), raw_end_date)
        for year in (2012, 2011, 2013)
    ]
    end_dates = {2011: date(2012, 6, 30), 2012: date(2013, 6, 30), 2013: None}
    expected = [
        (year, "SH_TE", "X-1", "Tent", 0, "Road", date(year, 7, 1), end)
        for year, end in end_dates.items()
    ]
    assert_rows(cleanse_products(frame(raw_rows, RAW_SCHEMAS[PRODUCTS])), expected)


@pytest.mark.parametrize(
    "values",
    [
        (20250101, -1234567, 0, 5, 1, 5),
        (20250101, 0, 20251301, 5, 1, 5),
        (0, 0, 0, 5, 100_000, 100_000),
        (0, 0, 0, 5, None, INT_MIN),
        (0, 0, 0, INT_MIN, -1, None),
    ],
)
def test_strict_cleansing_raises_on_invalid_dates_and_overflows(frame, values):
    with pytest.raises(Exception, match="Order SO1"):
        cleanse_sales(
            frame([("SO1", "P", 1, *values)], RAW_SCHEMAS[SALES]), strict=True
        ).collect()


def test_strict_cleansing_accepts_missing_and_malformed_values(frame):
    raw_df = frame(
        [("SO1", "P", 1, 0, 1234, 202501011, None, 0, -5), (None,) * 9],
        RAW_SCHEMAS[SALES],
    )
    assert to_multiset(cleanse_sales(raw_df, strict=True)) == to_multiset(
        cleanse_sales(raw_df)
    )


def test_duplicate_business_keys_fan_out_and_unmatched_rows_are_retained(frame):
    raw_tables = {
        CUSTOMERS: [(7, "x1 ", None, None, None, None, None)],
        DEMOGRAPHICS: [("NASX1", None, "F"), ("X1", None, "M")],
        PRODUCTS: [
            (1, "AA-01-X", None, 1, None, None, None),
            (2, "AA-02-X", None, 1, None, None, None),
        ],
        SALES: [
            ("SO1", "x", 7, 0, 0, 0, 5, 1, 5),
            ("SO2", " X", None, 0, 0, 0, 5, 1, 5),
        ],
    }
    star = derive_star(
        cleanse_tables(
            lambda name: frame(raw_tables.get(name, []), RAW_SCHEMAS[name]), TODAY
        )
    )
    assert_rows(
        star.sales("gender").select(
            "order_number", "product_key", "customer_key", "gender"
        ),
        [
            ("SO1", product_key, *customer)
            for product_key in (1, 2)
            for customer in [(1, "Female"), (2, "Male")]
        ]
        + [("SO2", None, None, None)],
    )


def test_star_schema_is_independent_of_row_order_and_persistence(spark, awkward_folder):
    read_raw = extracts(spark, awkward_folder)
    star = derive_star(
        cleanse_tables(lambda name: read_raw(name).repartition(7), TODAY)
    )
    assert_matches_sql(star.sales(), "gold_fact_sales", awkward_folder)
    stored_star = Star(star.customers, star.products, star.sales())
    assert to_multiset(stored_star.sales("country", "category")) == to_multiset(
        star.sales("country", "category")
    )


def test_sales_cleansing_does_not_shuffle(spark, small_folder):
    assert "Exchange" not in physical_plan(
        queries.silver_crm_sales_details(spark, small_folder)
    )


def test_customer_deduplication_uses_filter_pushdown_and_partial_aggregation_before_single_shuffle(
    spark, small_folder
):
    pre_shuffle_plan, post_shuffle_plan = physical_plan(
        queries.silver_crm_cust_info(spark, small_folder)
    ).split("Exchange")[::-1]
    assert (
        "partial_min" in pre_shuffle_plan
        and "PushedFilters: [IsNotNull(cst_id)]" in pre_shuffle_plan
    )
    assert "Window" not in post_shuffle_plan


def test_small_dimensions_are_broadcast_without_shuffling_fact_table(
    spark, small_folder
):
    plan = physical_plan(queries.gold_fact_sales(spark, small_folder))
    assert (
        plan.count("BroadcastHashJoin"),
        plan.count("Exchange hashpartitioning"),
    ) == (2, 0)


def test_scans_prune_unused_columns(spark, small_folder):
    assert "ReadSchema: struct<sls_due_dt:int>" in physical_plan(
        dq_sales_due_date(spark, small_folder)
    )
    assert "sls_ord_num" not in physical_plan(
        report_cohort_retention(spark, small_folder)
    )
