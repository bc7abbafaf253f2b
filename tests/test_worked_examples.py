"""Tests for reports and data quality checks on small synthetic tables with hand-calculated expected rows.

Customer 2 has two locations and product R has two current versions, so join fan-out doubles their fact table rows.
Customer surrogate keys are 1 (id 1), 2 (id 2, Kenya), 3 (id 2, United States) and 4 (id 3, no orders).
Product surrogate keys are 1 (R, Climbing), 2 (R, no category), 3 (U, never sold) and 4 (T).
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime

import pytest

from starmill.registry import discover_queries
from starmill.sources import schemas
from tests.compare import assert_rows, to_multiset
from tests.datasets import write_extracts

QUERIES = discover_queries()

JAN_24 = date(2024, 1, 1)
JAN = date(2025, 1, 1)
FEB = date(2025, 2, 1)
DAY_1 = date(2024, 1, 10)
DAY_2 = date(2025, 1, 5)
DAY_3 = date(2025, 2, 3)
DAY_4 = date(2025, 2, 4)

EXAMPLE_TABLES = {
    schemas.CUSTOMERS: [
        (1, "CU1", "Ana", "Berg", "S", "F", date(2020, 1, 1)),
        (1, "CU1", "Ana", "Lund", "M", "F", date(2021, 1, 1)),
        (2, "CU2", "Bo", "Okafor", "S", "M", None),
        (3, "Cu-3 ", "Cy", "Diaz", "S", None, None),
        (None, None, "No", "Id", None, None, None),
    ],
    schemas.DEMOGRAPHICS: [
        ("NASCU1", date(1985, 12, 31), "M"),
        ("CU2", date(2999, 1, 1), "Male"),
    ],
    schemas.LOCATIONS: [("CU-1", "DE"), ("CU-2", "US"), ("CU-2", "Kenya")],
    schemas.CATEGORIES: [
        ("SH_TE", "Shelter", "Tents", "No"),
        ("CL_RO", "Climbing", "Ropes", "Yes"),
    ],
    schemas.PRODUCTS: [
        (1, "SH-TE-T", "Tent", 4, "M", datetime(2023, 1, 1), None),
        (2, "SH-TE-T", "Tent", 6, "M", datetime(2025, 1, 1), None),
        (3, "CL-RO-R", "Rope", None, "R", datetime(2020, 1, 1), None),
        (4, "ZZ-ZZ-R", "Rope", 2, None, datetime(2021, 1, 1), None),
        (5, "SH-TE-U", "Tarp", 1, "M", datetime(2022, 1, 1), None),
    ],
    schemas.SALES: [
        ("SO1", "T", 1, 20240110, 20240112, 20240111, 20, 2, 10),
        ("SO2", "T", 1, 20250105, 20250105, 0, 10, 1, 10),
        ("so2 ", "r", 1, 20250105, 20250109, 20250106, None, 2, 5),
        ("SO3", "T", 2, 20250203, 0, 20250203, 30, 3, 10),
        ("SO3", "X", 9, 20250204, 20250206, 20250210, 8, 1, 8),
        (None, None, None, 0, None, None, 2, 1, None),
    ],
    schemas.SALES_DELIVERIES: [
        ("SO4", "T", 1, 0, 0, 0, amount, 1, None, datetime(2025, 12, 1))
        for amount in (8, 99)
    ],
}

EXPECTED = {
    "report_customers": [
        (1, 1, "Germany", 41, 2, 3, 7, 50, DAY_1, DAY_2, 25.0),
        (2, 2, "Kenya", None, 1, 1, 3, 30, DAY_3, DAY_3, 30.0),
        (3, 2, "United States", None, 1, 1, 3, 30, DAY_3, DAY_3, 30.0),
        (4, 3, None, None, 0, 0, 0, 0, None, None, None),
    ],
    "report_products": [
        (1, "R", "Climbing", 0, 1, 1, 1, 2, 10, DAY_2, 5.0),
        (2, "R", None, 2, 1, 1, 1, 2, 10, DAY_2, 5.0),
        (3, "U", "Shelter", 1, 0, 0, 0, 0, 0, None, None),
        (4, "T", "Shelter", 6, 3, 3, 3, 9, 90, DAY_3, 10.0),
    ],
    "report_sales_monthly": [
        (JAN_24, 1, 1, 1, 2, 20, 20, None),
        (JAN, 3, 1, 1, 5, 30, 30, 20),
        (FEB, 3, 1, 2, 7, 68, 98, None),
        (None, 1, 0, 0, 1, 2, None, None),
    ],
    "report_demographics": [
        (30, "Female", "Married", 1, 20, 0, 0, 0, 0),
        (40, "Female", "Married", 1, 10, 10, 0, 0, 10),
        (None, "Male", "Single", 2, 60, 0, 0, 0, 0),
    ],
    "report_customer_rfm": [
        (1, 361, 2, 40, 1, 4, 4),
        (2, 332, 1, 30, 2, 1, 2),
        (9, 331, 1, 8, 4, 1, 1),
    ],
    "report_cohort_retention": [
        (JAN_24, 0, 1, 1, 1.0, 20),
        (JAN_24, 12, 1, 1, 1.0, 20),
        (FEB, 0, 2, 2, 1.0, 38),
    ],
    # 3 February is the last day whose trailing 30-day window includes customer 1's order of 5 January.
    "report_active_customers": [
        (DAY_1, 1, 1, 1, 1),
        (DAY_2, 0, 1, 1, 1),
        (DAY_3, 1, 1, 2, 2),
        (DAY_4, 1, 1, 2, 3),
    ],
    "report_top_products": [
        ("GERMANY", 2024, 1, 4, "T", "Tent", 20),
        ("GERMANY", 2025, 1, 1, "R", "Rope", 10),
        ("GERMANY", 2025, 2, 2, "R", "Rope", 10),
        ("GERMANY", 2025, 3, 4, "T", "Tent", 10),
        ("KENYA", 2025, 1, 4, "T", "Tent", 30),
        ("UNITED STATES", 2025, 1, 4, "T", "Tent", 30),
    ],
    "report_margin_monthly": [
        (JAN_24, "SH_TE", 1, 20, 8, 12, 0.6),
        (JAN, "SH_TE", 1, 10, 6, 4, 0.4),
        (JAN, "ZZ_ZZ", 1, 10, 4, 6, 0.6),
        (FEB, "SH_TE", 1, 30, 18, 12, 0.4),
    ],
    "report_shipping_times": [
        ("GERMANY", JAN_24, 1, 2.0, 2, 2, 1),
        ("GERMANY", JAN, 3, 2.66666666667, 4, 4, 2),
        (None, FEB, 1, 2.0, 2, 2, 0),
    ],
    "report_open_backlog": [
        (DAY_1, 1, 0, 1, 20, 0),
        (date(2024, 1, 12), 0, 1, 0, 0, 0),
        (DAY_2, 2, 1, 1, 10, 0),
        (date(2025, 1, 9), 0, 1, 0, 0, 0),
        (DAY_3, 1, 0, 1, 30, 0),
        (DAY_4, 1, 0, 2, 38, 1),
        (date(2025, 2, 6), 0, 1, 1, 30, 1),
    ],
    "fact_orders": [
        ("SO1", 1, DAY_1, 1, 1, 20, date(2024, 1, 12), False),
        ("SO2", 1, DAY_2, 2, 2, 20, date(2025, 1, 9), False),
        ("SO3", 2, DAY_3, 2, 2, 38, None, True),
    ],
    "layer_reconciliation": [
        (JAN_24, 1, 20, 0, 20, 1, 20),
        (JAN, 2, 10, 1, 20, 3, 30),
        (FEB, 2, 38, 0, 38, 3, 68),
        (None, 1, 2, 0, 2, 1, 2),
    ],
    "cleansing_impact": [
        ("null_id_dropped", schemas.CUSTOMERS, 5, 1),
        ("superseded_dropped", schemas.CUSTOMERS, 5, 1),
        ("cost_defaulted", schemas.PRODUCTS, 5, 1),
        ("end_date_changed", schemas.PRODUCTS, 5, 1),
        ("order_date_nulled", schemas.SALES, 6, 1),
        ("ship_date_nulled", schemas.SALES, 6, 1),
        ("due_date_nulled", schemas.SALES, 6, 1),
        ("amount_changed", schemas.SALES, 6, 1),
        ("price_changed", schemas.SALES, 6, 1),
        ("prefix_removed", schemas.DEMOGRAPHICS, 2, 1),
        ("birthdate_nulled", schemas.DEMOGRAPHICS, 2, 1),
        ("country_changed", schemas.LOCATIONS, 3, 2),
    ],
    "dq_delivery_drift": [
        ("sls_sales", 5, 1, 2, 0, 0.5),
        ("sls_quantity", 6, 0, 2, 0, 0.5),
        ("sls_price", 5, 1, 0, 2, None),
    ],
    "dq_fact_orphans": [
        ("customer", "9", 1, 8, DAY_4, DAY_4),
        ("customer", None, 1, 2, None, None),
        ("product", "X", 1, 8, DAY_4, DAY_4),
        ("product", None, 1, 2, None, None),
    ],
    "dq_dimension_fanout": [
        ("customer", "2", 2, 1, 1, 30),
        ("product", "R", 2, 1, 1, 10),
    ],
    "dq_source_agreement": [
        ("CU1", 1, 1, 1, True),
        ("CU2", 1, 1, 2, False),
        ("CU-3", 1, 0, 0, False),
    ],
}

#: For larger results: (total row count, filter condition, expected rows after filtering).
EXPECTED_SUBSETS = {
    "report_sales_cube": (
        8 + 5 + 6 + 3 + 6 + 3 + 4 + 1,
        "rollup_level IN (3, 5, 7)",
        [
            (3, 2024, None, None, 1, 1, 20),
            (3, 2025, None, None, 6, 3, 98),
            (3, None, None, None, 1, 0, 2),
            (5, None, "SHELTER", None, 4, 3, 90),
            (5, None, "CLIMBING", None, 1, 1, 10),
            (5, None, None, None, 3, 1, 20),
            (7, None, None, None, 8, 3, 120),
        ],
    ),
    "dim_dates": (
        31 + 31 + 28,
        "date_key IN (20240101, 20250105)",
        [
            (20240101, JAN_24, 2024, 1, JAN_24, 2024, 1, 1, False),
            (20250105, DAY_2, 2025, 1, JAN, 2025, 1, 7, True),
        ],
    ),
    "profile_key_formats": (
        11,
        "column_name IN ('cst_key', 'sls_prd_key')",
        [
            (schemas.CUSTOMERS, "cst_key", "AA9", 3, "CU1"),
            (schemas.CUSTOMERS, "cst_key", "Aa-9 ", 1, "Cu-3 "),
            (schemas.CUSTOMERS, "cst_key", None, 1, None),
            (schemas.SALES, "sls_prd_key", "A", 4, "T"),
            (schemas.SALES, "sls_prd_key", "a", 1, "r"),
            (schemas.SALES, "sls_prd_key", None, 1, None),
        ],
    ),
    "profile_raw_columns": (
        32,
        "column_name IN ('sls_sales', 'prd_nm', 'prd_end_dt')",
        [
            (schemas.SALES, "sls_sales", 6, 1, 5, "2", "30", "2", 1),
            (schemas.PRODUCTS, "prd_nm", 5, 0, 3, "Rope", "Tent", "Rope", 2),
            (schemas.PRODUCTS, "prd_end_dt", 5, 5, 0, None, None, None, 0),
        ],
    ),
    "warehouse_catalog": (
        101,
        "column_name IN ('sls_order_dt', 'order_date')",
        [
            ("bronze", schemas.SALES, "sls_order_dt", 4, "int", 6, 0),
            ("silver", schemas.SALES, "sls_order_dt", 4, "date", 6, 1),
            ("gold", "fact_sales", "order_date", 4, "date", 8, 1),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Run the selected queries concurrently on the example tables and yield their futures by query name."""
    data_dir = write_extracts(tmp_path_factory.mktemp("shop"), EXAMPLE_TABLES)
    names = [
        item.callspec.params["name"]
        for item in request.session.items
        if "results" in item.fixturenames
    ]

    def run_query(name: str):
        return QUERIES[name](spark.newSession(), data_dir).toArrow()

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_query, name) for name in names}


@pytest.fixture
def on_sales(spark, tmp_path):
    """Return a function that runs a query on (order, product, order date, amount, quantity, price) tuples."""

    def run_query(name: str, lines):
        sales = [
            (order, product, 1, order_date, 0, 0, *measures)
            for order, product, order_date, *measures in lines
        ]
        return QUERIES[name](spark, write_extracts(tmp_path, {schemas.SALES: sales}))

    return run_query


@pytest.mark.parametrize("name", EXPECTED)
def test_query_returns_expected_rows(results, name):
    assert_rows(results[name].result(), EXPECTED[name])


@pytest.mark.parametrize("name", EXPECTED_SUBSETS)
def test_query_returns_expected_subset_and_row_count(spark, results, name):
    expected_count, condition, expected_rows = EXPECTED_SUBSETS[name]
    assert_rows(
        spark.createDataFrame(results[name].result()).filter(condition), expected_rows
    )
    assert len(to_multiset(results[name].result())) == expected_count


def test_abc_uses_80_and_95_percent_thresholds_and_breaks_ties_by_product_number(
    on_sales,
):
    amounts = {"A": 79, "C": 8, "B": 8, "D": 5, "NONE": 0}
    assert_rows(
        on_sales(
            "report_product_abc",
            [
                ("SO1", product, 0, amount, 1, amount)
                for product, amount in amounts.items()
            ],
        ),
        [
            ("A", 79, 1, 0.79, "A"),
            ("B", 8, 2, 0.87, "A"),
            ("C", 8, 3, 0.95, "B"),
            ("D", 5, 4, 1.0, "C"),
        ],
    )


def test_abc_class_a_ends_at_exactly_80_percent(on_sales):
    abc_df = on_sales(
        "report_product_abc", [("SO1", "A", 0, 80, 1, 80), ("SO1", "B", 0, 20, 1, 20)]
    )
    assert_rows(abc_df.select("product_number", "abc_class"), [("A", "A"), ("B", "B")])


def test_product_velocity_uses_7_and_28_day_rolling_windows(on_sales):
    quantities = {20250101: 1, 20250107: 2, 20250108: 4, 20250128: 8, 20250129: -16}
    lines = [
        ("SO1", "p ", order_date, 1, quantity, 1)
        for order_date, quantity in quantities.items()
    ]
    assert_rows(
        on_sales("report_product_velocity", lines).drop("order_date"),
        [
            ("P", 1, 1, 1, None),
            ("P", 2, 3, 3, 6),
            ("P", 4, 6, 7, 1),
            ("P", 8, 8, 15, 20),
            ("P", -16, -8, -2, 1),
        ],
    )


def test_basket_pairs_require_three_distinct_orders(on_sales):
    orders = ["AB", "abb", "ABC", "AAC", "D", "D"]
    lines = [
        (f"SO{index}", product, 0, 1, 1, 1)
        for index, products in enumerate(orders)
        for product in products
    ]
    assert_rows(on_sales("report_basket_pairs", lines), [("A", "B", 3, 4, 3, 1.5)])


def test_sales_reconciliation_sorts_inconsistent_rows_by_corrected_values_nulls_first(
    on_sales,
):
    raw_measures = [
        (50, 2, -10),
        (1, 4, 5),
        (99, 1, 3),
        (99, 1, 3),
        (None, None, 7),
        (20, 2, None),
        (6, 2, 3),
    ]
    result_df = on_sales(
        "dq_sales_reconciliation",
        [("SO1", "P", 0, *measures) for measures in raw_measures],
    )
    assert list(map(tuple, result_df.collect())) == [
        (None, None, 7, None, 7),
        (99, 1, 3, 3, 3),
        (20, 2, None, 20, 10),
        (50, 2, -10, 20, 25),
        (1, 4, 5, 20, 5),
    ]
