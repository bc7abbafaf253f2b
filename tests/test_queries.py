"""Tests that compare the registered queries with their reference SQL, run on DuckDB."""

from concurrent.futures import ThreadPoolExecutor
from typing import NamedTuple

import pytest

from starmill.portable_sql import statement_files
from starmill.registry import discover_queries
from starmill.session import session_settings
from tests.compare import LARGE_DATA_SETTINGS, assert_matches_sql, assert_scalable


class Case(NamedTuple):
    query: str
    folder: str
    paths: str = "usual"


QUERIES = discover_queries()
QUERIES_WITH_REFERENCE_SQL = [name for name in QUERIES if name in statement_files()]

# Together, these queries cover every operator that has a separate code path for large inputs.
CORE_QUERIES = (
    "warehouse_full_refresh",
    "gold_fact_sales",
    "fact_sales_as_of",
    "sales_quarantine_load",
    "dq_price_outliers",
    "merge_customers",
    "merge_sales_lines",
    "refresh_monthly_totals",
    "report_product_abc",
    "frequent_product_sets",
    "customer_match_candidates",
    "customer_golden_records",
)

CASES = [
    *[Case(name, "awkward_folder", "as_if_large") for name in CORE_QUERIES],
    *[Case(name, "small_folder") for name in CORE_QUERIES],
    *[
        Case(name, folder)
        for name in QUERIES_WITH_REFERENCE_SQL
        for folder in ("awkward_folder", "empty_folder")
    ],
]


@pytest.fixture(scope="module")
def comparisons(request, spark, scalable_writes):
    """Run the selected cases concurrently, each in its own session, since a single case leaves most cores idle."""

    def run_case(case: Case, folder: str) -> None:
        session = spark.newSession()
        with session_settings(
            session, LARGE_DATA_SETTINGS if case.paths == "as_if_large" else {}
        ):
            result_df = QUERIES[case.query](session, folder)
            assert_scalable(result_df)
            assert_matches_sql(result_df, case.query, folder)

    selected_cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if "comparisons" in item.fixturenames
    ]
    pool = ThreadPoolExecutor(4)
    yield {
        case: pool.submit(run_case, case, request.getfixturevalue(case.folder))
        for case in selected_cases
    }
    pool.shutdown(cancel_futures=True)


def test_every_query_has_docstring():
    assert [name for name, query in QUERIES.items() if not query.__doc__] == []
