"""End-to-end tests for the batch jobs, from synthetic CSV files to the published star schema."""

import re
from datetime import date
from pathlib import Path

import pytest

from starmill.defaults import LOAD_TIME, TODAY
from starmill.jobs import gold
from starmill.jobs.audit import LoadError, read_audit
from starmill.jobs.bronze import (
    FILE_LEDGER,
    REJECTED_LINES,
    MissingFeedsError,
    load_bronze,
)
from starmill.jobs.queries import (
    sales_quarantine_load,
    sample_customer_slice,
    warehouse_full_refresh,
)
from starmill.jobs.refresh import refresh_warehouse
from starmill.jobs.silver import load_silver
from starmill.plans.extracted import silver_from_extracts
from starmill.quality import checks
from starmill.reports.customers import summarize_customers
from starmill.reports.products import summarize_products
from starmill.reports.sales import compute_monthly_sales
from starmill.sources.extracts import extracts
from starmill.sources.schemas import (
    CUSTOMERS,
    FEED_LINES,
    PRODUCTS,
    RAW_SCHEMAS,
    SALES,
    SILVER_SCHEMAS,
)
from starmill.sources.tables import Warehouse
from tests.compare import (
    assert_matches_sql,
    assert_rows,
    to_multiset,
    physical_plan,
    run_sql,
)
from tests.datasets import LANDED_FILES, write_extracts, write_files
from tests.workload import recorded_writes


@pytest.fixture
def source(tmp_path) -> str:
    return write_files(tmp_path / "landing", LANDED_FILES)


@pytest.fixture
def location(tmp_path) -> str:
    return str(tmp_path / "warehouse")


def statuses(run) -> list[str]:
    return [step.status for step in run.steps().orderBy("step").collect()]


def test_refresh_publishes_star_schema_and_is_idempotent(spark, source, location):
    for _ in range(2):
        refresh_warehouse(spark, source, location, TODAY, database="nightly")
        sales_df = spark.newSession().sql("""
            SELECT order_number, order_date, sales_amount, price, customer_key, last_name, gender, country, category
            FROM nightly.fact_sales
            LEFT JOIN nightly.dim_customers USING (customer_key) LEFT JOIN nightly.dim_products USING (product_key)
        """)
        assert_rows(
            sales_df,
            [
                (
                    "SO1",
                    date(2025, 3, 1),
                    60,
                    30,
                    1,
                    "Lund",
                    "Female",
                    "Germany",
                    "Shelter",
                ),
                ("SO2", None, 40, 20, 2, "Okafor", "Male", "United States", None),
                ("SO3", date(2025, 3, 2), 5, 5, None, None, None, None, None),
            ],
        )
    warehouse = Warehouse(spark, location)
    rejected_df = warehouse.bronze.read(REJECTED_LINES).select(
        "file_name", "line_no", "reason"
    )
    assert_rows(rejected_df, [("crm/sales_details.csv", 4, "field_count")])
    assert warehouse.quality.read("summary").count() == 25
    failed_checks_df = warehouse.quality.read("star_summary").filter("NOT passed")
    assert_rows(
        failed_checks_df,
        [("customer_key_present", 1, False), ("product_key_present", 1, False)],
    )
    assert [
        spark.newSession().table(f"nightly_{name}.{CUSTOMERS}").count()
        for name in ("bronze", "silver")
    ] == [4, 2]
    for table in ("fact_sales", "nightly.fact_sales", f"nightly_silver.{SALES}"):
        march_df = spark.sql(f"SELECT * FROM {table} WHERE order_month = 202503")
        assert march_df.count() == 2
        assert re.search(r"PartitionFilters: \[[^]]*= 202503", physical_plan(march_df))
    for layer in (warehouse.bronze, warehouse.silver, warehouse.gold):
        assert_rows(
            read_audit(layer)
            .filter("status = 'finished' AND seconds > 0")
            .select("load_no"),
            [(1,), (2,)],
        )


@pytest.mark.parametrize("side_by_side", [True, False])
def test_bronze_load_fails_on_malformed_feed_and_can_resume(
    spark, source, location, side_by_side
):
    failed_run = load_bronze(
        spark,
        source,
        location,
        max_bad_lines=0,
        side_by_side=side_by_side,
        on_error="record",
    )
    assert statuses(failed_run) == [
        "loaded",
        "loaded",
        "failed",
        "skipped",
        "skipped",
        "skipped",
    ]
    assert "crm/sales_details.csv has 1 bad lines" in failed_run.error
    assert [name for name in RAW_SCHEMAS if failed_run.layer.table(name).exists()] == [
        CUSTOMERS,
        PRODUCTS,
    ]

    (Path(source) / "crm/cust_info.csv").write_text("a header and nothing else")
    resumed_run = load_bronze(spark, source, location, resume=True)
    assert statuses(resumed_run) == [
        "kept",
        "kept",
        "loaded",
        "loaded",
        "loaded",
        "loaded",
    ]
    assert [resumed_run.layer.read(name).count() for name in (CUSTOMERS, SALES)] == [
        4,
        3,
    ]


def test_skipped_feed_does_not_update_quarantine_or_ledger(spark, source, location):
    write_files(Path(source), {"crm/cust_info.csv": "header\n" + "bad\n" * 11})
    bronze = load_bronze(spark, source, location, on_error="record").layer
    assert_rows(bronze.read(REJECTED_LINES).select("feed"), [(CUSTOMERS,)] * 11)
    assert bronze.read(FILE_LEDGER).isEmpty()


def test_unrecognized_files_are_recorded_in_audit_log(spark, source, location):
    bronze = load_bronze(
        spark,
        write_files(Path(source), {"sales_details.xlsx": "made up"}),
        location,
        feeds=[],
    ).layer
    assert_rows(
        read_audit(bronze).filter("status = 'finished'").select("files_ignored"), [(1,)]
    )
    assert_rows(
        bronze.read(FILE_LEDGER).select("file_name", "feed"),
        [("sales_details.xlsx", None)],
    )


def test_check_error_or_missing_feed_preserves_published_star_schema(
    spark, source, location, monkeypatch
):
    def failing_check(df):
        raise OSError("the disk is gone")

    refresh_warehouse(spark, source, location, TODAY)
    write_files(Path(source), {"crm/sales_details.csv": "header\n"})
    monkeypatch.setattr(checks, "repeated_customers", failing_check)
    with pytest.raises(LoadError, match="customer_id_duplicates .*the disk is gone"):
        refresh_warehouse(spark, source, location, TODAY)

    warehouse = Warehouse(spark, location)
    versions = [warehouse.bronze.table(name).snapshot().version for name in RAW_SCHEMAS]
    with pytest.raises(
        MissingFeedsError, match="no file for erp_cust_az12, erp_loc_a101"
    ):
        refresh_warehouse(spark, f"{source}/crm", location, TODAY)
    assert [
        warehouse.bronze.table(name).snapshot().version for name in RAW_SCHEMAS
    ] == versions
    assert (
        gold.read_star(warehouse.gold).lines.count()
        == spark.table(gold.FACT_SALES).count()
        == 3
    )


def test_failed_feed_aborts_refresh_before_publishing(spark, tmp_path):
    malformed_lines = [
        ("a.csv", line_no, CUSTOMERS, "too few fields") for line_no in range(1, 13)
    ]
    result_df = warehouse_full_refresh(
        spark, write_extracts(tmp_path, {FEED_LINES: malformed_lines})
    )
    assert result_df.isEmpty()
    assert len(result_df.columns) == 17


def test_strict_load_reports_invalid_row_and_preserves_existing_table(
    spark, tmp_path, location
):
    read_raw = extracts(
        spark,
        write_extracts(
            tmp_path, {SALES: [("SO1", "P1", 1, 20230231, 0, None, 5, 1, 5)]}
        ),
    )
    silver = load_silver(spark, location, TODAY, LOAD_TIME, raw=read_raw).layer
    with pytest.raises(
        LoadError, match="Order SO1: sls_order_dt 20230231 is no real day"
    ):
        load_silver(spark, location, TODAY, LOAD_TIME, raw=read_raw, strict=True)

    assert_rows(
        silver.read(SALES), [("SO1", "P1", 1, None, None, None, 5, 1, 5, LOAD_TIME)]
    )
    assert_rows(
        read_audit(silver).filter("error IS NOT NULL").select("load_no", "table_name"),
        [(2, SALES), (2, None)],
    )
    assert {name: silver.read(name).schema for name in SILVER_SCHEMAS} == SILVER_SCHEMAS


def test_dimensions_and_fact_are_published_atomically(
    spark, awkward_folder, small_folder, location, monkeypatch
):
    layer = gold.load_gold(
        spark, location, silver=silver_from_extracts(spark, awkward_folder)
    ).layer
    published_rows = to_multiset(gold.read_star(layer).customers)

    monkeypatch.setattr(
        gold,
        "fact_sales",
        lambda *tables: spark.range(1).selectExpr("int(raise_error('lost'))"),
    )
    run = gold.load_gold(
        spark,
        location,
        silver=silver_from_extracts(spark, small_folder),
        on_error="record",
    )
    assert statuses(run) == ["loaded", "loaded", "failed"]
    assert (
        to_multiset(gold.read_star(layer).customers)
        == to_multiset(spark.table(gold.DIM_CUSTOMERS))
        == published_rows
    )


def test_reports_on_persisted_star_schema_match_reference_sql(
    spark, awkward_folder, location
):
    star = gold.read_star(
        gold.load_gold(
            spark, location, silver=silver_from_extracts(spark, awkward_folder)
        ).layer
    )
    assert_matches_sql(
        summarize_customers(star, TODAY), "report_customers", awkward_folder
    )
    assert_matches_sql(summarize_products(star), "report_products", awkward_folder)
    assert_matches_sql(
        compute_monthly_sales(star), "report_sales_monthly", awkward_folder
    )


def test_sample_contains_all_records_for_ten_percent_of_customers(spark, medium_folder):
    sample = to_multiset(sample_customer_slice(spark, medium_folder))
    population_sql = """
        SELECT cst_id, count(*), (SELECT count(*) FROM crm_sales_details WHERE sls_cust_id = cst_id)
        FROM crm_cust_info WHERE cst_id IS NOT NULL GROUP BY cst_id
    """
    population = to_multiset(run_sql(population_sql, medium_folder))
    assert sample <= population
    assert len(sample) == pytest.approx(
        len(population) / 10, abs=len(population) ** 0.5
    )


def test_sample_membership_is_stable_when_customers_are_added(spark, tmp_path_factory):
    def get_sampled_ids(ids) -> set[int]:
        folder = write_extracts(
            tmp_path_factory.mktemp("ids"),
            {CUSTOMERS: [(id_, *[None] * 6) for id_ in ids]},
        )
        return {
            row.customer_id for row in sample_customer_slice(spark, folder).collect()
        }

    assert (
        get_sampled_ids(range(300))
        == get_sampled_ids(reversed(range(-200, 500))) & set(range(300))
        != set()
    )


def test_sales_validation_avoids_bulk_shuffle(spark, busy_folder, few_broadcasts):
    with recorded_writes() as workload:
        assert_matches_sql(
            sales_quarantine_load(spark, busy_folder),
            "sales_quarantine_load",
            busy_folder,
        )
    assert workload.bulk_shuffles() == []
