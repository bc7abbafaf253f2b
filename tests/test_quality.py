"""Tests for the data quality job and the star schema integrity checks."""

from starmill.defaults import TODAY
from starmill.plans.extracted import silver_from_extracts
from starmill.plans.gold import Star
from starmill.quality import checks
from starmill.quality.integrity import find_orphan_keys, check_star_integrity
from starmill.quality.rules import find_duplicate_keys, find_check_failures
from starmill.quality.suite import run_checks
from starmill.sources.extracts import extracts
from starmill.sources.schemas import DEMOGRAPHICS, RAW_SCHEMAS, SALES
from starmill.sources.tables import Layer, Table
from tests.compare import assert_matches_sql, assert_rows, physical_plan
from tests.workload import Workload


def test_sales_table_is_scanned_once_per_layer(
    spark, awkward_folder, tmp_path, monkeypatch
):
    tables_read = []
    plans = []
    original_stage = Table.stage

    def track_reads(read_table):
        return lambda name: tables_read.append(name) or read_table(name)

    def stage_spy(table, df, **metrics):
        plans.append(physical_plan(df))
        return original_stage(table, df, **metrics)

    monkeypatch.setattr(Table, "stage", stage_spy)
    readers = map(
        track_reads,
        (extracts(spark, awkward_folder), silver_from_extracts(spark, awkward_folder)),
    )
    run_checks(*readers, Layer(spark, str(tmp_path)), TODAY)
    assert (
        tables_read.count(SALES) == "".join(plans).count("FileScan parquet [sls_") == 2
    )


def test_row_is_reported_once_per_failed_check(frame):
    df = frame(
        [
            (None, None, "X"),
            (" ", None, "male "),
            ("CU1", None, "n/a"),
            ("\t", None, None),
        ],
        RAW_SCHEMAS[DEMOGRAPHICS],
    )
    assert_rows(
        find_check_failures(df, checks.demographic_checks(TODAY)).select(
            "check_name", "cid"
        ),
        [
            ("customer_id_null", None),
            ("gender_accepted", None),
            ("customer_id_blank", " "),
            ("gender_accepted", "\t"),
        ],
    )


def test_duplicate_check_is_case_insensitive_and_optionally_flags_single_null(frame):
    df = frame([("a",), ("A ",), (" a",), (None,)], "key string")
    assert_rows(find_duplicate_keys(df, ["key"]), [("A ", 2)])
    assert_rows(
        find_duplicate_keys(df, ["key"], flag_null=True), [("A ", 2), (None, 1)]
    )


def test_star_integrity_checks_count_violations(frame):
    star = Star(
        frame(
            [(1, 10), (1, 11), (2, 11), (None, 12)],
            "customer_key bigint, customer_id bigint",
        ),
        frame([(1, "P1"), (2, "P2")], "product_key bigint, product_number string"),
        frame(
            [(1, 1), (9, 2), (9, 2), (9, 1), (None, 1)],
            "customer_key bigint, product_key bigint",
        ),
    )
    violation_counts = {
        "key_unique": 2,
        "listed_once": 1,
        "key_present": 1,
        "key_known": 3,
    }
    assert_rows(
        check_star_integrity(star),
        [(f"customer_{name}", count, False) for name, count in violation_counts.items()]
        + [(f"product_{name}", 0, True) for name in violation_counts],
    )


def test_orphan_key_check_aggregates_before_shuffle(spark, busy_folder, few_broadcasts):
    orphans_df = find_orphan_keys(silver_from_extracts(spark, busy_folder))
    assert Workload().run(orphans_df).bulk_shuffles() == []
    assert_matches_sql(orphans_df, "dq_fact_orphans", busy_folder)
