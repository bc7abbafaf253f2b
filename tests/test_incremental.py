"""Test that merges are idempotent, independent of batching, and leave unaffected data unchanged."""

from datetime import date, datetime
from unittest.mock import patch

import pytest
from pyspark.sql import functions as F

from starmill.defaults import TODAY
from starmill.incremental.customers import FIELDS, CustomerTable
from starmill.incremental.keys import assign_customer_keys
from starmill.incremental.products import ProductHistory
from starmill.incremental.queries import (
    merge_sales_lines,
    warehouse_incremental_refresh,
)
from starmill.incremental.refresh import refresh_incrementally
from starmill.incremental.sales import SalesTable
from starmill.incremental.screening import screen_deliveries
from starmill.incremental.totals import MonthlyTotals
from starmill.jobs.refresh import refresh_warehouse
from starmill.operators import joins
from starmill.session import session_settings
from starmill.sources import schemas
from starmill.sources.extracts import extracts
from starmill.sources.tables import Layer, Warehouse
from tests.compare import assert_matches_sql, assert_rows, to_multiset
from tests.datasets import LANDED_FILES, write_extracts, write_files
from tests.workload import ORDER_LINE_COUNT, generate_skewed_tables, recorded_writes

MONDAY = datetime(2025, 12, 1)
TUESDAY = datetime(2025, 12, 2)


@pytest.fixture
def layer(spark, tmp_path) -> Layer:
    return Layer(spark, str(tmp_path))


@pytest.fixture
def raw(spark, awkward_folder):
    return extracts(spark, awkward_folder)


@pytest.fixture
def made(frame):
    return lambda name, *rows: frame(rows, schemas.EXTRACT_SCHEMAS[name])


def ordered_batches_with_replay(deliveries_df):
    is_early = "delivered_at < TIMESTAMP_NTZ '2025-03-09'"
    return (
        deliveries_df.filter(is_early),
        deliveries_df.filter(f"NOT {is_early}"),
        deliveries_df,
    )


def test_customer_merge_handles_out_of_order_and_replayed_batches(
    layer, raw, awkward_folder
):
    customers = CustomerTable(layer.table("customers"))
    customers.load(raw(schemas.CUSTOMERS))
    early_df, late_df, _ = ordered_batches_with_replay(raw(schemas.CUSTOMER_DELIVERIES))
    for batch_df in (late_df, early_df, late_df):
        customers.merge(batch_df)
    assert_matches_sql(
        customers.read().select(*FIELDS, "action"), "merge_customers", awkward_folder
    )


def out_of_order_batches_with_replay(deliveries_df):
    early_df, late_df, _ = ordered_batches_with_replay(deliveries_df)
    in_first_split = F.hash(*deliveries_df.columns) % 2 == 0
    return (
        late_df.filter(in_first_split),
        late_df.filter(~in_first_split),
        early_df,
        late_df,
    )


def test_product_merge_handles_out_of_order_split_and_replayed_batches(
    layer, raw, awkward_folder
):
    history = ProductHistory(layer.table("products"))
    deliveries_df = raw(schemas.PRODUCT_DELIVERIES)
    history.load(raw(schemas.PRODUCTS))
    for batch_df in out_of_order_batches_with_replay(deliveries_df):
        history.merge(batch_df, layer.table("set_aside"))
    assert_matches_sql(history.read(), "merge_product_versions", awkward_folder)
    assert to_multiset(layer.read("set_aside").drop("reason")) == to_multiset(
        deliveries_df.filter("prd_id IS NULL")
    )


def test_sales_merge_handles_out_of_order_split_and_replayed_batches(
    layer, raw, awkward_folder
):
    sales = SalesTable(layer.table("sales"))
    deliveries_df = raw(schemas.SALES_DELIVERIES)
    totals = MonthlyTotals(layer.table("totals"))
    recomputed = MonthlyTotals(layer.table("recomputed"))
    sales.load(raw(schemas.SALES))
    for batch_df in out_of_order_batches_with_replay(deliveries_df):
        totals.follow(sales.table)
        sales.merge(batch_df, layer.table("set_aside"))
    assert_matches_sql(sales.read(), "merge_sales_lines", awkward_folder)
    assert to_multiset(totals.follow(sales.table).read()) == to_multiset(
        recomputed.follow(sales.table).read()
    )
    null_key_rows = to_multiset(
        deliveries_df.filter("sls_ord_num IS NULL OR sls_prd_key IS NULL")
    )
    assert (
        to_multiset(layer.read("set_aside").drop("reason")) == null_key_rows
        and len(null_key_rows) > 10
    )


def test_customer_merge_appends_small_batch_and_compacts_on_large_batch(layer, made):
    def make_records(ids, *extra_fields) -> list[tuple]:
        return [
            (id_, f"CU{len(extra_fields)}", *[None] * 5, *extra_fields) for id_ in ids
        ]

    customers = CustomerTable(layer.table("customers"))
    customers.load(made(schemas.CUSTOMERS, *make_records(range(20))))
    initial_files = set(customers.table.read().inputFiles())
    customers.merge(
        made(schemas.CUSTOMER_DELIVERIES, *make_records(range(10, 25), MONDAY))
    )
    assert initial_files < set(customers.table.read().inputFiles())
    assert_rows(customers.read().groupBy("cst_key").count(), [("CU0", 10), ("CU1", 15)])

    customers.merge(
        made(schemas.CUSTOMER_DELIVERIES, *make_records(range(5, 15), TUESDAY))
    )
    assert_rows(
        customers.table.read().groupBy("cst_key").count(), [("CU0", 5), ("CU1", 20)]
    )


def test_screening_is_idempotent_and_preserves_earlier_delivery_counts(layer, made):
    def make_sale(order: str | None, delivered_at: datetime) -> tuple:
        return (order, "P", *[None] * 7, delivered_at)

    def screen(*rows):
        return screen_deliveries(
            lambda name: made(name, *rows * (name == schemas.SALES_DELIVERIES)), layer
        )

    first_batch = [
        make_sale("SO1", MONDAY),
        make_sale("SO1", MONDAY),
        make_sale(None, MONDAY),
        make_sale("é" * 51, MONDAY),
    ]
    screen(*first_batch)
    ledger_df = screen(
        *first_batch,
        make_sale("SO1", TUESDAY),
        make_sale("so1", TUESDAY),
        make_sale("é" * 50, TUESDAY),
    )
    assert_rows(
        ledger_df.drop("table_name"),
        [(MONDAY, 4, 1, 1, 2, 0), (TUESDAY, 3, 0, 0, 3, 1)],
    )
    quarantined_df = layer.read(f"{schemas.SALES_DELIVERIES}_set_aside").select(
        "sls_ord_num", "reason"
    )
    assert_rows(quarantined_df, [(None, "keyless"), ("é" * 51, "too_long")])


def test_refresh_preserves_surrogate_keys_and_rewrites_only_affected_fact_partitions(
    spark, made, tmp_path
):
    location = str(tmp_path / "warehouse")
    refresh_warehouse(
        spark, write_files(tmp_path / "landing", LANDED_FILES), location, TODAY
    )
    fact = Warehouse(spark, location).gold.table("fact_sales")

    def refresh_and_diff(name: str, *rows: tuple) -> set[str]:
        before = fact.snapshot()
        refresh_incrementally(
            spark,
            lambda source: made(source, *rows * (source == name)),
            location,
            TODAY,
        )
        return fact.snapshot().changed_since(before)

    lines = [
        (order, "T-1", 5, 20250601, 0, 0, 9, 1, 9, MONDAY)
        for order in ("SO4", "x" * 51)
    ]
    assert refresh_and_diff(schemas.SALES_DELIVERIES, *lines) == {"202506"}
    assert refresh_and_diff(schemas.CUSTOMER_DELIVERIES, (5, *[None] * 6, TUESDAY)) == {
        "202506"
    }
    assert_rows(
        spark.sql("SELECT order_number, customer_key, order_month FROM fact_sales"),
        [("SO1", 1, 202503), ("SO2", 2, 0), ("SO3", None, 202503), ("SO4", 3, 202506)],
    )


def test_refresh_rewrites_dimension_only_when_its_inputs_change(spark, made, tmp_path):
    location = str(tmp_path / "warehouse")
    dimensions = {"dim_customers", "dim_products"}
    refresh_warehouse(
        spark, write_files(tmp_path / "landing", LANDED_FILES), location, TODAY
    )
    warehouse = Warehouse(spark, location)

    def refresh_and_diff(
        name: str | None = None, *rows: tuple, today: date = TODAY
    ) -> set[str]:
        before = {dim: warehouse.gold.table(dim).snapshot() for dim in dimensions}
        refresh_incrementally(
            spark,
            lambda source: made(source, *rows * (source == name)),
            location,
            today,
        )
        return {
            dim
            for dim in dimensions
            if warehouse.gold.table(dim).snapshot().changed_since(before[dim])
        }

    assert refresh_and_diff() == dimensions
    assert (
        refresh_and_diff(
            schemas.SALES_DELIVERIES,
            ("SO4", "T-1", 20, 20250601, 0, 0, 9, 1, 9, MONDAY),
        )
        == set()
    )
    assert_rows(
        spark.sql("SELECT customer_key FROM fact_sales WHERE order_month = 202506"),
        [(2,)],
    )
    assert refresh_and_diff(
        schemas.CUSTOMER_DELIVERIES, (5, "CU5", *[None] * 5, TUESDAY)
    ) == {"dim_customers"}
    warehouse.bronze.table(schemas.LOCATIONS).append(
        made(schemas.LOCATIONS, ("CU-5", "DE"))
    )
    assert refresh_and_diff() == {"dim_customers"}
    assert refresh_and_diff(today=date(3000, 1, 1)) == dimensions
    assert_rows(
        spark.sql(
            "SELECT customer_key, country, year(birthdate) FROM dim_customers WHERE customer_id <> 10"
        ),
        [(2, "United States", 2999), (3, "Germany", None)],
    )


def test_surrogate_keys_are_independent_of_batching(layer, raw, awkward_folder):
    for batch_df in (
        raw(schemas.CUSTOMERS),
        *ordered_batches_with_replay(raw(schemas.CUSTOMER_DELIVERIES)),
    ):
        assign_customer_keys(layer.table("keys"), batch_df)
    assert_matches_sql(layer.read("keys"), "dim_customers_stable_keys", awkward_folder)


def test_late_arriving_customer_placeholder_is_counted_once_and_updated_in_place(
    layer, made
):
    customers = CustomerTable(layer.table("customers"))
    customers.load(made(schemas.CUSTOMERS, (1, "CU1", *[None] * 5)))
    sales_df = made(
        schemas.SALES_DELIVERIES,
        *[
            ("SO1", "P", customer_id, *[None] * 6, MONDAY)
            for customer_id in (1, 2, 2, None)
        ],
    )
    for _ in range(2):
        customers.add_placeholders(sales_df, made(schemas.CUSTOMER_DELIVERIES), batch=1)
    columns = ("cst_id", "cst_key", "action", "inferred_at", "early_lines")
    existing_row = (1, "CU1", "kept", None, None)
    assert_rows(
        customers.read().select(*columns),
        [existing_row, (2, None, "placeholder", MONDAY, 2)],
    )

    customers.merge(made(schemas.CUSTOMER_DELIVERIES, (2, "CU2", *[None] * 5, TUESDAY)))
    assert_rows(
        customers.read().select(*columns),
        [existing_row, (2, "CU2", "inserted", MONDAY, 2)],
    )


def test_date_correction_moves_line_and_totals_without_rewriting_other_partitions(
    layer, made
):
    def make_line(order: str, order_date: int, amount: int) -> tuple:
        return (order, "P", 1, order_date, 0, 0, amount, 1, amount)

    sales = SalesTable(layer.table("sales"))
    totals = MonthlyTotals(layer.table("totals"))
    sales.load(
        made(
            schemas.SALES,
            make_line("SO1", 20250110, 1),
            make_line("SO2", 20250210, 2),
            make_line("SO3", 0, 4),
        )
    )
    totals.follow(sales.table)
    before = [sales.table.snapshot(), totals.table.snapshot()]
    corrections_df = made(
        schemas.SALES_DELIVERIES,
        (*make_line("so2 ", 20250305, 8), MONDAY),
        (*make_line(None, 0, 16), MONDAY),
    )
    for _ in range(2):
        sales.merge(corrections_df, layer.table("set_aside"))
        totals.follow(sales.table)
    after = [sales.table.snapshot(), totals.table.snapshot()]

    amounts = {date(2025, 1, 1): 1, date(2025, 3, 1): 8, None: 4}
    assert_rows(
        totals.table.read(),
        [(month, "P", 1, amount) for month, amount in amounts.items()],
    )
    assert_rows(layer.read("set_aside").select("sls_sales"), [(16,)])
    for old, new in zip(before, after, strict=True):
        assert set(new.folders) == {"0", "202501", "202503"}
        assert new.paths(["0", "202501"]) == old.paths(["0", "202501"])


def test_refresh_uses_one_bulk_shuffle_to_partition_by_month(
    spark, busy_folder, few_broadcasts
):
    with recorded_writes() as workload:
        fact_df = warehouse_incremental_refresh(spark, busy_folder)
    assert workload.run(fact_df).bulk_shuffles() == [ORDER_LINE_COUNT]
    assert_matches_sql(fact_df, "warehouse_incremental_refresh", busy_folder)


def test_merge_applies_corrections_above_broadcast_threshold(
    spark, busy_folder, few_broadcasts
):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": "4k"}
    ), recorded_writes() as workload:
        assert_matches_sql(
            merge_sales_lines(spark, busy_folder), "merge_sales_lines", busy_folder
        )
    assert workload.bulk_shuffles() == [ORDER_LINE_COUNT]


@pytest.mark.parametrize(
    "threshold",
    ["24k", "4k"],
    ids=["corrections broadcast", "too many corrections to broadcast"],
)
def test_merge_scans_most_lines_once_to_match_and_once_to_rewrite(
    spark, layer, tmp_path, few_broadcasts, threshold
):
    lines = generate_skewed_tables()[schemas.SALES]
    lines[-1_000:] = [(*line[:3], 20251101, *line[4:]) for line in lines[-1_000:]]
    corrections = [(*line[:-1], 99, MONDAY) for line in lines[-1_020:]]
    folder = write_extracts(
        tmp_path, {schemas.SALES: lines, schemas.SALES_DELIVERIES: corrections}
    )
    sales = SalesTable(layer.table("sales"))
    read_extract = extracts(spark, folder)
    sales.load(read_extract(schemas.SALES))
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": threshold}
    ), recorded_writes() as workload:
        sales.merge(read_extract(schemas.SALES_DELIVERIES), layer.table("set_aside"))
    assert 2 * ORDER_LINE_COUNT <= sum(workload.scans) < 2.5 * ORDER_LINE_COUNT
    assert_matches_sql(sales.read(), "merge_sales_lines", folder)


@pytest.mark.parametrize(
    "order, copies", [("SO1", 2), ("SO1", 100), ("", 100), (None, 100)]
)
def test_merge_is_salted_only_when_initial_load_has_hot_key(
    spark, layer, tmp_path, as_if_large, order, copies
):
    def make_line(order: str | None, order_date: int, amount: int) -> tuple:
        return (order, "P", 1, order_date, 0, 0, amount, 1, amount)

    lines = [make_line(f"SO{n}", 20250101, 1) for n in range(2, 200)] + [
        make_line(order, 0, 2)
    ] * copies
    corrections = [
        (*make_line(order_number, 20250301, 4), MONDAY)
        for order_number in ("so1 ", "SO2", "SO2", "SO999", None)
    ]
    folder = write_extracts(
        tmp_path, {schemas.SALES: lines, schemas.SALES_DELIVERIES: corrections}
    )
    with patch.object(
        joins, "_salted_join", wraps=joins._salted_join
    ) as salted_join_spy:
        assert_matches_sql(
            merge_sales_lines(spark, folder), "merge_sales_lines", folder
        )
    assert salted_join_spy.called == (copies > 2)
