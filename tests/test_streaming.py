"""Tests that streaming jobs recover from mid-batch crashes and do not depend on micro-batch boundaries."""

from datetime import date, datetime, timedelta
from itertools import count

import pytest
from pyspark.errors import StreamingQueryException

from starmill.jobs.bronze import REJECTED_LINES, load_bronze, read_ledger
from starmill.sources.extracts import read_deliveries
from starmill.sources.schemas import (
    CUSTOMER_DELIVERIES,
    EXTRACT_SCHEMAS,
    SALES,
    SALES_DELIVERIES,
)
from starmill.sources.tables import Layer, Table
from starmill.streaming import replay
from starmill.streaming.ingest import ingest_files
from starmill.streaming.matching import MATCHES, match_sales_to_changes
from starmill.streaming.monitor import monitor_quality
from starmill.streaming.orders import (
    get_all_order_sessions,
    assemble_orders,
    get_closed_order_sessions,
)
from starmill.streaming.revenue import DAILY_TOTALS, track_daily_revenue
from starmill.streaming.warehouse import cleanse_sales_stream
from tests.compare import assert_rows
from tests.datasets import LANDED_FILES, write_files

# Daylight saving time starts three hours after this timestamp in the test session's time zone.
START = datetime(2025, 3, 8, 23)
TICK = timedelta(microseconds=1)


@pytest.fixture
def crashes(monkeypatch) -> list:
    """Crash a replayed stream once, after a table commit but before Spark marks the batch as complete."""
    original_commit = Table._commit
    original_release = replay._release
    commit_counter = count(1)
    errors = []

    def commit_and_crash(table, base, schema, folders, notes):
        snapshot = original_commit(table, base, schema, folders, notes)
        if notes.get("batch_id") == 1 and next(commit_counter) == 1:
            raise ConnectionError("the machine was lost")
        return snapshot

    def release_with_restart(source_dirs, waves, start_query):
        def run_with_retry():
            try:
                (query := start_query()).awaitTermination()
                return query
            except StreamingQueryException as error:
                errors.append(error)
                return start_query()

        original_release(source_dirs, waves, run_with_retry)

    monkeypatch.setattr(Table, "_commit", commit_and_crash)
    monkeypatch.setattr(replay, "_release", release_with_restart)
    return errors


def sale(
    order_number: str, delivered_at: datetime, customer_id: int | None = 1
) -> tuple:
    return (order_number, "P", customer_id, 0, 0, 0, 5, 1, 5, delivered_at)


@pytest.mark.parametrize("waves", [1, 4])
def test_gap_of_exactly_six_hours_does_not_close_order_session(
    spark, frame, tmp_path, waves
):
    gap = timedelta(hours=6)
    timestamps = [START, START + gap, START + 2 * gap + TICK]
    deliveries_df = frame(
        [sale("so1 ", ts) for ts in timestamps] + [sale("SO2", START + 4 * gap)],
        EXTRACT_SCHEMAS[SALES_DELIVERIES],
    )
    sessions_table = Table(spark, str(tmp_path))
    replay.replay_deliveries(
        lambda sales_df: assemble_orders(sales_df, sessions_table),
        deliveries_df,
        waves=waves,
    )

    closed_sessions = [
        ("SO1", timestamps[0], timestamps[1], 2, 10),
        ("SO1", timestamps[2], timestamps[2], 1, 5),
    ]
    assert_rows(get_closed_order_sessions(sessions_table), closed_sessions)
    assert_rows(
        get_all_order_sessions(sessions_table),
        [*closed_sessions, ("SO2", START + 4 * gap, START + 4 * gap, 1, 5)],
    )


def test_late_and_early_events_are_not_dropped(spark, frame, tmp_path):
    input_dir = tmp_path / "inbox"
    schema = EXTRACT_SCHEMAS[SALES_DELIVERIES]
    target = Layer(spark, str(tmp_path / "live data"))
    hour = timedelta(hours=1)
    pre_epoch_ts = datetime(1969, 7, 20, 20, 17)
    for batch_id, timestamps in enumerate(
        [
            [START, START + 10 * hour, START + 168 * hour],
            [START + 5 * hour, pre_epoch_ts],
        ]
    ):
        frame([sale("SO1", ts) for ts in timestamps], schema).write.parquet(
            str(input_dir / f"batch-{batch_id}")
        )
        for job, name in (monitor_quality, "windows"), (assemble_orders, "parts"):
            job(
                read_deliveries(spark, str(input_dir), schema), target.table(name)
            ).awaitTermination()
    summary_df = target.read("windows").selectExpr(
        "sum(line_count)", "min(window_start)"
    )
    assert_rows(summary_df, [(5 * 4, datetime(1969, 7, 20))])
    sessions_df = get_all_order_sessions(target.table("parts")).select(
        "first_delivered_at", "line_count"
    )
    assert_rows(sessions_df, [(pre_epoch_ts, 1), (START, 3), (START + 168 * hour, 1)])


def test_stream_quarantines_strings_exceeding_max_length(spark, frame, tmp_path):
    target = Layer(spark, str(tmp_path))
    rows = [sale("x" * length, START) for length in (50, 51)]
    replay.replay_deliveries(
        lambda sales_df: cleanse_sales_stream(
            sales_df, target.table(SALES), set_aside=target.table("set_aside")
        ),
        frame(rows, EXTRACT_SCHEMAS[SALES_DELIVERIES]),
        waves=1,
    )
    assert [target.read(name).first().sls_ord_num for name in (SALES, "set_aside")] == [
        "x" * 50,
        "x" * 51,
    ]


def test_ingestion_after_full_load_adds_only_new_files(spark, tmp_path):
    source = write_files(tmp_path / "landing é+%", LANDED_FILES)
    bronze = load_bronze(spark, source, str(tmp_path / "warehouse")).layer
    write_files(
        tmp_path / "landing é+%",
        {"sales_details [2]*.csv": LANDED_FILES["crm/sales_details.csv"]},
    )
    ingest_files(source, bronze).awaitTermination()
    assert [bronze.read(name).count() for name in (SALES, REJECTED_LINES)] == [
        2 * 3,
        2 * 1,
    ]
    assert read_ledger(bronze).count() == len(LANDED_FILES) + 1


def test_sales_match_customer_changes_within_three_days_inclusive(
    spark, frame, tmp_path
):
    tolerance = timedelta(hours=72)
    offsets = {
        "too early": -tolerance - TICK,
        "first": -tolerance,
        "last": tolerance,
        "too late": tolerance + TICK,
    }
    rows = [
        sale(order_number, START + offset) for order_number, offset in offsets.items()
    ] + [sale("no buyer", START, None)]
    target = Layer(spark, str(tmp_path))
    replay.replay_deliveries(
        lambda sales_df, changes_df: match_sales_to_changes(
            sales_df, changes_df, target
        ),
        frame(rows, EXTRACT_SCHEMAS[SALES_DELIVERIES]),
        frame(
            [(id_, *[None] * 6, START) for id_ in (1, 1, None)],
            EXTRACT_SCHEMAS[CUSTOMER_DELIVERIES],
        ),
    )
    assert_rows(
        target.read(MATCHES).select("order_number"), [("first",), ("last",)] * 2
    )


def test_each_landed_file_is_ingested_once(spark, tmp_path):
    bronze = Layer(spark, str(tmp_path / "bronze"))
    csv_text = LANDED_FILES["crm/sales_details.csv"]
    for name in ("sales_details_1.csv", "notes.csv", "late/sales_details_2.csv"):
        ingest_files(
            write_files(tmp_path / "landing", {name: csv_text}), bronze
        ).awaitTermination()
    assert_rows(
        read_ledger(bronze),
        [
            ("sales_details_1.csv", SALES, 3, 1),
            ("late/sales_details_2.csv", SALES, 3, 1),
        ],
    )
    assert_rows(
        bronze.read(SALES).select("sls_ord_num"), [("SO1",), ("SO2",), ("SO3",)] * 2
    )


def test_revenue_stream_applies_corrections_and_ignores_stale_updates(
    spark, frame, tmp_path
):
    input_dir = tmp_path / "inbox"
    schema = EXTRACT_SCHEMAS[SALES_DELIVERIES]
    target = Layer(spark, str(tmp_path / "live"))
    input_dir.mkdir()
    query = track_daily_revenue(
        read_deliveries(spark, str(input_dir), schema),
        target,
        interval="100 milliseconds",
    )

    def ingest_and_read_totals(hour: int, order_date: int, amount: int):
        row = (
            "SO1",
            "P",
            1,
            order_date,
            0,
            0,
            amount,
            1,
            amount,
            START + timedelta(hours=hour),
        )
        frame([row], schema).write.parquet(str(input_dir / f"hour-{hour}"))
        query.processAllAvailable()
        return target.read(DAILY_TOTALS)

    try:
        assert_rows(
            ingest_and_read_totals(1, 20250301, 10), [(date(2025, 3, 1), 1, 1, 10)]
        )
        assert_rows(
            ingest_and_read_totals(3, 20250302, 30), [(date(2025, 3, 2), 1, 1, 30)]
        )
        assert_rows(
            ingest_and_read_totals(2, 20250303, 20), [(date(2025, 3, 2), 1, 1, 30)]
        )
    finally:
        query.stop()


def test_revenue_stream_keeps_initial_state_bucket_count_after_restart(
    spark, frame, tmp_path
):
    input_dir = tmp_path / "inbox"
    schema = EXTRACT_SCHEMAS[SALES_DELIVERIES]
    target = Layer(spark, str(tmp_path / "live"))

    def make_sales_rows(
        order_ids: range, hour: int, order_date: int, amount: int
    ) -> list[tuple]:
        return [
            (
                f"SO{n}",
                "P",
                1,
                order_date,
                0,
                0,
                amount,
                1,
                amount,
                START + timedelta(hours=hour),
            )
            for n in order_ids
        ]

    initial_rows = make_sales_rows(range(100), 1, 20250301, 10)
    corrected_rows = make_sales_rows(range(30), 3, 20250302, 30) + make_sales_rows(
        range(30), 2, 20250303, 20
    )
    stale_rows = make_sales_rows(range(20, 50), 0, 20250304, 5)
    for num_buckets, batch in (4, initial_rows), (
        64,
        corrected_rows + stale_rows + initial_rows,
    ):
        frame(batch, schema).write.parquet(str(input_dir / f"batch-{num_buckets}"))
        query = track_daily_revenue(
            read_deliveries(spark, str(input_dir), schema), target, buckets=num_buckets
        )
        query.awaitTermination()
        assert query.lastProgress["stateOperators"][0]["numRowsTotal"] == 4
    assert_rows(
        target.read(DAILY_TOTALS),
        [(date(2025, 3, 1), 70, 70, 700), (date(2025, 3, 2), 30, 30, 900)],
    )
