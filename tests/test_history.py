"""Test the record versioning, column and schema operators."""

import random
from datetime import date, datetime, timedelta
from itertools import pairwise

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.operators.columns import enforce_schema, rename, drop_null_keys
from starmill.operators.history import (
    close_intervals,
    diff_fields,
    keep_latest,
    build_scd2_versions,
)
from tests.compare import assert_rows
from tests.datasets import nulls_first

OLD, NEW = date(2020, 1, 1), date(2021, 1, 1)


def test_keep_latest_deduplicates_and_breaks_ties_by_smallest_value(frame):
    rows = [
        (1, "z", OLD),
        (1, "y", NEW),
        (1, "a", None),
        (2, "u", None),
        (3, "b", NEW),
        (3, None, NEW),
        (3, None, NEW),
    ]
    latest_df = keep_latest(
        frame(rows, "id int, name string, day date"), ["id"], ["day"]
    )
    assert_rows(latest_df, [(1, "y", NEW), (2, "u", None), (3, None, NEW)])


@pytest.mark.parametrize("partitions", [1, 9])
def test_close_intervals_ends_version_one_day_before_next_start(
    frame, as_if_large, partitions
):
    rng = random.Random(0)
    starts = [
        None,
        *[datetime(2024, 2, 27) + timedelta(hours=17 * step) for step in range(9)],
    ]
    rows = [
        (
            rng.choice(["a", "a", "b", None]),
            rng.choice([None, 1, 2, 3]),
            rng.choice(starts),
        )
        for _ in range(200)
    ]
    expected = []
    for key in ("a", "b", None):
        versions = sorted(
            (row for row in rows if row[0] == key),
            key=lambda row: nulls_first((row[2], *row)),
        )
        for version, (_, _, next_start) in pairwise([*versions, (None, None, None)]):
            expected.append((*version, next_start and next_start.date() - timedelta(1)))
    versions = frame(rows, "key string, id int, start timestamp_ntz").repartition(
        partitions
    )
    assert_rows(close_intervals(versions, F.col("key"), "start", "end"), expected)


def test_scd2_starts_new_version_only_when_values_change(frame):
    states = [
        (1, date(2024, 1, day), name)
        for day, name in [(1, None), (2, None), (5, "a"), (7, "a"), (9, None)]
    ]
    assert_rows(
        build_scd2_versions(
            frame(states, "id int, day date, name string"), "id", "day", ["name"]
        ),
        [
            (1, 1, None, date(2024, 1, 1), date(2024, 1, 4)),
            (1, 2, "a", date(2024, 1, 5), date(2024, 1, 8)),
            (1, 3, None, date(2024, 1, 9), None),
        ],
    )


def test_diff_fields_distinguishes_added_changed_and_removed(frame):
    schema = "id int, name string, day date"
    old_df = frame([(1, "a", OLD), (2, "b", None), (3, None, OLD)], schema)
    new_df = frame([(1, "a ", OLD), (2, "b", None), (4, "d", None)], schema)
    assert_rows(
        diff_fields(old_df, new_df, "id", ["name", "day"]),
        [
            (1, "name", "changed", "a", "a "),
            (3, "day", "removed", "2020-01-01", None),
            (4, "name", "added", None, "d"),
        ],
    )


def test_drops_null_keys_and_renames_columns(frame):
    df = rename(
        drop_null_keys(frame([(1, "a"), (None, "b")], "id int, name string"), "id"),
        {"name": "n", "id": "i"},
    )
    assert df.columns == ["n", "i"]
    assert_rows(df, [("a", 1)])


def test_enforce_schema_orders_and_casts_columns_and_rejects_long_text(frame):
    df = frame([("😀bc", 1, 0)], "name string, id int, extra int")
    schema = StructType.fromDDL("id bigint, name string")
    assert enforce_schema(df, schema).dtypes == [("id", "bigint"), ("name", "string")]
    assert_rows(enforce_schema(df, schema, text_width=3), [(1, "😀bc")])
    with pytest.raises(Exception, match="name is longer than 2"):
        enforce_schema(df, schema, text_width=2).collect()
