"""Test lookup joins against a nested-loop reference, with and without salting."""

import random
from datetime import date, timedelta

import pytest
from pyspark.sql import functions as F

from starmill.operators.joins import (
    lookup,
    lookup_as_of,
    lookup_dimensions,
    lookup_each,
)
from starmill.runtime import materialize
from starmill.session import session_settings
from tests.compare import assert_rows, to_multiset, physical_plan

# Key 1 is hot on the left, key 2 on the right and key 3 on both sides. Key 8 is hot and has no match.
LEFT = list(enumerate([1] * 60 + [3] * 20 + [None] * 30 + [8] * 20 + [2, 2, 4, 5]))
RIGHT = list(enumerate([2] * 40 + [3] * 15 + [None] * 9 + [1, 1, 4, 6]))


def nested_loop_join(how: str, has_condition: bool) -> list[tuple]:
    rows = []
    for x, key in LEFT:
        matches = [
            y
            for y, right_key in RIGHT
            if key is not None and key == right_key and (x > y or not has_condition)
        ]
        rows += {
            "inner": [(x, key, y) for y in matches],
            "left": [(x, key, y) for y in matches or [None]],
            "left_semi": [(x, key)] * bool(matches),
            "left_anti": [(x, key)] * (not matches),
        }[how]
    return rows


@pytest.mark.parametrize("salted", [False, True])
@pytest.mark.parametrize("narrowed", [False, True])
@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_lookup_matches_nested_loop_join(frame, request, how, narrowed, salted):
    if salted:
        request.getfixturevalue("as_if_large")
    left_df = frame(LEFT, "x int, key int").repartition(5)
    right_df = frame(RIGHT, "y int, key int").repartition(3)
    joined_df = lookup(
        left_df, right_df, "key", how, F.col("x") > F.col("y") if narrowed else None
    )
    assert ("_row_lane" in physical_plan(joined_df)) == salted
    assert_rows(
        joined_df.select("x", "key", *joined_df.drop("x", "key").columns),
        nested_loop_join(how, narrowed),
    )


@pytest.mark.parametrize(
    "row_key, table_key",
    [
        ("if(id % 2 = 0, 7, id)", "id"),
        ("if(id % 2 = 0, NULL, id)", "id"),
        ("id", "if(id % 2 = 0, 7, id)"),
        # The key has few rows on either side, but a large join fan-out.
        ("if(id % 160 = 0, 7, id)", "if(id % 160 = 0, 7, id)"),
    ],
)
def test_lookup_distributes_hot_key_across_partitions(
    spark, as_if_large, row_key, table_key
):
    ids_df = spark.range(0, 64_000, numPartitions=32)
    df = ids_df.selectExpr(f"{row_key} AS key")
    lookup_df = ids_df.selectExpr(f"{table_key} AS key", "id AS value")
    settings = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "128000",
        "spark.sql.shuffle.partitions": "16",
    }
    with session_settings(spark, settings):
        sizes_df = (
            lookup(df, lookup_df, "key")
            .select(F.spark_partition_id().alias("task"))
            .groupBy("task")
            .count()
        )
        max_partition_rows, total_rows = sizes_df.selectExpr(
            "max(count)", "sum(count)"
        ).first()
    assert total_rows == df.join(lookup_df, "key", "left").count()
    assert max_partition_rows < total_rows / 5


def test_lookup_distributes_hot_key_from_single_input_partition(spark, as_if_large):
    df = spark.range(0, 20_000, numPartitions=2).selectExpr(
        "greatest(id, 10000) AS key", "id AS line"
    )
    joined_df = lookup(df, spark.range(20_000).selectExpr("id AS key"), "key")
    tasks_df = (
        materialize(joined_df.withColumn("task", F.spark_partition_id()))
        .filter("key = 10000")
        .select("task")
    )
    assert tasks_df.distinct().count() > 1


def test_lookup_each_samples_input_once(spark, as_if_large):
    scans = spark.sparkContext.accumulator(0)

    def count_scans(batches):
        scans.add(1)
        yield from batches

    df = (
        spark.range(0, 100, numPartitions=1)
        .mapInArrow(count_scans, "id long")
        .selectExpr("id % 2 AS a", "id % 3 AS b")
    )
    lookup_dfs = [
        spark.range(3).selectExpr(f"id AS {key}", f"id AS {key}_value") for key in "ab"
    ]
    assert len(lookup_each(df, *lookup_dfs).collect()) == 100
    assert scans.value == 2


@pytest.mark.parametrize("threshold", ["-1", "8k", "10m"])
def test_lookup_dimensions_matches_plain_joins_at_any_broadcast_threshold(
    spark, threshold
):
    def skewed_key_expr(step: int) -> str:
        return f"if(id % {step} = 0, NULL, bigint(4000 * pow(pmod(hash(id, {step}), 10000) / 10000, 4)))"

    # Every seventh key, including the hottest, is missing from the dimensions; keys below 500 are duplicated.
    keys_df = (
        spark.range(4_500)
        .selectExpr("nullif(id % 4000, 3) AS key", "id")
        .filter("key IS NULL OR key % 7 > 0")
    )
    fact_df = materialize(
        spark.range(30_000).selectExpr(
            "id", f"{skewed_key_expr(31)} AS a", f"{skewed_key_expr(37)} AS b"
        )
    )
    dim_dfs = [
        materialize(keys_df.toDF(key, f"{key}_value").coalesce(1)) for key in "ab"
    ]
    reference_df = fact_df.join(dim_dfs[0], "a", "left").join(dim_dfs[1], "b", "left")
    expected = to_multiset(reference_df.select(*fact_df.columns, "a_value", "b_value"))
    limits = {
        "autoBroadcastJoinThreshold": threshold,
        "adaptive.advisoryPartitionSizeInBytes": "128k",
    }
    with session_settings(
        spark, {f"spark.sql.{name}": value for name, value in limits.items()}
    ):
        joined_df = lookup_dimensions(fact_df, *dim_dfs)
        assert ("LeftAnti" in physical_plan(joined_df)) == (threshold == "8k")
        assert to_multiset(joined_df) == expected


def test_lookup_broadcasts_table_only_below_threshold(spark):
    df, lookup_df = (
        materialize(spark.range(50_000).selectExpr("id AS key", f"id AS {name}"))
        for name in "xy"
    )
    assert "BroadcastHashJoin" in physical_plan(lookup(df, lookup_df, "key"))
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10k"}):
        assert "Broadcast" not in physical_plan(lookup(df, lookup_df, "key"))


@pytest.mark.parametrize("version_count", [12, 1500])
def test_lookup_as_of_matches_brute_force_search(frame, version_count):
    rng = random.Random(version_count)

    def random_date() -> date | None:
        return rng.choice(
            [date(2021, 1, 1) + timedelta(rng.randrange(1400))] * 9 + [None]
        )

    keys = ["a"] * 4 + ["b", None]
    versions = [
        (rng.choice(keys), n, random_date(), rng.choice([random_date(), None]))
        for n in range(version_count)
    ]
    rows = [(rng.choice(["a", "b", "c", None]), random_date()) for _ in range(300)]

    def find_effective_version(key, as_of) -> int | None:
        if key is None or as_of is None:
            return None
        candidates = [
            v
            for v in versions
            if v[0] == key and v[2] and v[2] <= as_of and (v[3] or date.max) >= v[2]
        ]
        latest = min(
            candidates,
            key=lambda version: (as_of - version[2], version[1]),
            default=None,
        )
        return latest[1] if latest and (latest[3] or date.max) >= as_of else None

    versions_df = frame(versions, "key string, version int, first date, last date")
    joined_df = lookup_as_of(
        frame(rows, "key string, day date"), versions_df, "key", "day", "first", "last"
    )
    assert ("_year" in physical_plan(joined_df)) == (version_count > 366)
    assert_rows(
        joined_df.select("key", "day", "version"),
        [(*row, find_effective_version(*row)) for row in rows],
    )
