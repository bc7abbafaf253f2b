"""Tests for row numbering, running totals and quantiles against sort-based Python reference implementations."""

import math
import random
from fractions import Fraction
from itertools import accumulate

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from starmill.operators.ordering import (
    compute_exact_quantiles,
    integer_range_bucket,
    add_row_numbers,
    add_running_totals,
)
from tests.compare import assert_rows
from tests.datasets import INT_MAX, INT_MIN, nulls_first

ROWS = st.lists(
    st.tuples(
        st.none() | st.integers(0, 3),
        st.sampled_from([None, "", "a", "B", "é", "😀", "￿"]),
    )
)


@settings(
    max_examples=10,
    deadline=None,
    database=None,
    derandomize=True,
    suppress_health_check=list(HealthCheck),
)
@given(rows=ROWS, partitions=st.integers(1, 7), first=st.sampled_from([1, 2**40]))
def test_row_numbers_are_consecutive_in_sort_order(
    frame, as_if_large, rows, partitions, first
):
    numbered_df = add_row_numbers(
        frame(rows, "a int, b string").repartition(partitions),
        ["a", "b"],
        "number",
        first,
    )
    assert_rows(
        numbered_df,
        [
            (number, *row)
            for number, row in enumerate(sorted(rows, key=nulls_first), first)
        ],
    )


def test_identical_rows_are_numbered_across_multiple_tasks(spark, as_if_large):
    numbered_df = add_row_numbers(
        spark.range(0, 4000, numPartitions=8).selectExpr("1 AS a"), ["a"], "number"
    )
    assert len(numbered_df.inputFiles()) >= 3
    assert_rows(numbered_df, [(number, 1) for number in range(1, 4001)])


@pytest.mark.parametrize("sampled", [True, False])
def test_running_totals_restart_for_each_group(frame, as_if_large, sampled):
    rng, rows, expected = random.Random(0), [], []
    for group in ("a", "b", None):
        steps = sorted(rng.sample(range(-300_000, 300_000), 40))
        values = [rng.choice([None, -3, 1, 8]) for _ in steps]
        running_totals = list(accumulate(value or 0 for value in values))
        rows += [(group, *row) for row in zip(steps, values, strict=True)]
        expected += [
            (group, step, running_total, running_totals[-1])
            for step, running_total in zip(steps, running_totals, strict=True)
        ]
    range_bucket = None if sampled else integer_range_bucket("step")
    totals_df = add_running_totals(
        frame(rows, "name string, step int, value int"),
        ["step"],
        ["value"],
        ["name"],
        range_bucket,
    )
    assert_rows(
        totals_df.select("name", "step", "running_value", "total_value"), expected
    )


def test_exact_quantiles_use_nearest_rank(frame):
    rng = random.Random(0)
    groups = {
        size: [
            rng.choice([INT_MIN, INT_MAX, 5, rng.randrange(10**6)]) for _ in range(size)
        ]
        for size in range(1, 30)
    }
    probabilities = {"median": Fraction(1, 2), "p95": Fraction(95, 100)}
    df = frame(
        [(size, value) for size, values in groups.items() for value in values],
        "size int, value int",
    )
    expected = [
        (
            size,
            *[
                sorted(values)[math.ceil(probability * size) - 1]
                for probability in probabilities.values()
            ],
        )
        for size, values in groups.items()
    ]
    assert_rows(compute_exact_quantiles(df, ["size"], "value", probabilities), expected)
