"""Test the cleansing rules against hand-computed cases and plain Python reference implementations."""

from datetime import date, datetime
from itertools import product

import pytest
from pyspark.sql import functions as F

from starmill.functions import dates, measures, text
from tests.compare import assert_rows
from tests.datasets import INT_MAX, INT_MIN, MEASURES


@pytest.fixture
def check(frame):
    """Return a helper that asserts a rule maps each key of ``cases`` to its expected value."""

    def assert_rule(rule, cases: dict, data_type: str = "string") -> None:
        df = frame([(value,) for value in cases], f"value {data_type}")
        assert_rows(df.select("value", rule(F.col("value"))), list(cases.items()))

    return assert_rule


def test_fold_ignores_case_and_trailing_spaces_only(check):
    check(
        text.fold,
        {"ab  ": "AB", " ab": " AB", "ab\t": "AB\t", "é ": "É ", "  ": "", None: None},
    )


def test_decode_returns_default_for_unknown_codes(check):
    cases = {
        "S": "Single",
        " s ": "Single",
        "Single": "n/a",
        "S\t": "n/a",
        "": "n/a",
        None: "n/a",
    }
    check(lambda code: text.decode(code, {"S": "Single"}), cases)


def test_standardize_passes_unknown_values_through(check):
    cases = {
        "de ": "Germany",
        " france ": "france",
        "Kenya\t": "Kenya\t",
        "  ": "n/a",
        None: "n/a",
    }
    check(lambda name: text.standardize(name, {"DE": "Germany"}), cases)


def test_strip_prefix_removes_one_leading_prefix(check):
    cases = {
        "NASX1": "X1",
        "X1": "X1",
        "nasNAS1 ": "NAS1 ",
        "NAS": "",
        " NAS1": " NAS1",
        None: None,
    }
    check(lambda key: text.strip_prefix(key, "NAS"), cases)


def test_remove_text_removes_every_occurrence(check):
    check(
        lambda key: text.remove_text(key, "-"),
        {"cu-0-1 ": "cu01 ", "--": "", None: None},
    )


def test_extract_key_part_counts_characters_and_is_empty_past_the_end(check):
    check(
        lambda key: text.extract_key_part(key, 1, 5),
        {"😀B-CD-X-1": "😀B-CD", "AB": "AB", None: None},
    )
    check(
        lambda key: text.extract_key_part(key, 7),
        {"😀B-CD-X-1": "X-1", "AB": "", None: None},
    )


def test_shape_masks_only_ascii_letters_and_digits(check):
    check(text.shape, {"Cu-01 ": "Aa-99 ", "É٣": "É٣", "": "", None: None})


def test_coalesce_known_returns_first_known_value(frame):
    cases = [
        ("Male", "Female", "Male"),
        ("n/a", "Female", "Female"),
        (None, "Male", "Male"),
        ("n/a", None, "n/a"),
    ]
    df = frame(cases, "crm string, erp string, expected string")
    assert_rows(df.select("crm", "erp", text.coalesce_known("crm", "erp")), cases)


def test_date_from_int_matches_python_date(check):
    def expected_date(year: int, month: int, day: int) -> date | None:
        try:
            return date(year, month, day) if year >= 1000 else None
        except ValueError:
            return None

    date_parts = product(
        (999, 1000, 1582, 2023, 2024, 9999, 10_000), range(100), range(100)
    )
    leap_days = product(range(1000, 10_000), [2], [29, 30])
    cases = {
        y * 10_000 + m * 100 + d: expected_date(y, m, d)
        for y, m, d in [*date_parts, *leap_days]
    }
    check(
        dates.date_from_int,
        {**cases, **dict.fromkeys([None, 0, -20240229, INT_MIN, INT_MAX])},
        "int",
    )


def test_looks_like_date_counts_the_minus_sign(check):
    numbers = [
        sign * (10**power - offset)
        for sign in (1, -1)
        for power in (6, 7, 8)
        for offset in (0, 1)
    ]
    check(
        dates.looks_like_date,
        {number: len(str(number)) == 8 for number in numbers},
        "int",
    )


def test_nullify_out_of_range_has_inclusive_bounds(check):
    lower, upper = date(1900, 1, 1), date(2026, 1, 1)
    cases = {
        lower: lower,
        upper: upper,
        date(1899, 12, 31): None,
        date(2026, 1, 2): None,
        None: None,
    }
    check(lambda day: dates.nullify_out_of_range(day, lower, upper), cases, "date")


def test_age_counts_calendar_years(check):
    check(
        lambda day: dates.age_in_year(2026, day),
        {date(1925, 12, 31): 101, date(1926, 1, 1): 100, None: None},
        "date",
    )


def test_timestamp_ntz_round_trips_across_dst_gaps_and_overlaps(check):
    timestamps = [
        datetime(2025, 3, 9, 2, 30),
        datetime(2025, 11, 2, 1, 30, 0, 1),
        datetime(1960, 1, 1),
    ]
    check(
        lambda ts: dates.instant_to_ntz(dates.ntz_to_instant(ts)),
        {ts: ts for ts in timestamps},
        "timestamp_ntz",
    )


def _apply_measure_repairs(frame, rows):
    df = frame(rows, "amount int, quantity int, price int")
    raw_cols = [F.col(name) for name in df.columns]
    return df.select(
        *raw_cols, measures.repair_amount(*raw_cols), measures.repair_price(*raw_cols)
    )


def test_amount_and_price_repairs_use_raw_values(frame):
    # Raw amount, quantity and price, then the repaired amount and price.
    cases = [
        (20, 2, 10, 20, 10),
        (None, 2, 10, 20, 10),
        (25, 2, 10, 20, 10),
        (25, 2, None, 25, 12),
        (50, 2, -10, 20, 25),
        (None, 2, -10, 20, None),
        (20, 2, 0, 0, 10),
        (20, 0, None, 20, None),
        (-7, 2, None, None, -3),
        (20, None, 10, 20, 10),
        (20, -2, 10, -20, 10),
        (1, 100_000, 100_000, None, 100_000),
        (INT_MIN, -1, None, None, None),
    ]
    assert_rows(_apply_measure_repairs(frame, [case[:3] for case in cases]), cases)


def test_repairs_match_python_reference_for_all_combinations(frame):
    def repair(amount, quantity, price):
        total = None if None in (quantity, price) else quantity * abs(price)
        new_amount = (
            total
            if amount is None or amount <= 0 or (total is not None and total != amount)
            else amount
        )
        derived_price = (
            int(amount / quantity) if amount is not None and quantity else None
        )
        new_price = derived_price if price is None or price <= 0 else price
        return [
            value if value is None or INT_MIN <= value <= INT_MAX else None
            for value in (new_amount, new_price)
        ]

    rows = list(product([*MEASURES, -1], repeat=3))
    assert_rows(
        _apply_measure_repairs(frame, rows), [(*row, *repair(*row)) for row in rows]
    )
