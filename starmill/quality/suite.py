"""Run all 25 post-load data quality checks and persist their results."""

import logging
from collections.abc import Callable, Collection
from datetime import date
from functools import partial
from itertools import chain
from typing import Literal, NamedTuple

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from starmill.functions.measures import total
from starmill.plans.gold import Star
from starmill.quality import checks
from starmill.quality.integrity import check_star_integrity
from starmill.quality.rules import RowChecks, find_check_failures
from starmill.runtime import describe_error, run_in_parallel, small_frame
from starmill.sources.extracts import Tables
from starmill.sources.schemas import DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES
from starmill.sources.tables import Layer

log = logging.getLogger(__name__)

SUMMARY, STAR_SUMMARY = "summary", "star_summary"
SUMMARY_SCHEMA = "check_name string, row_count bigint, passed boolean, error string"

#: Checks with no pass/fail status. Listings cover whole tables, so their rows are counted but not copied.
INFORMATIONAL_CHECKS = {
    *("product_listing", "sales_listing", "location_listing"),
    *("product_line_values", "gender_values", "country_values"),
}


class CheckError(RuntimeError):
    """Raised when some checks could not run, after the rest have finished and the summary is written."""


class CheckGroup(NamedTuple):
    """Checks that share a scan. ``run`` writes their results and returns the row count per check."""

    check_names: Collection[str]
    run: Callable[[], dict[str, int]]


def build_check_groups(
    raw: Tables, silver: Tables, target: Layer, today: date
) -> list[CheckGroup]:
    """Build all check groups. Tables are opened lazily, so a missing table only fails the groups that read it.

    The ``check_name`` column identifies the check behind each result row. Sales are scanned once per layer.
    """

    def write_results(
        table_name: str, check_names: Collection[str], results: DataFrame
    ) -> dict[str, int]:
        row_count = F.col("found_rows") if "found_rows" in results.columns else F.lit(1)
        counts = {
            name: total(F.when(F.col("check_name") == name, row_count))
            for name in check_names
        }
        staged = target.table(table_name).stage(results, **counts)
        target.table(table_name).replace(staged)
        return dict(staged.measures)

    def build_group(
        table_name: str,
        check_names: Collection[str],
        get_results: Callable[[], DataFrame],
    ) -> CheckGroup:
        return CheckGroup(
            check_names, lambda: write_results(table_name, check_names, get_results())
        )

    def build_row_checks(
        table_name: str, conditions: RowChecks, read_input: Callable[[], DataFrame]
    ) -> CheckGroup:
        return build_group(
            table_name,
            conditions,
            lambda: find_check_failures(read_input(), conditions),
        )

    def build_single_check(
        name: str, get_results: Callable[[], DataFrame]
    ) -> CheckGroup:
        return build_group(
            name,
            [name],
            lambda: get_results().select(F.lit(name).alias("check_name"), "*"),
        )

    def read_demographics() -> DataFrame:
        return checks.with_age(silver(DEMOGRAPHICS), today)

    sales_check_names = [*checks.sales_checks(), "sales_duplicate_lines"]

    def run_silver_sales_checks() -> dict[str, int]:
        observation = Observation()
        counts = write_results(
            "sales_rows",
            sales_check_names,
            checks.find_sales_violations(silver(SALES), observation),
        )
        return {**counts, "sales_listing": observation.get["lines"]}

    return [
        CheckGroup([*sales_check_names, "sales_listing"], run_silver_sales_checks),
        build_group(
            "raw_sales",
            ["sales_due_date", "sales_reconciliation"],
            lambda: checks.find_raw_sales_violations(raw(SALES)),
        ),
        build_row_checks(
            "product_rows", checks.product_checks(), lambda: silver(PRODUCTS)
        ),
        build_row_checks(
            "demographic_rows", checks.demographic_checks(today), read_demographics
        ),
        build_row_checks(
            "location_rows", checks.location_checks(), lambda: raw(LOCATIONS)
        ),
        build_group(
            "value_lists",
            checks.VALUE_LIST_CHECKS,
            lambda: checks.value_lists(silver, today),
        ),
        build_single_check(
            "product_primary_key",
            lambda: checks.find_duplicate_product_ids(silver(PRODUCTS)),
        ),
        build_single_check(
            "customer_id_duplicates",
            lambda: checks.repeated_customers(silver(DEMOGRAPHICS)),
        ),
        CheckGroup(
            ["product_listing"], lambda: {"product_listing": silver(PRODUCTS).count()}
        ),
        CheckGroup(
            ["location_listing"],
            lambda: {"location_listing": silver(LOCATIONS).count()},
        ),
    ]


def _run_group(group: CheckGroup) -> list[tuple]:
    try:
        counts = group.run()
    except Exception as error:
        log.error(
            "Checks %s could not run: %s",
            ", ".join(group.check_names),
            describe_error(error),
        )
        return [
            (name, None, False, describe_error(error)) for name in group.check_names
        ]
    return [
        (
            name,
            counts[name],
            None if name in INFORMATIONAL_CHECKS else not counts[name],
            None,
        )
        for name in group.check_names
    ]


def run_checks(
    raw: Tables,
    silver: Tables,
    target: Layer,
    today: date,
    on_error: Literal["raise", "record"] = "record",
) -> DataFrame:
    """Run every check, write the results and a summary to ``target``, and return the summary.

    Checks run concurrently and never modify their input tables. A check that finds violations or cannot run
    does not stop the others. One that cannot run is recorded as failed, along with its error; if ``on_error``
    is 'raise', a ``CheckError`` is raised after the summary is written.
    """
    groups = build_check_groups(raw, silver, target, today)
    results = list(
        chain(
            *run_in_parallel(
                target.spark, *[partial(_run_group, group) for group in groups]
            )
        )
    )
    summary = target.table(SUMMARY).replace(
        small_frame(target.spark, results, SUMMARY_SCHEMA).coalesce(1)
    )
    if on_error == "raise" and (
        errors := [f"{name} ({error})" for name, *_, error in results if error]
    ):
        raise CheckError(f"Checks could not run: {', '.join(errors)}")
    return summary.read()


def run_star_checks(star: Star, target: Layer) -> DataFrame:
    """Check the star schema's key uniqueness and referential integrity, then write and return the summary."""
    return target.table(STAR_SUMMARY).replace(check_star_integrity(star)).read()
