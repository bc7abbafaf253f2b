"""Data quality and profiling queries that run on a folder of extracts."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.defaults import TODAY
from starmill.operators.columns import union_by_name
from starmill.plans.extracted import (
    order_lines_from_extracts,
    silver_from_extracts,
    star_from_extracts,
)
from starmill.plans.silver import SALES_MEASURE_COLUMNS
from starmill.quality import (
    checks,
    distributions,
    estimates,
    integrity,
    profiling,
    reconciliation,
)
from starmill.quality.rules import (
    distinct_values,
    find_check_failures,
    filter_violations,
)
from starmill.quality.suite import run_checks
from starmill.runtime import create_scratch_folder
from starmill.sources.extracts import extracts, read_extract
from starmill.sources.schemas import (
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    RAW_SCHEMAS,
    SALES,
    SALES_DELIVERIES,
)
from starmill.sources.tables import Layer


def quality_checks_silver(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Run all 25 checks, write their findings, and return each check's row count and pass/fail status."""
    target = Layer(spark, create_scratch_folder(spark, "quality"))
    return run_checks(
        extracts(spark, folder),
        silver_from_extracts(spark, folder, today),
        target,
        today,
        "raise",
    ).drop("error")


def quality_checks_gold(spark: SparkSession, folder: str) -> DataFrame:
    """Check that dimension keys are unique and that every fact row joins to both dimensions."""
    return integrity.check_star_integrity(star_from_extracts(spark, folder))


def dq_product_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return product versions with an untrimmed name, an invalid cost or an end date before the start date."""
    return find_check_failures(
        silver_from_extracts(spark, folder)(PRODUCTS), checks.product_checks()
    )


def dq_product_primary_key(spark: SparkSession, folder: str) -> DataFrame:
    """Return null or duplicate product version ids."""
    return checks.find_duplicate_product_ids(read_extract(spark, folder, PRODUCTS))


def dq_product_name_spaces(spark: SparkSession, folder: str) -> DataFrame:
    """Return product names with leading or trailing spaces."""
    return (
        silver_from_extracts(spark, folder)(PRODUCTS)
        .filter(checks.product_checks()["product_name_spaces"])
        .select("prd_nm")
    )


def dq_product_cost(spark: SparkSession, folder: str) -> DataFrame:
    """Return product costs that are negative or null after cleansing."""
    return (
        silver_from_extracts(spark, folder)(PRODUCTS)
        .filter(checks.product_checks()["product_cost"])
        .select("prd_cost")
    )


def dq_product_date_range(spark: SparkSession, folder: str) -> DataFrame:
    """Return product versions that end before they start because another version has the same start date."""
    return silver_from_extracts(spark, folder)(PRODUCTS).filter(
        checks.product_checks()["product_date_range"]
    )


def dq_product_line_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct product lines after cleansing."""
    return distinct_values(silver_from_extracts(spark, folder)(PRODUCTS), "prd_line")


def dq_sales_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines with out-of-order dates, null keys or outlier measures."""
    return find_check_failures(
        silver_from_extracts(spark, folder)(SALES), checks.sales_checks()
    )


def dq_sales_date_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines with a ship date or due date before the order date."""
    return filter_violations(
        silver_from_extracts(spark, folder)(SALES),
        checks.sales_checks()["sales_date_order"],
    )


def dq_sales_required_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines with a null order number, product key or customer id."""
    return silver_from_extracts(spark, folder)(SALES).filter(
        checks.sales_checks()["sales_required_keys"]
    )


def dq_sales_outliers(spark: SparkSession, folder: str) -> DataFrame:
    """Return order lines whose quantity or price exceeds the fixed thresholds."""
    return silver_from_extracts(spark, folder)(SALES).filter(
        checks.sales_checks()["sales_outliers"]
    )


def dq_sales_due_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw due dates that are malformed or outside the accepted range."""
    return checks.find_invalid_due_dates(read_extract(spark, folder, SALES))


def dq_sales_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Return each inconsistent (amount, quantity, price) combination with its repair, sorted by the repaired values."""
    return checks.find_inconsistent_measures(
        read_extract(spark, folder, SALES)
    ).orderBy(*SALES_MEASURE_COLUMNS)


def dq_sales_duplicate_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Return (order, product) pairs that appear on multiple order lines."""
    return checks.find_duplicate_order_lines(read_extract(spark, folder, SALES))


def dq_demographic_rows(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return demographic rows with a null or blank id, an unexpected gender or an age over 100."""
    demographics = checks.with_age(
        silver_from_extracts(spark, folder, today)(DEMOGRAPHICS), today
    )
    return find_check_failures(demographics, checks.demographic_checks(today))


def dq_customer_id_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Return duplicate customer ids in the cleansed demographics."""
    return checks.repeated_customers(silver_from_extracts(spark, folder)(DEMOGRAPHICS))


def dq_customer_id_null(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return demographic rows with a null id."""
    return silver_from_extracts(spark, folder, today)(DEMOGRAPHICS).filter(
        checks.demographic_checks(today)["customer_id_null"]
    )


def dq_customer_id_blank(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return demographic rows whose id is empty or all spaces."""
    return silver_from_extracts(spark, folder, today)(DEMOGRAPHICS).filter(
        checks.demographic_checks(today)["customer_id_blank"]
    )


def dq_customer_age(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Return customers who reach an age over 100 this year."""
    demographics = checks.with_age(
        silver_from_extracts(spark, folder, today)(DEMOGRAPHICS), today
    )
    return demographics.filter(checks.demographic_checks(today)["customer_age"]).drop(
        "gen"
    )


def dq_birthdate_range(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return distinct birthdates that pass cleansing but are still implausible."""
    return checks.find_implausible_birthdates(
        silver_from_extracts(spark, folder, today)(DEMOGRAPHICS), today
    )


def dq_gender_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct genders in the cleansed demographics."""
    return distinct_values(silver_from_extracts(spark, folder)(DEMOGRAPHICS), "gen")


def _check_both_layers(
    spark: SparkSession,
    folder: str,
    table: str,
    check: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    layers = {
        "bronze": extracts(spark, folder),
        "silver": silver_from_extracts(spark, folder),
    }
    return union_by_name(
        check(tables(table)).select(F.lit(name).alias("layer"), "*")
        for name, tables in layers.items()
    )


def dq_gender_accepted(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Return demographic rows with an unexpected gender, by layer. Cleansing should leave none in silver."""
    has_unexpected_gender = checks.demographic_checks(today)["gender_accepted"]
    return _check_both_layers(
        spark, folder, DEMOGRAPHICS, lambda df: df.filter(has_unexpected_gender)
    )


def dq_location_rows(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw location rows with a missing customer id or country."""
    return find_check_failures(
        read_extract(spark, folder, LOCATIONS), checks.location_checks()
    )


def dq_location_id_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw location rows with a missing customer id."""
    return read_extract(spark, folder, LOCATIONS).filter(
        checks.location_checks()["location_id_missing"]
    )


def dq_country_missing(spark: SparkSession, folder: str) -> DataFrame:
    """Return raw location rows with a missing country."""
    return read_extract(spark, folder, LOCATIONS).filter(
        checks.location_checks()["country_missing"]
    )


def dq_location_id_separator(spark: SparkSession, folder: str) -> DataFrame:
    """Return distinct location ids that contain a dash, by layer. Cleansing should leave none in silver."""
    return _check_both_layers(spark, folder, LOCATIONS, checks.ids_with_separator)


def dq_country_values(spark: SparkSession, folder: str) -> DataFrame:
    """Return the distinct countries after cleansing."""
    return distinct_values(silver_from_extracts(spark, folder)(LOCATIONS), "cntry")


def dq_value_lists(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Return distinct product lines, genders and countries after cleansing, plus any remaining suspect birthdates and ids."""
    return checks.value_lists(silver_from_extracts(spark, folder, today), today)


def dq_fact_orphans(spark: SparkSession, folder: str) -> DataFrame:
    """Return business keys in sales that match no dimension row, with the affected revenue."""
    return integrity.find_orphan_keys(silver_from_extracts(spark, folder))


def dq_dimension_fanout(spark: SparkSession, folder: str) -> DataFrame:
    """Return business keys with multiple dimension rows, and how much they inflate the fact table."""
    return integrity.find_dimension_fanout(silver_from_extracts(spark, folder))


def dq_source_agreement(spark: SparkSession, folder: str) -> DataFrame:
    """Return customers that are missing, duplicated or have conflicting genders across the CRM and the ERP."""
    return integrity.find_source_mismatches(silver_from_extracts(spark, folder))


def dq_category_gaps(spark: SparkSession, folder: str) -> DataFrame:
    """Return category ids that are missing, duplicated or unused in the lookup, with their current product counts."""
    return integrity.find_category_gaps(silver_from_extracts(spark, folder))


def dq_price_outliers(spark: SparkSession, folder: str, factor: int = 3) -> DataFrame:
    """Return order lines priced far from their product's median, catching outliers that the fixed thresholds miss."""
    return distributions.find_price_outliers(
        silver_from_extracts(spark, folder)(SALES), factor
    )


def dq_delivery_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Measure distribution drift in amounts, quantities and prices between stored and incoming sales."""
    raw = extracts(spark, folder)
    return distributions.compute_distribution_drift(
        raw(SALES), raw(SALES_DELIVERIES), SALES_MEASURE_COLUMNS
    )


def layer_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile monthly sales row counts and amounts across the bronze, silver and gold layers."""
    fact = star_from_extracts(spark, folder, numbered=[]).sales()
    return reconciliation.reconcile_layers(read_extract(spark, folder, SALES), fact)


def cleansing_impact(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Count the rows that each cleansing rule drops or changes."""
    return reconciliation.measure_rule_impact(extracts(spark, folder), today)


def code_mappings(spark: SparkSession, folder: str, today: date = TODAY) -> DataFrame:
    """Return each raw code with its mapped label and row count, to reveal new codes that default to 'n/a'."""
    return reconciliation.count_code_mappings(extracts(spark, folder), today)


def profile_raw_columns(spark: SparkSession, folder: str) -> DataFrame:
    """Return the null count, distinct count, range and most frequent value of every raw column."""
    return profiling.profile_columns(
        {name: read_extract(spark, folder, name) for name in RAW_SCHEMAS}
    )


def profile_key_formats(spark: SparkSession, folder: str) -> DataFrame:
    """Profile raw join key formats to reveal the prefixes, separators and padding that break joins."""
    return profiling.key_formats(extracts(spark, folder))


def approx_heavy_keys(
    spark: SparkSession, folder: str, share: float = 0.01
) -> DataFrame:
    """Estimate the heavy-hitter customers and products in the order lines, such as catch-all accounts."""
    key_columns = {"customer": "customer_id", "product": "product_number"}
    return estimates.estimate_heavy_hitters(
        order_lines_from_extracts(spark, folder), key_columns, share
    )


def approx_key_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate join key overlap for the star schema's four large joins without running them."""
    return estimates.estimate_key_overlap(silver_from_extracts(spark, folder))
