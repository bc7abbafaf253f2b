"""Post-load data quality checks for products, sales, demographics and locations."""

from datetime import date

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

from starmill.functions.dates import age_in_year, date_literal
from starmill.functions.measures import repair_amount, repair_price, total
from starmill.functions.text import NOT_AVAILABLE, fold
from starmill.operators.columns import union_by_name
from starmill.plans.silver import (
    ERP_GENDERS,
    LOCATION_ID_SEPARATOR,
    SALES_MEASURE_COLUMNS,
)
from starmill.quality import rules
from starmill.quality.rules import RowChecks
from starmill.sources.extracts import Tables
from starmill.sources.schemas import DEMOGRAPHICS, LOCATIONS, PRODUCTS

# Business-defined thresholds beyond which a value is flagged for review.
DUE_DATE_RANGE = (1900_01_01, 2050_01_01)
MAX_QUANTITY = 100_000
MAX_PRICE = 1_000_000
EARLIEST_LIKELY_BIRTHDATE = date(1924, 1, 1)
MAX_AGE = 100


def product_checks() -> RowChecks:
    """Return the row-level checks for cleansed product versions."""
    return {
        "product_name_spaces": rules.is_padded("prd_nm"),
        "product_cost": F.isnull("prd_cost") | (F.col("prd_cost") < 0),
        "product_date_range": rules.is_out_of_order("prd_start_dt", "prd_end_dt"),
    }


def sales_checks() -> RowChecks:
    """Return the row-level checks for cleansed order lines."""
    return {
        "sales_date_order": rules.is_out_of_order(
            "sls_order_dt", "sls_ship_dt", "sls_due_dt"
        ),
        "sales_required_keys": rules.any_null(
            "sls_ord_num", "sls_prd_key", "sls_cust_id"
        ),
        "sales_outliers": (F.col("sls_quantity") > MAX_QUANTITY)
        | (F.col("sls_price") > MAX_PRICE),
    }


def demographic_checks(today: date) -> RowChecks:
    """Return the row-level checks for cleansed demographics."""
    return {
        "customer_id_null": F.isnull("cid"),
        "customer_id_blank": rules.is_blank("cid"),
        "gender_accepted": rules.not_accepted(
            "gen", [*ERP_GENDERS.values(), NOT_AVAILABLE]
        ),
        "customer_age": age_in_year(today.year, "bdate") > MAX_AGE,
    }


def location_checks() -> RowChecks:
    """Return the row-level checks for locations. They run on raw data because cleansing masks missing countries."""
    return {
        "location_id_missing": rules.is_missing("cid"),
        "country_missing": rules.is_missing("cntry"),
    }


def with_age(demographics: DataFrame, today: date) -> DataFrame:
    """Add ``calculated_age``, the age reached this year."""
    return demographics.withColumn("calculated_age", age_in_year(today.year, "bdate"))


def find_duplicate_product_ids(products: DataFrame) -> DataFrame:
    """Return null or duplicate product version ids."""
    return rules.find_duplicate_keys(products, ["prd_id"], flag_null=True)


def find_duplicate_order_lines(sales: DataFrame) -> DataFrame:
    """Return (order, product) pairs that appear on multiple order lines."""
    return rules.find_duplicate_keys(sales, ["sls_ord_num", "sls_prd_key"])


def repeated_customers(demographics: DataFrame) -> DataFrame:
    """Return duplicate customer numbers, which would fan out those customers' sales in a join."""
    return rules.find_duplicate_keys(demographics, ["cid"], size="cnt")


def find_invalid_due_dates(raw_sales: DataFrame) -> DataFrame:
    """Return raw due dates outside ``DUE_DATE_RANGE``, which also catches malformed values. 0 is reported as null."""
    violations = raw_sales.filter(rules.outside("sls_due_dt", *DUE_DATE_RANGE))
    return violations.select(F.nullifzero("sls_due_dt").alias("sls_due_dt"))


def _is_inconsistent() -> Column:
    amount, quantity, price = map(F.col, SALES_MEASURE_COLUMNS)
    is_consistent = (
        (quantity > 0) & (price > 0) & (amount == quantity.cast("long") * price)
    )
    return ~is_consistent.eqNullSafe(True)


def _measure_repair_columns() -> list[Column]:
    amount, quantity, price = measures = [F.col(name) for name in SALES_MEASURE_COLUMNS]
    return [
        amount.alias("old_sls_sales"),
        quantity,
        price.alias("old_sls_price"),
        repair_amount(*measures).alias("sls_sales"),
        repair_price(*measures).alias("sls_price"),
    ]


def find_inconsistent_measures(raw_sales: DataFrame) -> DataFrame:
    """Return each distinct raw (amount, quantity, price) with null, non-positive or inconsistent values, and its repair."""
    return (
        raw_sales.filter(_is_inconsistent())
        .select(*SALES_MEASURE_COLUMNS)
        .distinct()
        .select(_measure_repair_columns())
    )


def find_raw_sales_violations(raw_sales: DataFrame) -> DataFrame:
    """Return the results of ``find_invalid_due_dates`` and ``find_inconsistent_measures`` from a single scan.

    Identical result rows are grouped and counted in ``found_rows``.
    """
    is_out_of_range = rules.outside("sls_due_dt", *DUE_DATE_RANGE)
    conditions = {
        "sales_due_date": is_out_of_range,
        "sales_reconciliation": _is_inconsistent(),
    }
    is_date_check = F.col("check_name") == "sales_due_date"
    due_date = F.when(is_date_check, F.nullifzero("sls_due_dt")).alias("sls_due_dt")
    return (
        rules.find_check_failures(raw_sales, conditions)
        .groupBy(
            "check_name",
            due_date,
            *[
                F.when(~is_date_check, F.col(name)).alias(name)
                for name in SALES_MEASURE_COLUMNS
            ],
        )
        .agg(F.when(is_date_check, F.count("*")).otherwise(1).alias("found_rows"))
        .select("check_name", "found_rows", "sls_due_dt", *_measure_repair_columns())
    )


def find_sales_violations(sales: DataFrame, observation: Observation) -> DataFrame:
    """Return ``sales_checks`` failures and ``find_duplicate_order_lines`` results (on normalized keys) from a single scan.

    Identical result rows are counted in ``found_rows``. ``observation`` records the input row count as ``lines``.
    """
    is_duplicate_check = F.col("check_name") == "sales_duplicate_lines"
    check_names = F.concat_ws(
        ",", F.lit("sales_duplicate_lines"), rules.failed_check_names(sales_checks())
    )
    keys = {
        name: F.when(is_duplicate_check, fold(name)).otherwise(F.col(name))
        for name in ("sls_ord_num", "sls_prd_key")
    }
    return (
        sales.withColumn("check_name", F.explode(F.split(check_names, ",")))
        .withColumns(
            {
                **keys,
                "line": F.when(
                    ~is_duplicate_check, F.struct(*sales.drop(*keys).columns)
                ),
            }
        )
        .groupBy("check_name", *keys, "line")
        .count()
        .observe(
            observation,
            total(F.when(is_duplicate_check, F.col("count"))).alias("lines"),
        )
        .filter(~is_duplicate_check | (F.col("count") > 1))
        .select(
            "check_name",
            F.when(is_duplicate_check, 1).otherwise(F.col("count")).alias("found_rows"),
            *keys,
            "line.*",
            F.when(is_duplicate_check, F.col("count")).alias("duplicate_count"),
        )
    )


def find_implausible_birthdates(demographics: DataFrame, today: date) -> DataFrame:
    """Return distinct birthdates before ``EARLIEST_LIKELY_BIRTHDATE`` or after ``today``."""
    is_out_of_range = rules.outside(
        "bdate", date_literal(EARLIEST_LIKELY_BIRTHDATE), date_literal(today)
    )
    return rules.distinct_values(demographics.filter(is_out_of_range), "bdate")


def ids_with_separator(locations: DataFrame) -> DataFrame:
    """Return distinct location ids that contain the separator and so cannot match a customer number."""
    return rules.distinct_values(
        locations.filter(F.col("cid").contains(LOCATION_ID_SEPARATOR)), "cid"
    )


VALUE_LIST_CHECKS = (
    "product_line_values",
    "gender_values",
    "birthdate_range",
    "country_values",
    "location_id_separator",
)


def value_lists(silver: Tables, today: date) -> DataFrame:
    """Return the distinct values found by each check in ``VALUE_LIST_CHECKS``, as (check_name, found_value)."""
    check_results = (
        rules.distinct_values(silver(PRODUCTS), "prd_line"),
        rules.distinct_values(silver(DEMOGRAPHICS), "gen"),
        find_implausible_birthdates(silver(DEMOGRAPHICS), today),
        rules.distinct_values(silver(LOCATIONS), "cntry"),
        ids_with_separator(silver(LOCATIONS)),
    )
    return union_by_name(
        df.select(
            F.lit(name).alias("check_name"), df[0].cast("string").alias("found_value")
        )
        for name, df in zip(VALUE_LIST_CHECKS, check_results, strict=True)
    )
