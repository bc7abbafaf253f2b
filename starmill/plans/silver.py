"""The cleansed (silver) layer: one transform per source table."""

from datetime import date
from functools import cache, partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import (
    date_from_int,
    looks_like_date,
    nullify_out_of_range,
)
from starmill.functions.measures import repair_amount, repair_overflows, repair_price
from starmill.functions.text import (
    decode,
    fold,
    extract_key_part,
    remove_text,
    standardize,
    strip_prefix,
)
from starmill.operators.columns import drop_null_keys
from starmill.operators.history import close_intervals, keep_latest
from starmill.sources.extracts import Tables
from starmill.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    RAW_SCHEMAS,
    SALES,
)

# Mappings from source system codes to warehouse labels.
MARITAL_STATUSES = {"S": "Single", "M": "Married"}
CRM_GENDERS = {"F": "Female", "M": "Male"}
ERP_GENDERS = {"F": "Female", "FEMALE": "Female", "M": "Male", "MALE": "Male"}
PRODUCT_LINES = {"M": "Mountain", "R": "Road", "S": "Other Sales", "T": "Touring"}
COUNTRIES = {"DE": "Germany", "US": "United States", "USA": "United States"}

# The prefix and separator that the ERP adds to customer numbers, and the earliest valid birthdate.
DEMOGRAPHIC_ID_PREFIX = "NAS"
LOCATION_ID_SEPARATOR = "-"
EARLIEST_BIRTHDATE = date(1900, 1, 1)

SALES_DATE_COLUMNS = ("sls_order_dt", "sls_ship_dt", "sls_due_dt")
SALES_MEASURE_COLUMNS = ("sls_sales", "sls_quantity", "sls_price")

#: Maps each cleansed column name to a row-level expression over the raw table.
Rules = dict[str, Column]


def customer_rules() -> Rules:
    """Return the customer cleansing rules. The customer number is left unchanged; joins normalize it."""
    return {
        "cst_firstname": F.trim("cst_firstname"),
        "cst_lastname": F.trim("cst_lastname"),
        "cst_marital_status": decode("cst_marital_status", MARITAL_STATUSES),
        "cst_gndr": decode("cst_gndr", CRM_GENDERS),
    }


def product_rules() -> Rules:
    """Return the product cleansing rules. A raw key is the category (characters 1-5), a dash and the product number."""
    return {
        "cat_id": F.translate(extract_key_part("prd_key", 1, 5), "-", "_"),
        "prd_key": extract_key_part("prd_key", 7),
        "prd_cost": F.zeroifnull("prd_cost"),
        "prd_line": decode("prd_line", PRODUCT_LINES),
        "prd_start_dt": F.to_date("prd_start_dt"),
    }


def sales_rules() -> Rules:
    """Return the sales cleansing rules. Amount and price are repaired assuming that the quantity is correct."""
    measures = [F.col(name) for name in SALES_MEASURE_COLUMNS]
    return {
        **{name: date_from_int(F.col(name)) for name in SALES_DATE_COLUMNS},
        "sls_sales": repair_amount(*measures),
        "sls_price": repair_price(*measures),
    }


def strict_sales_rules() -> Rules:
    """Return ``sales_rules`` that raise on an invalid calendar date or an overflow instead of producing null."""

    def raise_order_error(message: str, *columns: str) -> Column:
        return F.raise_error(
            F.format_string(f"Order %s: {message}", "sls_ord_num", *columns)
        )

    rules = sales_rules()
    for name in SALES_DATE_COLUMNS:
        invalid_date_error = F.when(
            looks_like_date(F.col(name)),
            raise_order_error(f"{name} %d is no real day", name),
        )
        rules[name] = F.coalesce(rules[name], invalid_date_error)
    overflow_error = F.when(
        repair_overflows(*map(F.col, SALES_MEASURE_COLUMNS)),
        raise_order_error("the amount or price exceeds 32 bits"),
    )
    return {**rules, "sls_sales": overflow_error.otherwise(rules["sls_sales"])}


def demographic_rules(today: date) -> Rules:
    """Return the demographics cleansing rules. Birthdates before ``EARLIEST_BIRTHDATE`` or after ``today`` become null."""
    return {
        "cid": strip_prefix("cid", DEMOGRAPHIC_ID_PREFIX),
        "bdate": nullify_out_of_range(F.col("bdate"), EARLIEST_BIRTHDATE, today),
        "gen": decode("gen", ERP_GENDERS),
    }


def location_rules() -> Rules:
    """Return the location cleansing rules. Unmapped countries keep their original spelling."""
    return {
        "cid": remove_text("cid", LOCATION_ID_SEPARATOR),
        "cntry": standardize("cntry", COUNTRIES),
    }


def cleanse_customers(raw: DataFrame) -> DataFrame:
    """Return the latest record per customer, with names trimmed and codes decoded. Rows with a null id are dropped."""
    return keep_latest(
        drop_null_keys(raw, "cst_id"), ["cst_id"], ["cst_create_date"]
    ).withColumns(customer_rules())


def cleanse_products(raw: DataFrame) -> DataFrame:
    """Split the key and recompute the end date of every product version. Extra columns are passed through.

    Source end dates are unreliable, so a version ends the day before the next one with the same raw
    key starts. A product that changed category has two raw keys, and therefore two open versions.
    """
    extra_columns = [
        name for name in raw.columns if name not in RAW_SCHEMAS[PRODUCTS].names
    ]
    versions = close_intervals(raw, fold("prd_key"), "prd_start_dt", "prd_end_dt")
    return versions.withColumns(product_rules()).select(
        "prd_id", "cat_id", *RAW_SCHEMAS[PRODUCTS].names[1:], *extra_columns
    )


def cleanse_sales(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Parse dates and repair amounts and prices on order lines. Extra columns are passed through.

    An invalid calendar date or a repair that overflows 32 bits yields null, or fails the job if ``strict`` is set.
    """
    return raw.withColumns(strict_sales_rules() if strict else sales_rules())


def cleanse_demographics(raw: DataFrame, today: date) -> DataFrame:
    """Strip customer number prefixes, nullify out-of-range birthdates and standardize genders in ERP demographics."""
    return raw.withColumns(demographic_rules(today))


def cleanse_locations(raw: DataFrame) -> DataFrame:
    """Remove customer number separators and standardize country names in ERP locations."""
    return raw.withColumns(location_rules())


def cleanse_categories(raw: DataFrame) -> DataFrame:
    """Select the schema columns of the manually maintained category lookup, leaving values unchanged."""
    return raw.select(*RAW_SCHEMAS[CATEGORIES].names)


def cleanse_tables(raw: Tables, today: date, strict: bool = False) -> Tables:
    """Return the six cleansed tables as lazy plans over the raw tables."""
    transforms = {
        CUSTOMERS: cleanse_customers,
        PRODUCTS: cleanse_products,
        SALES: partial(cleanse_sales, strict=strict),
        DEMOGRAPHICS: partial(cleanse_demographics, today=today),
        LOCATIONS: cleanse_locations,
        CATEGORIES: cleanse_categories,
    }
    return cache(lambda name: transforms[name](raw(name)))
