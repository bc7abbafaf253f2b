"""Referential integrity and key uniqueness checks for the source tables and the star schema."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.measures import total
from starmill.functions.text import fold
from starmill.operators.columns import drop_null_keys, union_by_name
from starmill.operators.history import filter_current_rows
from starmill.operators.joins import lookup_dimensions
from starmill.plans.facts import to_order_lines
from starmill.plans.gold import Star, integrate_customers, integrate_products
from starmill.quality.checks import sales_checks
from starmill.quality.rules import failed_check_names
from starmill.runtime import run_in_parallel, materialize
from starmill.sources.extracts import Tables
from starmill.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)


def get_customer_keys(customers: DataFrame) -> DataFrame:
    """Return the distinct customer ids as ``business_key``."""
    return customers.selectExpr("cst_id AS business_key").distinct()


def get_current_product_keys(products: DataFrame) -> DataFrame:
    """Return the distinct normalized product numbers of current products as ``business_key``."""
    return (
        filter_current_rows(products, "prd_end_dt")
        .select(fold("prd_key").alias("business_key"))
        .distinct()
    )


def _aggregate_sales_by_key(order_lines: DataFrame, key: str) -> DataFrame:
    """Pre-aggregate sales by key, so a skewed customer or product key is a single row in any later join."""
    return order_lines.groupBy(F.col(key).alias("business_key")).agg(
        F.count("*").alias("line_count"),
        total("sales_amount").alias("sales_amount"),
        F.min("order_date").alias("first_order_date"),
        F.max("order_date").alias("last_order_date"),
    )


def _find_unmatched_keys(keys: DataFrame, reference_keys: DataFrame) -> DataFrame:
    """Return the aggregated rows whose ``business_key`` is null or missing from ``reference_keys``."""
    # Avoid an anti join: Spark would push it below the aggregation, then shuffle and sort every order line by key.
    joined = keys.join(
        reference_keys.withColumn("_known", F.lit(True)), "business_key", "left"
    )
    return joined.filter(F.isnull("_known")).drop("_known")


def _union_dimension_findings(**findings: DataFrame) -> DataFrame:
    return union_by_name(
        df.select(F.lit(dimension).alias("dimension"), "*").withColumn(
            "business_key", df[0].cast("string")
        )
        for dimension, df in findings.items()
    )


def find_orphan_keys(silver: Tables) -> DataFrame:
    """Return customer and product keys on order lines that match no dimension row, with the affected sales."""
    order_lines = to_order_lines(silver(SALES))
    return _union_dimension_findings(
        customer=_find_unmatched_keys(
            _aggregate_sales_by_key(order_lines, "customer_id"),
            get_customer_keys(silver(CUSTOMERS)),
        ),
        product=_find_unmatched_keys(
            _aggregate_sales_by_key(order_lines, "product_number"),
            get_current_product_keys(silver(PRODUCTS)),
        ),
    )


def find_dimension_fanout(silver: Tables) -> DataFrame:
    """Return business keys with multiple dimension rows, and the extra rows and revenue they add to the fact table."""
    order_lines = to_order_lines(silver(SALES))

    def compute_fanout(
        dimension: DataFrame, dimension_key: Column, fact_key: str
    ) -> DataFrame:
        key_counts = dimension.groupBy(dimension_key.alias("business_key")).agg(
            F.count("*").alias("dimension_rows")
        )
        duplicate_keys = key_counts.filter(
            "business_key IS NOT NULL AND dimension_rows > 1"
        )
        return duplicate_keys.join(
            _aggregate_sales_by_key(order_lines, fact_key), "business_key", "left"
        ).selectExpr(
            "business_key",
            "dimension_rows",
            "zeroifnull(line_count) AS line_count",
            "zeroifnull(line_count) * (dimension_rows - 1) AS extra_rows",
            "zeroifnull(sales_amount) * (dimension_rows - 1) AS extra_amount",
        )

    return _union_dimension_findings(
        customer=compute_fanout(
            integrate_customers(silver), F.col("customer_id"), "customer_id"
        ),
        product=compute_fanout(
            integrate_products(silver), fold("product_number"), "product_number"
        ),
    )


def find_source_mismatches(silver: Tables) -> DataFrame:
    """Return customer numbers that are missing or duplicated in the CRM or either ERP table, or have conflicting genders."""
    sources = {
        "crm_rows": silver(CUSTOMERS).selectExpr(
            "cst_key AS number", "cst_gndr AS gender"
        ),
        "demographic_rows": silver(DEMOGRAPHICS).selectExpr(
            "cid AS number", "gen AS gender"
        ),
        "location_rows": silver(LOCATIONS).selectExpr("cid AS number"),
    }
    combined = union_by_name(
        df.withColumn(name, F.lit(True)) for name, df in sources.items()
    )
    has_gender_conflict = F.expr(
        "count_if(gender = 'Female') > 0 AND count_if(gender = 'Male') > 0"
    )
    return (
        combined.filter(fold("number") != "")
        .groupBy(fold("number").alias("customer_number"))
        .agg(
            *[F.count(name).alias(name) for name in sources],
            has_gender_conflict.alias("gender_conflict"),
        )
        .filter(" OR ".join(["gender_conflict", *[f"{name} <> 1" for name in sources]]))
    )


def find_category_gaps(silver: Tables) -> DataFrame:
    """Return category ids that are 'missing' from the lookup, 'repeated' in it, or 'unused' by current products."""
    products = filter_current_rows(silver(PRODUCTS), "prd_end_dt").selectExpr(
        "cat_id AS id", "true AS product"
    )
    combined = drop_null_keys(
        union_by_name(
            [products, silver(CATEGORIES).selectExpr("id", "true AS listed")]
        ),
        "id",
    )
    lookup_rows = F.col("lookup_rows")
    return (
        combined.groupBy(fold("id").alias("category_id"))
        .agg(
            F.count("product").alias("product_count"),
            F.count("listed").alias("lookup_rows"),
        )
        .filter("lookup_rows <> 1 OR product_count = 0")
        .withColumn(
            "finding",
            F.when(lookup_rows == 0, "missing")
            .when(lookup_rows > 1, "repeated")
            .otherwise("unused"),
        )
    )


def check_star_integrity(star: Star) -> DataFrame:
    """Run four checks per dimension and return each check's violation count and pass/fail status.

    In the dimension, surrogate keys must be non-null and unique ('key_unique'), and business keys must be unique
    ('listed_once'). Every fact row needs a non-null foreign key ('key_present') that exists in the dimension ('key_known').
    """
    fact = star.sales()

    def check_dimension(
        name: str, dimension: DataFrame, business_key: Column
    ) -> DataFrame:
        key = f"{name}_key"
        combined = union_by_name(
            [
                dimension.selectExpr(key, "true AS listed"),
                fact.selectExpr(key, "true AS sold"),
            ]
        )
        key_counts = combined.groupBy(key).agg(
            F.count("listed").alias("listed"), F.count("sold").alias("sold")
        )
        is_null_key = F.isnull(key)
        dim_count = F.col("listed")
        fact_count = F.col("sold")
        key_violations = key_counts.agg(
            total(
                F.when(is_null_key, dim_count).when(dim_count > 1, dim_count - 1)
            ).alias(f"{key}_unique"),
            total(F.when(is_null_key, fact_count)).alias(f"{key}_present"),
            total(F.when(~is_null_key & (dim_count == 0), fact_count)).alias(
                f"{key}_known"
            ),
        )
        duplicates = dimension.agg(
            (F.count(business_key) - F.count_distinct(business_key)).alias(
                f"{name}_listed_once"
            )
        )
        return union_by_name(
            df.unpivot([], df.columns, "check_name", "row_count")
            for df in (key_violations, duplicates)
        )

    customer_results = check_dimension("customer", star.customers, F.col("customer_id"))
    product_results = check_dimension("product", star.products, fold("product_number"))
    return union_by_name([customer_results, product_results]).withColumn(
        "passed", F.col("row_count") == 0
    )


def with_rejection_reasons(
    sales: DataFrame, customers: DataFrame, products: DataFrame
) -> DataFrame:
    """Add ``reasons``, listing the row-level and referential integrity checks that each cleansed order line fails.

    Each distinct key is validated once, and order lines are joined only to the orphan keys.
    """
    order_lines = sales.withColumn("product", fold("sls_prd_key"))
    key_checks = {
        "unknown_customer": ("sls_cust_id", get_customer_keys(customers)),
        "unknown_product": ("product", get_current_product_keys(products)),
    }

    def find_orphans(check: str) -> DataFrame:
        key, reference_keys = key_checks[check]
        sales_keys = (
            drop_null_keys(order_lines, key)
            .selectExpr(f"{key} AS business_key")
            .distinct()
        )
        return materialize(
            _find_unmatched_keys(sales_keys, reference_keys).selectExpr(
                f"business_key AS {key}", f"true AS {check}"
            )
        )

    orphan_keys = run_in_parallel(
        sales.sparkSession, *[partial(find_orphans, check) for check in key_checks]
    )
    flagged = lookup_dimensions(order_lines, *orphan_keys)
    checks = {**sales_checks(), **{check: F.isnotnull(check) for check in key_checks}}
    return flagged.select(*sales.columns, failed_check_names(checks).alias("reasons"))
