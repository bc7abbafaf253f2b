"""Reconciliation of row counts and amounts across the raw, silver and gold layers."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import truncate_to_month
from starmill.functions.measures import is_distinct_from, total
from starmill.operators.columns import union_by_name
from starmill.plans.silver import (
    cleanse_products,
    customer_rules,
    demographic_rules,
    location_rules,
    product_rules,
    sales_rules,
)
from starmill.sources.extracts import Tables
from starmill.sources.schemas import CUSTOMERS, DEMOGRAPHICS, LOCATIONS, PRODUCTS, SALES


def reconcile_layers(raw_sales: DataFrame, fact_sales: DataFrame) -> DataFrame:
    """Compare row counts and amounts per order month across raw sales, cleansed sales and the fact table."""
    rules = sales_rules()
    source_totals = raw_sales.groupBy(
        truncate_to_month(rules["sls_order_dt"]).alias("order_month")
    ).agg(
        F.count("*").alias("raw_rows"),
        F.sum("sls_sales").alias("raw_amount"),
        F.count_if(is_distinct_from("sls_sales", rules["sls_sales"])).alias(
            "repaired_rows"
        ),
        F.sum(rules["sls_sales"]).alias("silver_amount"),
    )
    gold_totals = fact_sales.groupBy(
        truncate_to_month("order_date").alias("order_month")
    ).agg(F.count("*").alias("gold_rows"), F.sum("sales_amount").alias("gold_amount"))
    combined = union_by_name([source_totals, gold_totals])
    return combined.groupBy("order_month").agg(
        *[total(name).alias(name) for name in combined.columns[1:]]
    )


def count_code_mappings(raw: Tables, today: date) -> DataFrame:
    """Return each distinct source code value, unnormalized, with its mapped label and row count."""
    code_columns = [
        (CUSTOMERS, "cst_marital_status", customer_rules()),
        (CUSTOMERS, "cst_gndr", customer_rules()),
        (PRODUCTS, "prd_line", product_rules()),
        (DEMOGRAPHICS, "gen", demographic_rules(today)),
        (LOCATIONS, "cntry", location_rules()),
    ]
    output_columns = ("table_name", "column_name", "code", "label", "row_count")
    return union_by_name(
        raw(table)
        .groupBy(col)
        .count()
        .select(F.lit(table), F.lit(col), col, rules[col], "count")
        .toDF(*output_columns)
        for table, col, rules in code_columns
    )


def measure_rule_impact(raw: Tables, today: date) -> DataFrame:
    """Count the rows dropped or changed by each cleansing rule, scanning each table once."""

    def aggregate_impact(table_name: str, df: DataFrame, **counts: Column) -> DataFrame:
        totals = df.agg(
            F.count("*").alias("rows_read"),
            *[count.alias(rule) for rule, count in counts.items()]
        )
        by_rule = totals.unpivot(
            "rows_read", list(counts), "rule_name", "rows_affected"
        )
        return by_rule.select(
            "rule_name",
            F.lit(table_name).alias("table_name"),
            "rows_read",
            "rows_affected",
        )

    def count_changed(rules: dict[str, Column], column: str) -> Column:
        return F.count_if(is_distinct_from(column, rules[column]))

    def count_nulled(rules: dict[str, Column], column: str) -> Column:
        return F.count(column) - F.count(rules[column])

    sales = sales_rules()
    demographics = demographic_rules(today)
    locations = location_rules()
    products_df = cleanse_products(
        raw(PRODUCTS).selectExpr(
            "*", "prd_cost AS raw_cost", "date(prd_end_dt) AS raw_end"
        )
    )
    return union_by_name(
        [
            aggregate_impact(
                CUSTOMERS,
                raw(CUSTOMERS),
                null_id_dropped=F.count_if(F.isnull("cst_id")),
                superseded_dropped=F.count("cst_id") - F.count_distinct("cst_id"),
            ),
            aggregate_impact(
                PRODUCTS,
                products_df,
                cost_defaulted=F.count_if(is_distinct_from("raw_cost", "prd_cost")),
                end_date_changed=F.count_if(is_distinct_from("raw_end", "prd_end_dt")),
            ),
            aggregate_impact(
                SALES,
                raw(SALES),
                order_date_nulled=count_nulled(sales, "sls_order_dt"),
                ship_date_nulled=count_nulled(sales, "sls_ship_dt"),
                due_date_nulled=count_nulled(sales, "sls_due_dt"),
                amount_changed=count_changed(sales, "sls_sales"),
                price_changed=count_changed(sales, "sls_price"),
            ),
            aggregate_impact(
                DEMOGRAPHICS,
                raw(DEMOGRAPHICS),
                prefix_removed=count_changed(demographics, "cid"),
                birthdate_nulled=count_nulled(demographics, "bdate"),
            ),
            aggregate_impact(
                LOCATIONS,
                raw(LOCATIONS),
                country_changed=count_changed(locations, "cntry"),
            ),
        ]
    )
