"""The star schema (gold layer): a customer dimension, a product dimension and the sales fact table."""

from collections.abc import Callable, Collection
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.text import fold, coalesce_known
from starmill.operators.columns import rename, union_by_name
from starmill.operators.history import filter_current_rows
from starmill.operators.joins import lookup, lookup_dimensions, lookup_each
from starmill.operators.ordering import add_row_numbers
from starmill.operators.sieve import split_by_bloom_filter
from starmill.plans.facts import to_order_lines
from starmill.runtime import run_in_parallel, materialize
from starmill.sizing import fits_broadcast
from starmill.sources.extracts import Tables
from starmill.sources.schemas import (
    CATEGORIES,
    CUSTOMERS,
    DEMOGRAPHICS,
    LOCATIONS,
    PRODUCTS,
    SALES,
)

# Mappings from silver column names to business names, in output column order.
CUSTOMER_COLUMN_MAP = {
    "cst_id": "customer_id",
    "cst_key": "customer_number",
    "cst_firstname": "first_name",
    "cst_lastname": "last_name",
    "cntry": "country",
    "cst_marital_status": "marital_status",
    "cst_gndr": "gender",
    "bdate": "birthdate",
    "cst_create_date": "create_date",
}
PRODUCT_COLUMN_MAP = {
    "prd_id": "product_id",
    "prd_key": "product_number",
    "prd_nm": "product_name",
    "cat_id": "category_id",
    "cat": "category",
    "subcat": "subcategory",
    "maintenance": "maintenance",
    "prd_cost": "product_cost",
    "prd_line": "product_line",
    "prd_start_dt": "start_date",
}
FACT_COLUMN_MAP = {
    "sls_ord_num": "order_number",
    "product_key": "product_key",
    "customer_key": "customer_key",
    "sls_order_dt": "order_date",
    "sls_ship_dt": "shipping_date",
    "sls_due_dt": "due_date",
    "sls_sales": "sales_amount",
    "sls_quantity": "quantity",
    "sls_price": "price",
}

SURROGATE_KEYS = ("customer_key", "product_key")

#: Rows for the same customer differ only in ERP attributes, so these columns define a total order.
CUSTOMER_KEY_ORDER = ("customer_id", "country", "gender", "birthdate")
PRODUCT_KEY_ORDER = tuple(
    dict.fromkeys(["start_date", "product_number", *PRODUCT_COLUMN_MAP.values()])
)


def integrate_customers(silver: Tables) -> DataFrame:
    """Join CRM customers to ERP attributes, without surrogate keys. The CRM gender takes precedence when known."""
    joined = lookup_each(
        silver(CUSTOMERS).withColumn("number", fold("cst_key")),
        silver(DEMOGRAPHICS).select(fold("cid").alias("number"), "bdate", "gen"),
        silver(LOCATIONS).select(fold("cid").alias("number"), "cntry"),
    )
    return rename(
        joined.withColumn("cst_gndr", coalesce_known("cst_gndr", "gen")),
        CUSTOMER_COLUMN_MAP,
    )


def integrate_products(silver: Tables) -> DataFrame:
    """Join current product versions to their categories, without surrogate keys."""
    current_products = filter_current_rows(silver(PRODUCTS), "prd_end_dt").withColumn(
        "id", fold("cat_id")
    )
    categories = silver(CATEGORIES).select(
        fold("id").alias("id"), "cat", "subcat", "maintenance"
    )
    return rename(lookup(current_products, categories, "id"), PRODUCT_COLUMN_MAP)


def dim_customers(silver: Tables) -> DataFrame:
    """Build the customer dimension, keyed from 1 in ID order. A customer listed twice in the ERP gets two rows."""
    return add_row_numbers(
        integrate_customers(silver), CUSTOMER_KEY_ORDER, "customer_key"
    )


def dim_products(silver: Tables) -> DataFrame:
    """Build the dimension of current products, keyed from 1 in order of start date and product number."""
    return add_row_numbers(integrate_products(silver), PRODUCT_KEY_ORDER, "product_key")


def _existing_columns(df: DataFrame, names: tuple[str, ...]) -> list[str]:
    return [name for name in names if name in df.columns]


def fact_sales(
    sales: DataFrame,
    customers: DataFrame,
    products: DataFrame,
    *attributes: str,
    regroup: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Replace the business keys of cleansed order lines with the dimensions' surrogate keys.

    Unmatched lines are kept with a null key. ``attributes`` lists extra columns to include from the lines
    or either dimension. ``regroup`` is applied to the cleansed lines that had to be shuffled.
    """
    joined = lookup_dimensions(
        sales.withColumn("product", fold("sls_prd_key")),
        products.select(
            fold("product_number").alias("product"),
            "product_key",
            *_existing_columns(products, attributes),
        ),
        customers.selectExpr(
            "customer_id AS sls_cust_id",
            "customer_key",
            *_existing_columns(customers, attributes),
        ),
        regroup=regroup,
    )
    return rename(joined, {**FACT_COLUMN_MAP, **{name: name for name in attributes}})


@dataclass(frozen=True)
class Star:
    """The two dimensions and their order lines, which are either the persisted fact table or silver sales rows."""

    customers: DataFrame
    products: DataFrame
    lines: DataFrame

    def sales(self, *attributes: str) -> DataFrame:
        """Return the fact rows with the given dimension attributes appended, joining each dimension at most once."""
        if "customer_key" not in self.lines.columns:
            return fact_sales(self.lines, self.customers, self.products, *attributes)
        dimensions = {"product_key": self.products, "customer_key": self.customers}
        lookup_tables = [
            df.select(key, *columns)
            for key, df in dimensions.items()
            if (columns := _existing_columns(df, attributes))
        ]
        return lookup_dimensions(self.lines, *lookup_tables).select(
            *self.lines.columns, *attributes
        )

    def unjoined(self) -> "Star":
        """Return the three tables with ``customer`` and ``product`` join keys and normalized order numbers.

        A report can pre-aggregate the lines by join key and weight the sums by the counts from ``dimension_rows``.
        This gives the same results as the fact table without a line-level join.
        """
        if "customer_key" in self.lines.columns:
            lines = self.lines.withColumn("order_number", fold("order_number"))
            customer_join_key = F.col("customer_key")
            product_join_key = F.col("product_key")
        else:
            lines = to_order_lines(self.lines)
            customer_join_key = F.col("customer_id")
            product_join_key = fold("product_number")
        return Star(
            self.customers.withColumn("customer", customer_join_key),
            self.products.withColumn("product", product_join_key),
            lines.withColumns(
                {"customer": customer_join_key, "product": product_join_key}
            ),
        )


def dimension_rows(
    df: DataFrame, dimension: DataFrame, join_key: str, copies_only: bool = False
) -> DataFrame:
    """Add ``matches``, the number of ``dimension`` rows per ``join_key``, and ``copies``, the resulting fact row count.

    ``copies`` is 1 unless the key is duplicated in the dimension, so ``copies_only`` looks up only duplicate keys
    and omits ``matches``. If even those are too large to broadcast, a Bloom filter limits the shuffle to
    rows that may match them.
    """
    match_counts = dimension.groupBy(join_key).agg(F.count("*").alias("matches"))
    unmatched_dfs = []
    if copies_only:
        match_counts = materialize(match_counts.filter("matches > 1"))
        if not fits_broadcast(match_counts):
            df, *unmatched_dfs = split_by_bloom_filter(df, match_counts, [join_key])
    with_counts = union_by_name([lookup(df, match_counts, join_key), *unmatched_dfs])
    with_counts = with_counts.withColumns(
        {"matches": F.zeroifnull("matches"), "copies": F.greatest("matches", F.lit(1))}
    )
    return with_counts.drop("matches") if copies_only else with_counts


def _with_unique_key(df: DataFrame, key_col: str) -> DataFrame:
    return materialize(df.select(F.monotonically_increasing_id().alias(key_col), "*"))


def derive_star(silver: Tables, numbered: Collection[str] = SURROGATE_KEYS) -> Star:
    """Build both dimensions in parallel and leave the fact table as a lazy plan over them.

    Sequential surrogate keys require a sort. A key used only for joins or counts can be omitted from
    ``numbered``, in which case it is unique but not sequential.
    """

    def build_customers() -> DataFrame:
        if "customer_key" in numbered:
            return dim_customers(silver)
        return _with_unique_key(integrate_customers(silver), "customer_key")

    def build_products() -> DataFrame:
        if "product_key" in numbered:
            return dim_products(silver)
        return _with_unique_key(integrate_products(silver), "product_key")

    sales = silver(SALES)
    return Star(
        *run_in_parallel(sales.sparkSession, build_customers, build_products), sales
    )
