"""The SCD Type 2 customer dimension, which keeps every version of a customer."""

from pyspark.sql import DataFrame

from starmill.operators.columns import rename, drop_null_keys, union_by_name
from starmill.operators.history import keep_latest, build_scd2_versions
from starmill.operators.joins import lookup_as_of
from starmill.plans.facts import HISTORICAL_LINE_COLUMN_MAP
from starmill.plans.gold import CUSTOMER_COLUMN_MAP
from starmill.plans.silver import customer_rules

TRACKED_COLUMNS = (
    "customer_number",
    "first_name",
    "last_name",
    "marital_status",
    "gender",
)


def build_customer_versions(raw: DataFrame, deliveries: DataFrame) -> DataFrame:
    """Build numbered customer versions with validity intervals from raw records and later deliveries.

    Keeps the latest delivered record per customer and day. Records with no customer ID or date are dropped,
    since they cannot be placed in the history.
    """
    records = drop_null_keys(
        union_by_name([raw, deliveries]), "cst_id", "cst_create_date"
    )
    latest_per_day = keep_latest(
        records, ["cst_id", "cst_create_date"], ["delivered_at"]
    )
    cleansed = latest_per_day.withColumns(customer_rules()).withColumnsRenamed(
        CUSTOMER_COLUMN_MAP
    )
    return build_scd2_versions(cleansed, "customer_id", "create_date", TRACKED_COLUMNS)


def join_customer_versions(sales: DataFrame, versions: DataFrame) -> DataFrame:
    """Return one row per cleansed order line with the customer version effective on its order date, if any.

    ``versions`` is the output of ``build_customer_versions``.
    """
    lines = rename(sales, HISTORICAL_LINE_COLUMN_MAP)
    joined = lookup_as_of(
        lines, versions, "customer_id", "order_date", "valid_from", "valid_to"
    )
    return joined.select(*lines.columns, "version_no", *TRACKED_COLUMNS, "valid_from")
