"""Validation and quarantine of delivered rows before they are merged into a cleansed table."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.measures import total
from starmill.operators.columns import union_by_name
from starmill.runtime import run_in_parallel
from starmill.sources.extracts import Tables
from starmill.sources.schemas import DELIVERY_KEYS, TEXT_WIDTH
from starmill.sources.tables import Layer, Table

DELIVERY_LEDGER = "delivery_ledger"


def append_missing(table: Table, df: DataFrame) -> None:
    """Append the rows that are not already in ``table``, so that replaying a delivery is idempotent.

    Duplicate rows within a single call are preserved.
    """
    table.create_if_missing(df.schema)
    missing = table.stage(df.exceptAll(table.read()))
    if missing.row_count:
        table.append(missing)


def screened(
    df: DataFrame,
    keys: Sequence[str],
    quarantine: Table,
    text_width: int | None = TEXT_WIDTH,
) -> DataFrame:
    """Return the rows with non-null ``keys`` and no string longer than ``text_width``; quarantine the rest untruncated.

    The quarantine ``reason`` is 'keyless' if a key is null, otherwise 'too_long'. A width of None disables the length check.
    """
    string_cols = [
        name
        for name, dtype in df.dtypes
        if dtype == "string" and text_width is not None
    ]
    reason = F.coalesce(
        *[F.when(F.isnull(key), "keyless") for key in keys],
        *[F.when(F.length(column) > text_width, "too_long") for column in string_cols],
        F.lit(None).cast("string"),
    )
    append_missing(
        quarantine, df.withColumn("reason", reason).filter("reason IS NOT NULL")
    )
    return df.filter(F.isnull(reason))


def _build_ledger(
    table_name: str, accepted: DataFrame, quarantined: DataFrame
) -> DataFrame:
    """Count each delivery's rows by outcome. Identical rows are aggregated before being compared across deliveries."""
    values = F.struct(*accepted.drop("delivered_at").columns).alias("values")
    counts = accepted.groupBy(values, "delivered_at").agg(F.count("*").alias("rows"))
    first_seen = (
        counts.groupBy("values")
        .agg(F.min(F.struct("delivered_at", "rows")).alias("first"))
        .select("first.*")
    )
    outcome_dfs = [
        quarantined.selectExpr("delivered_at", "1L AS rows", "reason AS outcome"),
        accepted.selectExpr("delivered_at", "1L AS rows", "'accepted' AS outcome"),
        first_seen.selectExpr("*", "'new' AS outcome"),
    ]

    def count_rows(*outcomes: str) -> Column:
        return total(F.when(F.col("outcome").isin(*outcomes), F.col("rows")))

    return (
        union_by_name(outcome_dfs)
        .groupBy(F.lit(table_name).alias("table_name"), "delivered_at")
        .agg(
            count_rows("keyless", "too_long", "accepted").alias("rows_received"),
            *[
                count_rows(outcome).alias(f"rows_{outcome}")
                for outcome in ("keyless", "too_long", "accepted")
            ],
            (count_rows("accepted") - count_rows("new")).alias("rows_resent"),
        )
    )


def screen_deliveries(
    deliveries: Tables, target: Layer, text_width: int = TEXT_WIDTH
) -> DataFrame:
    """Stage the valid rows of all three delivery types in ``target``, then write and return the delivery ledger.

    ``target.read`` can then be passed to a merge as its deliveries; ``<name>_set_aside`` holds the quarantined rows. The
    ledger has one row per table and delivery time. ``rows_resent`` counts accepted rows already seen in an earlier delivery.
    """

    def validate_table(name: str) -> DataFrame:
        accepted = target.table(name)
        quarantine = target.table(f"{name}_set_aside")
        append_missing(
            accepted,
            screened(deliveries(name), DELIVERY_KEYS[name], quarantine, text_width),
        )
        return _build_ledger(name, accepted.read(), quarantine.read())

    ledgers = run_in_parallel(
        target.spark, *[partial(validate_table, name) for name in DELIVERY_KEYS]
    )
    return target.table(DELIVERY_LEDGER).replace(union_by_name(ledgers)).read()
