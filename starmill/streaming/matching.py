"""Flag sales that arrive close to a change to the customer's record, a sign of account takeover.

Spark's stream-stream join sends all rows for a key to one task and reads them from the state store one at a
time, so it stalls on a heavily skewed customer. Instead, both streams are written to a log partitioned by delivery
period, and each micro-batch is joined to the adjacent periods with a regular batch join that salts hot keys.
"""

from collections.abc import Iterable
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmill.functions.dates import ntz_to_instant
from starmill.operators.columns import drop_null_keys, union_by_name
from starmill.operators.joins import lookup
from starmill.sources.tables import Layer
from starmill.streaming.runner import is_new_batch, start_stream

MATCHES = "matches"
ARRIVALS = "arrivals"

_SALE, _CHANGE = "sale", "change"
_MICROS_PER_HOUR = 3600 * 10**6


def match_sales_to_changes(
    sales: DataFrame,
    changes: DataFrame,
    target: Layer,
    hours: int = 72,
    interval: str | None = None,
) -> StreamingQuery:
    """Append to ``matches`` each pair of a sale and a change to its customer delivered at most ``hours`` apart.

    Late rows are matched regardless of their delay. ``hours`` must not change when the stream is resumed.
    """
    events = union_by_name(
        [
            sales.selectExpr(
                f"'{_SALE}' AS kind",
                "sls_cust_id AS id",
                "sls_ord_num",
                "sls_prd_key",
                "delivered_at",
            ),
            changes.selectExpr(
                f"'{_CHANGE}' AS kind", "cst_id AS id", "cst_key", "delivered_at"
            ),
        ]
    )
    micros = F.unix_micros(ntz_to_instant(F.col("delivered_at")))
    period = F.call_function("div", micros, F.lit(max(hours, 1) * _MICROS_PER_HOUR))
    arrivals = drop_null_keys(events, "id").withColumns(
        {"micros": micros, "period": period}
    )

    target.table(ARRIVALS).create_if_missing(arrivals.schema)
    empty_df = target.table(ARRIVALS).read([])
    target.table(MATCHES).create_if_missing(
        _join_sales_to_changes(empty_df, empty_df, hours).schema
    )
    return start_stream(
        arrivals,
        partial(_match_batch, target=target, hours=hours),
        target.root,
        interval,
    )


def _match_batch(batch: DataFrame, batch_id: int, target: Layer, hours: int) -> None:
    """Append the matches that involve at least one new row, and only then commit the batch to the arrival log."""
    matches = target.table(MATCHES)
    arrival_log = target.table(ARRIVALS)
    if not is_new_batch(arrival_log, batch_id):
        return
    staged = arrival_log.stage(batch, F.concat_ws("_", "kind", "period"))
    if is_new_batch(matches, batch_id):
        sale_labels, change_labels = (
            [label for label in staged.folders if label.startswith(kind)]
            for kind in (_SALE, _CHANGE)
        )
        new_changes = staged.read(change_labels)
        old_changes = arrival_log.read(_adjacent_partitions(sale_labels, _CHANGE))
        new_sale_matches = _join_sales_to_changes(
            staged.read(sale_labels), new_changes.union(old_changes), hours
        )
        old_sale_matches = _join_sales_to_changes(
            arrival_log.read(_adjacent_partitions(change_labels, _SALE)),
            new_changes,
            hours,
        )
        matches.append(new_sale_matches.union(old_sale_matches), batch_id=batch_id)
    arrival_log.append(staged, batch_id=batch_id)


def _adjacent_partitions(labels: Iterable[str], kind: str) -> set[str]:
    """Return the log partitions of ``kind`` for each period in ``labels`` and the periods on either side of it."""
    return {
        f"{kind}_{int(label.split('_')[1]) + offset}"
        for label in labels
        for offset in (-1, 0, 1)
    }


def _join_sales_to_changes(
    sales: DataFrame, changes: DataFrame, hours: int
) -> DataFrame:
    order_lines = sales.selectExpr(
        "id AS customer_id",
        "sls_ord_num AS order_number",
        "sls_prd_key AS product_number",
        "delivered_at AS sale_delivered_at",
        "micros AS sold",
        "period",
    )
    customer_changes = changes.selectExpr(
        "id AS customer_id",
        "cst_key AS customer_number",
        "delivered_at AS customer_delivered_at",
        "micros AS changed",
        "explode(array(period - 1, period, period + 1)) AS period",
    )
    within_window = F.abs(F.col("sold") - F.col("changed")) <= hours * _MICROS_PER_HOUR
    return lookup(
        order_lines, customer_changes, ["customer_id", "period"], "inner", within_window
    ).drop("sold", "changed", "period")
