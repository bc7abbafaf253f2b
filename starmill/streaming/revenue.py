"""Live revenue per order date, in which a correction withdraws the figures of the line it replaces."""

import json
import zlib
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from starmill.functions.dates import ntz_to_instant
from starmill.functions.measures import total
from starmill.functions.text import fold
from starmill.incremental.buckets import compute_bucket_id
from starmill.incremental.sales import LINE_KEYS
from starmill.operators.columns import drop_null_keys, union_by_name
from starmill.plans.silver import cleanse_sales
from starmill.sources.schemas import RAW_SCHEMAS, SALES, TEXT
from starmill.sources.tables import Layer
from starmill.streaming.runner import is_new_batch, start_stream

DAILY_TOTALS = "daily_totals"

#: Thirty million lines make about a thousand to a bucket.
STATE_BUCKETS = 2**15

_TOTALS_SCHEMA = (
    "order_date date, line_count bigint, quantity bigint, sales_amount bigint"
)


def _version_sort_key() -> Column:
    """Text that is smallest for the version of a line that counts: the latest delivered, then the smallest row."""

    def sortable(number: Column) -> Column:
        return F.lpad(F.hex(number.cast("long").bitwiseXOR(-(2**63))), 16, "0")

    age = sortable(-F.unix_micros(ntz_to_instant(F.col("delivered_at"))))
    values = [
        F.hex(field.name) if field.dataType == TEXT else sortable(F.col(field.name))
        for field in RAW_SCHEMAS[SALES]
    ]
    return F.concat_ws(
        " ",
        age,
        *[F.coalesce(F.concat(F.lit("="), value), F.lit("")) for value in values]
    )


def _update_latest_versions(
    _: tuple, batches: Iterator[pd.DataFrame], state: GroupState
) -> Iterator[pd.DataFrame]:
    """Merge offered versions into one bucket, whose state maps each line to its precedence and figures."""
    held = json.loads(zlib.decompress(state.get[0])) if state.exists else {}
    winners = {}
    for rows in batches:
        for line, *version in zip(
            *(rows[name].tolist() for name in ("line", "precedence", "figures")),
            strict=True
        ):
            best = winners.get(line) or held.get(line)
            if best is None or version < best:
                winners[line] = version
    if winners:
        added = [(1, figures) for _, figures in winners.values()]
        withdrawn = [(-1, held[line][1]) for line in winners if line in held]
        state.update(
            (zlib.compress(json.dumps(held | winners).encode(), zlib.Z_BEST_SPEED),)
        )
        yield pd.DataFrame(added + withdrawn, columns=["sign", "figures"])


def _build_version_changelog(deliveries: DataFrame, buckets: int) -> DataFrame:
    """The ``figures`` of each line's new latest version with ``sign`` 1, and those of the one before with -1.

    The stream's state holds one version per line. A call into Python costs far more than a line does, so lines
    share hash buckets. A batch touches only the buckets of the lines that it carries.
    """
    line = F.concat_ws(" ", *[F.hex(fold(key)) for key in LINE_KEYS])
    versions = cleanse_sales(
        drop_null_keys(deliveries, *LINE_KEYS).withColumn(
            "precedence", _version_sort_key()
        )
    ).select(
        compute_bucket_id(line, buckets).alias("bucket"),
        line.alias("line"),
        "precedence",
        F.to_json(
            F.array(F.unix_date("sls_order_dt"), "sls_quantity", "sls_sales")
        ).alias("figures"),
    )
    return versions.groupBy("bucket").applyInPandasWithState(
        _update_latest_versions,
        outputStructType="sign long, figures string",
        stateStructType="lines binary",
        outputMode="append",
        timeoutConf=GroupStateTimeout.NoTimeout,
    )


def track_daily_revenue(
    deliveries: DataFrame,
    target: Layer,
    interval: str | None = None,
    buckets: int = STATE_BUCKETS,
) -> StreamingQuery:
    """Keep the table ``daily_totals`` equal to the totals of the latest version of every delivered line.

    The lines are remembered in ``buckets``, each read and written whole, so allow one per thousand lines expected.
    A resumed stream keeps the number that it began with.
    """
    totals = target.table(DAILY_TOTALS)
    totals.create_if_missing(_TOTALS_SCHEMA)
    buckets = totals.snapshot().notes.get("buckets", buckets)

    def add(batch: DataFrame, batch_id: int) -> None:
        changes = batch.selectExpr(
            "sign", "from_json(figures, 'array<int>') AS figures"
        ).selectExpr(
            "date_from_unix_date(figures[0]) AS order_date",
            "sign AS line_count",
            "sign * figures[1] AS quantity",
            "sign * figures[2] AS sales_amount",
        )
        sums = [total(name).alias(name) for name in changes.columns[1:]]
        # A batch offered again is still computed in full, because that is what saves the stream's state.
        updated = totals.stage(
            union_by_name([changes, totals.read()])
            .groupBy("order_date")
            .agg(*sums)
            .where("line_count > 0")
        )
        if is_new_batch(totals, batch_id):
            totals.replace(updated, batch_id=batch_id, buckets=buckets)

    return start_stream(
        _build_version_changelog(deliveries, buckets), add, target.root, interval
    )
