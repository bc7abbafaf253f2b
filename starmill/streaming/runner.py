"""Start streaming queries and write their micro-batches to tables exactly once."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from starmill.runtime import scratch_scope, small_frame
from starmill.session import session_settings
from starmill.sources.folders import Folder
from starmill.sources.tables import Table

# State grows with the stream, so use RocksDB to keep it on disk rather than on the executor heap.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_stream(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], None],
    target: Folder,
    interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start or resume the stream that writes to ``target``. Session settings override the state store defaults."""
    spark = stream.sparkSession
    missing_settings = {
        key: value
        for key, value in _STATE_SETTINGS.items()
        if spark.conf.get(key, None) is None
    }
    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        scratch_scope()(write_batch)
    )
    writer = (
        writer.trigger(processingTime=interval)
        if interval
        else writer.trigger(availableNow=True)
    )
    with session_settings(spark, missing_settings):
        return writer.option("checkpointLocation", (target / "checkpoint").path).start()


def is_new_batch(table: Table, batch_id: int) -> bool:
    """Return whether a batch is not yet committed to ``table``. Spark can replay its last batch after a restart.

    Writers record ``batch_id`` in the snapshot metadata (``notes``), so it is committed atomically with the rows.
    """
    return table.snapshot().notes.get("batch_id", -1) < batch_id


def append_stream(
    stream: DataFrame,
    target: Table,
    interval: str | None,
    transform: Callable[[DataFrame], DataFrame] = lambda batch: batch,
    output_mode: str = "append",
) -> StreamingQuery:
    """Apply ``transform`` to each batch of ``stream`` and append the result to ``target`` exactly once."""
    if not target.exists():
        target.create_if_missing(
            transform(small_frame(target.spark, [], stream.schema)).schema
        )

    def append_batch(batch: DataFrame, batch_id: int) -> None:
        # A replayed batch must still be fully evaluated so that Spark commits the streaming state.
        staged = target.stage(transform(batch))
        if is_new_batch(target, batch_id):
            target.append(staged, batch_id=batch_id)

    return start_stream(stream, append_batch, target.root, interval, output_mode)
