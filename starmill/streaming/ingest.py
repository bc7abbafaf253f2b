"""Streaming ingestion of landed CSV files into the bronze tables."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmill.jobs.bronze import (
    FILE_LEDGER,
    LEDGER_SCHEMA,
    REJECTED_LINES,
    REJECTED_SCHEMA,
    stage_feed,
    stage_ignored_files,
)
from starmill.runtime import run_in_parallel
from starmill.sources.landing import Landing, stream_landing
from starmill.sources.schemas import RAW_SCHEMAS
from starmill.sources.tables import Layer, Snapshot
from starmill.streaming.runner import is_new_batch, start_stream


def ingest_files(
    source_dir: str, bronze: Layer, max_files: int = 10_000, interval: str | None = None
) -> StreamingQuery:
    """Append valid lines from each new file in ``source_dir`` to its bronze table and quarantine invalid lines.

    Files already in the ledger are skipped, so the stream can take over from a full load. Invalid lines never fail
    the stream. The eight tables commit separately, the ledger last, and each records its last batch ID, so
    replaying a partially committed batch completes it without writing duplicates.
    """
    for table_name, schema in {
        **RAW_SCHEMAS,
        REJECTED_LINES: REJECTED_SCHEMA,
        FILE_LEDGER: LEDGER_SCHEMA,
    }.items():
        bronze.table(table_name).create_if_missing(schema)

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        ingested_df = bronze.read(FILE_LEDGER).select(
            F.expr("url_decode(replace(path, '+', '%2B')) AS path")
        )
        if new_paths := [
            path
            for (path,) in batch_df.join(ingested_df, "path", "left_anti").collect()
        ]:
            _ingest_batch(
                Landing(bronze.spark, source_dir, new_paths), batch_id, bronze
            )

    return start_stream(
        stream_landing(bronze.spark, source_dir, max_files),
        process_batch,
        bronze.root,
        interval,
    )


def _ingest_batch(landing: Landing, batch_id: int, bronze: Layer) -> None:
    def append_if_new_batch(table_name: str, *snapshots: Snapshot) -> None:
        table = bronze.table(table_name)
        folders = {
            label: paths
            for snapshot in snapshots
            for label, paths in snapshot.folders.items()
        }
        if folders and is_new_batch(table, batch_id):
            table.append(
                Snapshot(table.root, snapshots[0].schema, folders), batch_id=batch_id
            )

    feeds = [feed for feed in RAW_SCHEMAS if not landing.absent([feed])]
    staged_feeds = run_in_parallel(
        bronze.spark, *[partial(stage_feed, bronze, landing, feed) for feed in feeds]
    )
    for feed, staged in zip(feeds, staged_feeds, strict=True):
        append_if_new_batch(feed, staged.rows)
    append_if_new_batch(REJECTED_LINES, *[staged.rejected for staged in staged_feeds])
    append_if_new_batch(
        FILE_LEDGER,
        stage_ignored_files(bronze, landing),
        *[staged.files for staged in staged_feeds],
    )
