"""The raw (bronze) load: ingest landed CSV files into six typed tables, keeping values as received."""

import logging
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.jobs.audit import (
    AuditEntry,
    LoadError,
    LoadRun,
    OnError,
    plan_load_phases,
    run_load,
)
from starmill.runtime import small_frame
from starmill.sources.feeds import with_typed_fields
from starmill.sources.landing import Landing
from starmill.sources.schemas import RAW_SCHEMAS
from starmill.sources.tables import Layer, Snapshot, Table, Warehouse
from starmill.sources.views import create_views

log = logging.getLogger(__name__)

#: The bronze quarantine table: rejected lines with their file, line number and reason, partitioned by feed.
REJECTED_LINES = "rejected_lines"
REJECTED_SCHEMA = (
    "file_name string, line_no bigint, feed string, line string, reason string"
)

#: The bronze table with one row for each file loaded into the raw tables and each file that matches no feed.
FILE_LEDGER = "file_ledger"
LEDGER_SCHEMA = (
    "file_name string, feed string, rows_loaded bigint, rows_rejected bigint, path string, first_line bigint, "
    "block_lines map<bigint, bigint>"
)
NO_FEED = "none"

MAX_BAD_LINES = 10


class TooManyBadLines(ValueError):
    """A file exceeds the limit on malformed lines, so its feed should not be loaded."""


class MissingFeedsError(LoadError):
    """A required feed has no input files."""


class StagedFeed(NamedTuple):
    """One feed's staged snapshots for its raw table, the file ledger and the quarantine table."""

    rows: Snapshot
    files: Snapshot
    rejected: Snapshot


def stage_feed(bronze: Layer, landing: Landing, feed: str) -> StagedFeed:
    """Parse a feed's files in one pass. Valid lines go to their final location; only rejected ones get line numbers."""
    excluded_line = F.expr(
        "if(is_header OR reason IS NOT NULL, struct(position, line, reason, is_header), NULL) AS aside"
    )
    parsed = with_typed_fields(landing.lines(feed), RAW_SCHEMAS[feed]).select(
        *RAW_SCHEMAS[feed].names, "path", "block", excluded_line
    )
    valid_rows, all_rows = bronze.table(feed).stage_valid(
        parsed, F.isnull("aside"), RAW_SCHEMAS[feed]
    )

    ledger = landing.named(
        all_rows.read()
        .groupBy("path", "block")
        .agg(
            F.count("*").alias("lines"),
            F.expr("count_if(aside.is_header IS NULL) AS good"),
            F.expr("count_if(NOT aside.is_header) AS bad"),
        )
        .groupBy("path")
        .agg(
            F.lit(feed).alias("feed"),
            F.sum("good").alias("rows_loaded"),
            F.sum("bad").alias("rows_rejected"),
            F.expr(
                "map_from_entries(collect_list(struct(block, lines))) AS block_lines"
            ),
        )
    ).select(StructType.fromDDL(LEDGER_SCHEMA).names)
    metrics = {
        "rejected": F.expr("zeroifnull(sum(rows_rejected))"),
        "most": F.expr("zeroifnull(max(rows_rejected))"),
    }
    files = bronze.table(FILE_LEDGER).stage(
        ledger, F.lit(feed), worst=F.max_by("file_name", "rows_rejected"), **metrics
    )

    quarantine = bronze.table(REJECTED_LINES)
    if not files.measures["rejected"]:
        return StagedFeed(
            valid_rows,
            files,
            Snapshot(quarantine.root, StructType.fromDDL(REJECTED_SCHEMA)),
        )
    line_offset_sql = "aggregate(map_values(map_filter(block_lines, (start, _) -> start < block)), 0L, (sum, n) -> sum + n)"
    rejected = (
        all_rows.read(["invalid"])
        .select("path", "block", "aside.*")
        .filter("NOT is_header")
        .join(files.read(), "path")
        .selectExpr(
            "file_name",
            f"first_line + {line_offset_sql} + position AS line_no",
            "feed",
            "line",
            "reason",
        )
    )
    return StagedFeed(valid_rows, files, quarantine.stage(rejected, F.lit(feed)))


def stage_ignored_files(bronze: Layer, landing: Landing) -> Snapshot:
    """Stage ledger rows, with null feed and counts, for the files whose names match no feed."""
    ledger = bronze.table(FILE_LEDGER)
    schema = StructType.fromDDL(LEDGER_SCHEMA)
    paths = [path for path, feed in landing.feeds_by_path.items() if feed is None]
    if not paths:
        return Snapshot(ledger.root, schema, measures={"row_count": 0})
    log.warning(
        "%d files fit no feed and are not loaded, such as %s", len(paths), paths[0]
    )
    rows = [
        [path if name == "path" else None for name in schema.names] for path in paths
    ]
    return ledger.stage(
        landing.named(small_frame(bronze.spark, rows, schema)).select(schema.names),
        F.lit(NO_FEED),
    )


def read_ledger(bronze: Layer) -> DataFrame:
    """Return loaded and rejected row counts per file and feed, summed over the parts of a file restored in pieces."""
    totals = [F.sum(name).alias(name) for name in ("rows_loaded", "rows_rejected")]
    return (
        bronze.table(FILE_LEDGER)
        .read(RAW_SCHEMAS)
        .groupBy("file_name", "feed")
        .agg(*totals)
    )


def load_bronze(
    spark: SparkSession,
    source: str,
    location: str,
    *,
    feeds: Iterable[str] = tuple(RAW_SCHEMAS),
    required: Iterable[str] = (),
    max_bad_lines: int | None = MAX_BAD_LINES,
    database: str | None = None,
    side_by_side: bool = True,
    resume: bool = False,
    on_error: OnError = "raise",
) -> LoadRun:
    """Overwrite the raw tables of the warehouse at ``location`` with the files in the ``source`` folder.

    Malformed lines are quarantined in ``rejected_lines``. A feed fails, and commits none of its valid lines, if any
    of its files exceeds ``max_bad_lines``; None disables the limit. A feed without files loads as an empty table,
    unless it is ``required``: then ``MissingFeedsError`` is raised before anything changes. Files that match no feed
    are counted in the audit and listed in ``file_ledger``. If ``database`` is set, the tables are exposed there as views.
    """
    bronze = Warehouse(spark, location).bronze
    landing = Landing(spark, source)
    staged_feeds = {}
    if missing_feeds := landing.absent(required):
        raise MissingFeedsError(f"{source} has no file for {', '.join(missing_feeds)}")
    ignored = stage_ignored_files(bronze, landing)
    bronze.table(FILE_LEDGER).replace_partitions(ignored, [NO_FEED])

    def stage(table: Table, entry: AuditEntry) -> Snapshot:
        rows, files, _ = staged_feeds[entry.table_name] = stage_feed(
            bronze, landing, entry.table_name
        )
        entry.rows_loaded, entry.rows_rejected = (
            rows.row_count,
            files.measures["rejected"],
        )
        entry.rows_read = entry.rows_loaded + entry.rows_rejected
        return rows

    def approve(entry: AuditEntry) -> None:
        _, files, rejected = staged_feeds[entry.table_name]
        bronze.table(REJECTED_LINES).replace_partitions(rejected, [entry.table_name])
        if (
            max_bad_lines is not None
            and (bad_line_count := files.measures["most"]) > max_bad_lines
        ):
            raise TooManyBadLines(
                f"{files.measures['worst']} has {bad_line_count} bad lines; {max_bad_lines} are allowed"
            )
        bronze.table(FILE_LEDGER).replace_partitions(files, [entry.table_name])

    run = run_load(
        bronze,
        plan_load_phases(feeds, side_by_side),
        stage,
        resume,
        on_error,
        approve,
        ignored.row_count,
    )
    if database:
        create_views(bronze, database)
    return run
