"""Discover each feed's CSV files in the landing folder and read their lines in one pass, regardless of size.

Files are listed recursively and matched to a feed by a case-insensitive name prefix, with or without the
source system: ``crm/cust_info_0001.csv`` and ``CRM_CUST_INFO.csv.gz`` both match crm_cust_info.
Names that start with a dot or an underscore are treated as in-progress writes. Files restored from the raw
line archive carry their feed in the partition path, and a manifest stores their original names.
"""

import re
from collections.abc import Iterable, Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from starmill.runtime import run_in_parallel
from starmill.session import create_isolated_session
from starmill.sizing import repartition_for_fanout, estimate_shuffle_tasks
from starmill.sources.folders import Folder
from starmill.sources.schemas import RAW_SCHEMAS

#: Restored files with more lines than this are split into chunks.
LINES_PER_CHUNK = 200_000

#: Subfolder for restored files. The manifest next to it maps each digest to its feed and file name.
RESTORED = "restored"

_MANIFEST = "_manifest/names"
_MANIFEST_SCHEMA = "digest string, archived_feed string, archived_name string"

# A restored chunk's folder name encodes its first line number and its file's digest.
_CHUNK_PATH_PATTERN = r"/piece=(-?[0-9]+)_([0-9a-f]{64})/[^/]+$"
_FIRST_LINE_NO_SQL = (
    f"coalesce(try_cast(regexp_extract(path, '{_CHUNK_PATH_PATTERN}', 1) AS bigint), 1)"
)

# The text reader strips a BOM from the start of a file.
_BYTE_ORDER_MARK = "\ufeff"

# A high open cost stops Spark from packing multiple file splits into one partition.
_ONE_BLOCK_PER_PARTITION = {
    "spark.sql.files.openCostInBytes": "1g",
    "spark.sql.files.maxPartitionNum": str(2**31 - 1),
}


def restore_files(
    archive_df: DataFrame, folder: str, piece_lines: int = LINES_PER_CHUNK
) -> None:
    """Restore archived lines (file_name, line_no, feed, line) verbatim as text files in a new ``folder``.

    Every chunk after a file's first is prefixed with a BOM so the reader does not strip one that is part of the data.
    Any additional columns in ``archive_df`` become the leading partition columns.
    """
    extra_cols = [
        name
        for name in archive_df.columns
        if name not in ("file_name", "line_no", "feed", "line")
    ]
    digest = F.sha2(F.concat_ws(":", F.length("feed"), "feed", "file_name"), 256)
    chunked_df = repartition_for_fanout(
        archive_df.withColumn("piece", F.floor((F.col("line_no") - 1) / piece_lines)),
        "file_name",
        "piece",
    )
    partition_cols = {
        "feed": F.when(F.col("feed").isin(*RAW_SCHEMAS), F.col("feed")).otherwise(
            "other"
        ),
        "piece": F.concat_ws("_", "first_line", digest),
    }
    bom_prefix = F.when(
        F.expr("line_no = first_line AND line_no <> 1"), _BYTE_ORDER_MARK
    )
    lines_df = (
        chunked_df.withColumn(
            "first_line",
            F.min("line_no").over(Window.partitionBy("feed", "file_name", "piece")),
        )
        .withColumns(partition_cols)
        .sortWithinPartitions(*extra_cols, *partition_cols, "line_no")
        .select(*extra_cols, *partition_cols, F.concat_ws("", bom_prefix, "line"))
    )
    manifest_df = archive_df.select("feed", "file_name").distinct().select(digest, "*")
    Folder(archive_df.sparkSession, folder).create()
    run_in_parallel(
        archive_df.sparkSession,
        lambda: lines_df.write.partitionBy(*extra_cols, *partition_cols).text(
            f"{folder}/{RESTORED}", lineSep="\n"
        ),
        lambda: manifest_df.toDF(
            "digest", "archived_feed", "archived_name"
        ).write.parquet(f"{folder}/{_MANIFEST}"),
    )


def _feed_pattern(feed: str) -> str:
    source_system, entity = feed.split("_", 1)
    return rf"/feed={feed}{_CHUNK_PATH_PATTERN}|(?i:/({source_system}_)?{entity}[^/]*\.csv)(\.gz|\.bz2)?$"


class Landing:
    """The files in a landing folder, listed at construction time and optionally restricted to ``paths``."""

    def __init__(
        self, spark: SparkSession, folder: str, paths: Sequence[str] | None = None
    ):
        self._folder = Folder(spark, folder)
        if not self._folder.exists():
            raise FileNotFoundError(f"There is no landing folder {folder}")
        escaped_paths = [
            re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", path)
            for path in paths or [self._folder.path]
        ]
        reader = create_isolated_session(spark, _ONE_BLOCK_PER_PARTITION).read
        self._text = reader.text(escaped_paths, lineSep="\n", recursiveFileLookup=True)
        self._tasks = max(
            spark.sparkContext.defaultParallelism, estimate_shuffle_tasks(self._text)
        )

    @cached_property
    def feeds_by_path(self) -> dict[str, str | None]:
        """Map each file's percent-encoded path to its feed, or to None if it matches no feed."""
        patterns = {feed: re.compile(_feed_pattern(feed)) for feed in RAW_SCHEMAS}
        paths = sorted(self._text.inputFiles())
        return {
            path: next(
                (feed for feed in RAW_SCHEMAS if patterns[feed].search(path)), None
            )
            for path in paths
        }

    def absent(self, feeds: Iterable[str]) -> list[str]:
        """Return the ``feeds`` that have no files."""
        return [feed for feed in feeds if feed not in self.feeds_by_path.values()]

    def lines(self, feed: str | None = None) -> DataFrame:
        """Read one feed's files, or all files, as (path, block, position, line, is_header) without a shuffle.

        ``block`` is the byte offset of the file split, and ``position`` is the zero-based line index within it.
        The path filter prunes the file listing, so non-matching files are never opened.
        """
        text_df = (
            self._text.filter(F.col("_metadata.file_path").rlike(_feed_pattern(feed)))
            if feed
            else self._text
        )
        return (
            text_df.selectExpr(
                "_metadata.file_path AS path",
                "_metadata.file_block_start AS block",
                f"monotonically_increasing_id() & {2**33 - 1} AS position",
                "value AS line",
            )
            .selectExpr(
                "*",
                f"position = 0 AND block = 0 AND {_FIRST_LINE_NO_SQL} = 1 AS is_header",
            )
            .coalesce(self._tasks)
        )

    def named(self, files_df: DataFrame) -> DataFrame:
        """Add ``file_name``, ``first_line`` (the starting line number) and ``archived_feed`` based on ``path``.

        ``file_name`` is relative to the landing folder, or is the original name for a restored file.
        """
        relative_path = F.regexp_replace(
            "path", rf"^.*?{re.escape(self._folder.encoded_path())}/", ""
        )
        decoded_path = F.url_decode(F.replace(relative_path, F.lit("+"), F.lit("%2B")))
        files_df = files_df.withColumns(
            {"file_name": decoded_path, "first_line": F.expr(_FIRST_LINE_NO_SQL)}
        )
        manifest_dir = self._folder / _MANIFEST
        if not manifest_dir.exists():
            return files_df.withColumn("archived_feed", F.lit(None).cast("string"))
        manifest_df = self._folder.spark.read.schema(_MANIFEST_SCHEMA).parquet(
            manifest_dir.path
        )
        return (
            files_df.join(
                manifest_df,
                F.regexp_extract("path", _CHUNK_PATH_PATTERN, 2) == F.col("digest"),
                "left",
            )
            .withColumn("file_name", F.coalesce("archived_name", "file_name"))
            .drop("digest", "archived_name")
        )


def stream_landing(spark: SparkSession, folder: str, max_files: int) -> DataFrame:
    """Stream the ``path`` of each new file, at most ``max_files`` per micro-batch. The files are not opened."""
    schema = "path string, modificationTime timestamp, length long, content binary"
    reader = spark.readStream.schema(schema).options(
        maxFilesPerTrigger=max_files, recursiveFileLookup=True
    )
    return reader.load(folder, "binaryFile").select("path")
