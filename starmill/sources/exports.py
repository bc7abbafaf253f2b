"""CSV exports for spreadsheets and dashboards that round-trip losslessly."""

from uuid import uuid4

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructType

from starmill.session import with_concurrent_writers
from starmill.sizing import estimate_shuffle_tasks
from starmill.sources.folders import Folder

#: Keeps each file small enough to open in a spreadsheet and to parse in a single task.
MAX_ROWS_PER_FILE = 1_000_000

# Each open CSV writer needs only a small buffer.
_MAX_OPEN_FILES = 256

# RFC 4180 quoting. Null is written as an empty field and an empty string as a pair of quotes.
_CSV_OPTIONS = {
    "header": "true",
    "encoding": "UTF-8",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


class CsvExport:
    """A CSV export published to the ``current`` folder under a root path.

    A new export is written to a staging folder and swapped in once complete. The previous export is moved
    under ``_replaced`` rather than deleted. Spark and Hive ignore both the staging and replaced folders.
    """

    def __init__(self, spark: SparkSession, path: str):
        self._root = Folder(spark, path)
        self._current = self._root / "current"

    def replace(
        self, rows: DataFrame, partition_name: str, partition_expr: Column
    ) -> str:
        """Export ``rows`` to ``<partition_name>=<value>`` subfolders by ``partition_expr`` and return the export path.

        A small export is rebalanced to one file per partition. A large export needs many files anyway, so each
        task writes its own file for every partition value it sees. ``partition_expr`` should have low cardinality.
        """
        staging_dir = self._root / f"_draft-{uuid4().hex}"
        output_df = rows.withColumn(partition_name, partition_expr)
        if estimate_shuffle_tasks(output_df) <= 1:
            output_df = output_df.hint("rebalance", partition_name)
        writer = with_concurrent_writers(output_df, _MAX_OPEN_FILES).write.partitionBy(
            partition_name
        )
        writer.options(maxRecordsPerFile=MAX_ROWS_PER_FILE, **_CSV_OPTIONS).csv(
            staging_dir.path
        )
        if self._current.exists():
            (self._root / "_replaced").create()
            self._current.move_to(self._root / f"_replaced/{uuid4().hex}")
        staging_dir.move_to(self._current)
        return self.folder()

    def folder(self) -> str:
        """Return the path of the current export."""
        if not self._current.exists():
            raise FileNotFoundError(f"Nothing has been exported to {self._root.path}")
        return self._current.path

    def read(self, schema: StructType) -> DataFrame:
        """Read the current export, failing on malformed files."""
        # The reader converts strings equal to nullValue to null, so use a sentinel that appears in no file.
        options = {
            "multiLine": "true",
            "nullValue": uuid4().hex,
            "mode": "FAILFAST",
            "recursiveFileLookup": "true",
        }
        return (
            self._root.spark.read.schema(schema)
            .options(**options, **_CSV_OPTIONS)
            .csv(self.folder())
        )
