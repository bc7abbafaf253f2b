"""Versioned Parquet tables with atomic commits.

Overwriting a Parquet folder empties it first, so a failed job would destroy the table. Instead, every write
goes to a new folder, and the table changes only when a commit record listing its folders is appended to
its journal. Old folders are retained for active readers; ``unused_folders`` lists them for cleanup.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping
from dataclasses import dataclass, field, replace
from typing import Any
from uuid import uuid4

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from starmill.runtime import small_frame
from starmill.session import with_concurrent_writers
from starmill.sizing import repartition_for_fanout, estimate_shuffle_tasks
from starmill.sources.folders import Folder, Journal

#: Column name used in partition folder names (``part=<label>``).
PARTITION_COLUMN = "part"
_UNPARTITIONED = "all"

# Tiered compaction: _FAN_IN folders of one generation are merged into one folder with an extra _GENERATION suffix.
_FAN_IN, _GENERATION = 16, "m"

# Higher than the number of Parquet files Spark assigns to one read task, but low enough to keep write buffers small.
_MAX_OPEN_FILES = 64


@dataclass(frozen=True)
class Snapshot:
    """One version of a table: its folders by partition, relative to the table root, and job metadata in ``notes``.

    A newly staged snapshot also has the ``row_count`` and other ``measures`` observed during the write.
    """

    root: Folder
    schema: StructType = field(default_factory=StructType)
    folders: Mapping[str, list[str]] = field(default_factory=dict)
    notes: Mapping[str, Any] = field(default_factory=dict)
    version: int = 0
    measures: Mapping[str, Any] = field(default_factory=dict)

    @property
    def row_count(self) -> int:
        return self.measures["row_count"]

    def noting(self, **notes: Any) -> Snapshot:
        """Return a copy with additional metadata for ``Table.replace`` to commit."""
        return replace(self, notes={**self.notes, **notes})

    def changed_since(self, previous: Snapshot) -> set[str]:
        """Return the partitions added, rewritten or removed since ``previous``."""
        labels = {*self.folders, *previous.folders}
        return {
            label
            for label in labels
            if self.folders.get(label) != previous.folders.get(label)
        }

    def paths(self, partitions: Collection[str] | None = None) -> list[str]:
        labels = sorted(self.folders if partitions is None else partitions)
        return [
            (self.root / folder).path
            for label in labels
            for folder in self.folders.get(label, [])
        ]

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        """Read all rows, or only the given ``partitions``. Other partitions are pruned before file listing."""
        spark = self.root.spark
        paths = self.paths(partitions)
        return (
            spark.read.schema(self.schema).parquet(*paths)
            if paths
            else small_frame(spark, [], self.schema)
        )


class Table:
    """A versioned table at a path. Keyword ``notes`` are stored as commit metadata and carry over to later versions."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)
        self._journal = Journal(self.root / "versions")

    def exists(self) -> bool:
        return len(self._journal) > 0

    def create_if_missing(self, schema: StructType | str) -> None:
        """Create an empty table if none exists, so it can be read before the first write."""
        if not self.exists():
            self._commit(
                self.snapshot(0),
                StructType.fromDDL(schema) if isinstance(schema, str) else schema,
                {},
                {},
            )

    def snapshot(self, version: int | None = None) -> Snapshot:
        """Return the snapshot at ``version``, or the latest. Version 0 is the empty state before the first commit."""
        version = len(self._journal) if version is None else version
        if version == 0:
            return Snapshot(self.root)
        record = self._journal.record(version)
        return Snapshot(
            self.root,
            StructType.fromJson(record["schema"]),
            record["folders"],
            record["notes"],
            version,
        )

    def read(self, partitions: Collection[str] | None = None) -> DataFrame:
        snapshot = self.snapshot()
        if snapshot.version == 0:
            raise FileNotFoundError(f"No table has been written to {self.root.path}")
        return snapshot.read(partitions)

    def stage(
        self, rows: DataFrame, partition: Column | None = None, **measures: Column
    ) -> Snapshot:
        """Write rows without committing them, observing the aggregate ``measures`` during the write.

        ``partition`` must give each row a non-null label. Each task writes one file per label it sees,
        so repartition with ``gathered`` first unless each task sees only a few labels.
        """
        folder = f"data/{uuid4().hex}"
        observation = Observation()
        target, measures = self.root / folder, {"row_count": F.count("*"), **measures}
        observed_df = rows.observe(
            observation, *[measure.alias(name) for name, measure in measures.items()]
        )
        if partition is None:
            observed_df.write.parquet(target.path)
            return Snapshot(
                self.root,
                rows.schema,
                {_UNPARTITIONED: [folder]},
                measures=observation.get,
            )
        observed_df.withColumn(PARTITION_COLUMN, partition).write.partitionBy(
            PARTITION_COLUMN
        ).parquet(target.path)
        partition_folders = {
            name.removeprefix(f"{PARTITION_COLUMN}="): [f"{folder}/{name}"]
            for name in target.names(f"{PARTITION_COLUMN}=*")
        }
        return Snapshot(
            self.root, rows.schema, partition_folders, measures=observation.get
        )

    def stage_in_place(
        self, rows: DataFrame, partition: Column, **measures: Column
    ) -> Snapshot:
        """Stage rows without a shuffle, using concurrent writers to avoid a sort. Each task should see few labels."""
        return self.stage(
            with_concurrent_writers(rows, _MAX_OPEN_FILES), partition, **measures
        )

    def stage_by_month(
        self, rows: DataFrame, day: str, in_place: bool = False
    ) -> Snapshot:
        """Stage rows partitioned by the ``month_label`` of date column ``day``, exposed in views as ``order_month``.

        Set ``in_place`` to skip the shuffle when the rows are already clustered by month.
        """
        month = month_label(day)
        staged = (
            self.stage_in_place(rows, month)
            if in_place
            else self.stage(gathered(rows, month), month)
        )
        return staged.noting(partition_column="order_month")

    def stage_valid(
        self, rows: DataFrame, valid: Column, schema: StructType
    ) -> tuple[Snapshot, Snapshot]:
        """Stage two snapshots in one pass: valid rows projected to ``schema``, and all rows split into 'valid'/'invalid'."""
        full_snapshot = self.stage_in_place(
            rows, F.when(valid, "valid").otherwise("invalid"), valid=F.count_if(valid)
        )
        folders = {_UNPARTITIONED: full_snapshot.folders.get("valid", [])}
        measures = {"row_count": full_snapshot.measures["valid"]}
        return Snapshot(self.root, schema, folders, measures=measures), full_snapshot

    def replace(self, rows: DataFrame | Snapshot, **notes: Any) -> Snapshot:
        """Overwrite the whole table with new or staged rows. A failed write leaves the table unchanged."""
        staged = rows if isinstance(rows, Snapshot) else self.stage(rows)
        return self._commit(
            self.snapshot(), staged.schema, staged.folders, {**staged.notes, **notes}
        )

    def append(self, rows: DataFrame | Snapshot, **notes: Any) -> Snapshot:
        """Append new or staged rows, periodically compacting recent appends to limit the folder count."""
        base = self._base_for(rows.schema)
        staged = rows if isinstance(rows, Snapshot) else self.stage(rows)
        labels = {*base.folders, *staged.folders}
        if _UNPARTITIONED in labels and len(labels) > 1:
            raise ValueError(
                f"{self.root.path} cannot hold both partitioned and unpartitioned rows"
            )
        folders = {
            label: base.folders.get(label, []) + staged.folders.get(label, [])
            for label in labels
        }
        for paths in folders.values():
            while len(paths) > _FAN_IN and _generation(paths[-_FAN_IN]) == _generation(
                paths[-1]
            ):
                paths[-_FAN_IN:] = [self._merged(staged.schema, paths[-_FAN_IN:])]
        return self._commit(base, staged.schema, folders, notes)

    def replace_partitions(
        self, staged: Snapshot, labels: Collection[str], **notes: Any
    ) -> Snapshot:
        """Overwrite the partitions in ``labels`` with the staged rows, dropping any that receive no rows."""
        base = self._base_for(staged.schema)
        if unexpected_labels := set(staged.folders) - set(labels):
            raise ValueError(
                f"Rows fall outside the partitions being replaced: {sorted(unexpected_labels)}"
            )
        unchanged_folders = {
            label: folders
            for label, folders in base.folders.items()
            if label not in labels
        }
        return self._commit(
            base, staged.schema, {**unchanged_folders, **staged.folders}, notes
        )

    def compact(self) -> Snapshot:
        """Compact each partition that spans multiple folders into a single folder of well-sized files."""
        base = self.snapshot()
        compacted = {
            label: [self._merged(base.schema, paths)]
            for label, paths in base.folders.items()
            if len(paths) > 1
        }
        return (
            self._commit(base, base.schema, {**base.folders, **compacted}, {})
            if compacted
            else base
        )

    def unused_folders(self, kept_versions: int = 3) -> list[str]:
        """List superseded or orphaned data folders unreferenced by the last ``kept_versions`` versions. Deletes nothing."""
        latest_version = len(self._journal)
        retained_snapshots = [
            self.snapshot(version)
            for version in range(
                max(latest_version - kept_versions, 0) + 1, latest_version + 1
            )
        ]
        referenced = {
            folder.split("/")[1]
            for snapshot in retained_snapshots
            for folders in snapshot.folders.values()
            for folder in folders
        }
        data_dir = self.root / "data"
        return [
            (data_dir / name).path
            for name in data_dir.names("*")
            if name not in referenced
        ]

    def _merged(self, schema: StructType, folders: list[str]) -> str:
        folder = f"data/{uuid4().hex}{_GENERATION * (_generation(folders[-1]) + 1)}"
        df = Snapshot(self.root, schema, {_UNPARTITIONED: folders}).read()
        df.hint("rebalance").write.parquet((self.root / folder).path)
        return folder

    def _base_for(self, schema: StructType) -> Snapshot:
        base = self.snapshot()
        if base.version and base.schema.simpleString() != schema.simpleString():
            raise ValueError(
                f"{self.root.path} holds {base.schema.simpleString()}, not {schema.simpleString()}"
            )
        return base

    def _commit(
        self,
        base: Snapshot,
        schema: StructType,
        folders: Mapping[str, list[str]],
        notes: Mapping[str, Any],
    ) -> Snapshot:
        snapshot = Snapshot(
            self.root, schema, folders, {**base.notes, **notes}, base.version + 1
        )
        record = {
            "schema": schema.jsonValue(),
            "folders": folders,
            "notes": snapshot.notes,
        }
        self._journal.write(snapshot.version, record)
        return snapshot


def _generation(folder: str) -> int:
    return folder.split("/")[1].count(_GENERATION)


def month_label(day: str) -> Column:
    """Return the partition label for a date column: its month as yyyymm, or 0 if null."""
    return F.zeroifnull(F.year(day) * 100 + F.month(day))


def gathered(rows: DataFrame, partition: Column) -> DataFrame:
    """Repartition rows by ``partition`` to avoid small files. AQE splits partitions too large for one task."""
    if estimate_shuffle_tasks(rows) <= 1:
        # AQE would coalesce an input this small into one task, which would write all the files sequentially.
        return repartition_for_fanout(rows, partition)
    return (
        rows.withColumn(PARTITION_COLUMN, partition)
        .hint("rebalance", PARTITION_COLUMN)
        .drop(PARTITION_COLUMN)
    )


def collect_partition_labels(rows: DataFrame, partition: Column) -> set[str]:
    """Collect the distinct partition labels in ``rows``. These are months or buckets, so the result is small."""
    return {str(label) for (label,) in rows.select(partition).distinct().collect()}


class Layer:
    """A folder of tables, each created on first write."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.root = Folder(spark, path)

    def table(self, name: str) -> Table:
        return Table(self.spark, (self.root / name).path)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def table_names(self) -> list[str]:
        return [name for name in self.root.names("*") if self.table(name).exists()]


class Warehouse:
    """Warehouse layers: bronze (raw), silver (cleansed), merged (with deliveries), gold (star schema), quality (check results)."""

    def __init__(self, spark: SparkSession, location: str):
        self.bronze = Layer(spark, f"{location}/bronze")
        self.silver = Layer(spark, f"{location}/silver")
        self.merged = Layer(spark, f"{location}/merged")
        self.gold = Layer(spark, f"{location}/gold")
        self.quality = Layer(spark, f"{location}/quality")

    def layers(self) -> dict[str, Layer]:
        return dict(vars(self))
