"""Table-by-table layer loads, with an audit log that also lets an interrupted load resume."""

import logging
import time
from collections.abc import Callable, Iterable, Sequence
from concurrent.futures import Future
from dataclasses import asdict, dataclass, field
from datetime import datetime
from functools import partial
from itertools import chain
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.runtime import describe_error, submitted
from starmill.sources.folders import Journal
from starmill.sources.tables import Layer, Snapshot, Table

log = logging.getLogger(__name__)

OnError = Literal["raise", "record"]

AUDIT_SCHEMA = (
    "load_no int, run_no int, step int, table_name string, status string, rows_read bigint, rows_loaded bigint, "
    "rows_rejected bigint, files_ignored bigint, started_at timestamp, seconds double, error string"
)


@dataclass
class AuditEntry:
    """The outcome for one table, or for the whole run when ``step`` is None. A resumed load has several runs."""

    load_no: int
    run_no: int
    step: int | None = None
    table_name: str | None = None
    status: str = "started"
    rows_read: int | None = None
    rows_loaded: int | None = None
    rows_rejected: int | None = None
    files_ignored: int | None = None
    started_at: str = field(
        default_factory=lambda: datetime.now().astimezone().isoformat()
    )
    seconds: float | None = None
    error: str | None = None


#: Writes the new rows of a table without committing them, and fills in the row counts of its audit entry.
StageCallback = Callable[[Table, AuditEntry], Snapshot]

#: Runs just before a staged table is committed, so never for a skipped table. An exception fails the table's load.
ApprovalCallback = Callable[[AuditEntry], None]


class LoadError(RuntimeError):
    """A table failed to load. That table and all subsequent tables are left unchanged."""


@dataclass(frozen=True)
class LoadRun:
    """The result of one run of a load."""

    layer: Layer
    load_no: int
    run_no: int
    error: str | None

    def steps(self) -> DataFrame:
        """Return this run's per-table entries from the audit log."""
        is_this_run = (F.col("load_no") == self.load_no) & (
            F.col("run_no") == self.run_no
        )
        return read_audit(self.layer).filter(is_this_run & F.isnotnull("step"))


def _journal(layer: Layer) -> Journal:
    return Journal(layer.root / "load_audit")


def _write_audit_entry(layer: Layer, entry: AuditEntry) -> None:
    _journal(layer).append(asdict(entry))
    log.info(
        "%s: %s %s",
        layer.root.path,
        entry.table_name or f"load {entry.load_no}",
        entry.status,
    )


def read_audit(layer: Layer) -> DataFrame:
    """Return all audit entries for a layer."""
    return _journal(layer).read(AUDIT_SCHEMA)


def plan_load_phases(table_names: Iterable[str], parallel: bool) -> list[list[str]]:
    """Put independent tables in one phase for cluster utilization, or one phase each to avoid wasted work on failure."""
    return [list(table_names)] if parallel else [[name] for name in table_names]


def _create_next_run_entry(last_entry: dict | None, resume: bool) -> AuditEntry:
    if last_entry is None:
        return AuditEntry(load_no=1, run_no=1)
    return (
        AuditEntry(last_entry["load_no"], last_entry["run_no"] + 1)
        if resume
        else AuditEntry(last_entry["load_no"] + 1, run_no=1)
    )


def _stage_unless_loaded(
    table: Table, entry: AuditEntry, stage: StageCallback
) -> Snapshot | None:
    notes = table.snapshot().notes
    start_time = time.monotonic()
    if notes.get("load_no") == entry.load_no:
        entry.status, entry.rows_loaded = "kept", notes["rows_loaded"]
        return None
    try:
        return stage(table, entry)
    finally:
        entry.seconds = round(time.monotonic() - start_time, 3)


def _commit(
    table: Table, entry: AuditEntry, future: Future, approve: ApprovalCallback
) -> Exception | None:
    """Wait for a table's staged write and commit it. Any exception is recorded in the audit entry and returned."""
    try:
        if staged := future.result():
            approve(entry)
            table.replace(staged, load_no=entry.load_no, rows_loaded=entry.rows_loaded)
            entry.status = "loaded"
    except Exception as error:
        entry.status, entry.rows_loaded, entry.error = (
            "failed",
            None,
            describe_error(error),
        )
        return error
    return None


def _load_tables(
    layer: Layer,
    phases: Sequence[Sequence[str]],
    stage: StageCallback,
    approve: ApprovalCallback,
    run: AuditEntry,
) -> None:
    """Stage the tables of each phase in parallel and commit them in order, stopping at the first failure."""
    steps = {name: step for step, name in enumerate(chain(*phases), 1)}
    for names in phases:
        tables = [layer.table(name) for name in names]
        entries = [
            AuditEntry(run.load_no, run.run_no, steps[name], name) for name in names
        ]
        tasks = [
            partial(_stage_unless_loaded, *pair, stage)
            for pair in zip(tables, entries, strict=True)
        ]
        with submitted(layer.spark, *tasks) as futures:
            for table, entry, future in zip(tables, entries, futures, strict=True):
                error = _commit(table, entry, future, approve)
                _write_audit_entry(layer, entry)
                if error is not None:
                    for name in list(steps)[entry.step :]:
                        _write_audit_entry(
                            layer,
                            AuditEntry(
                                run.load_no, run.run_no, steps[name], name, "skipped"
                            ),
                        )
                    raise LoadError(f"{entry.table_name}: {entry.error}") from error


def run_load(
    layer: Layer,
    phases: Sequence[Sequence[str]],
    stage: StageCallback,
    resume: bool = False,
    on_error: OnError = "raise",
    approve: ApprovalCallback = lambda entry: None,
    files_ignored: int | None = None,
) -> LoadRun:
    """Overwrite the tables named in ``phases`` in order, stopping at the first failure.

    Each table is committed together with its load number, so with ``resume`` any process can tell
    which tables the latest load completed and avoid reloading them.
    """
    run = _create_next_run_entry(_journal(layer).latest(), resume)
    start_time = time.monotonic()
    run.files_ignored = files_ignored
    _write_audit_entry(layer, run)
    run.status = "interrupted"
    try:
        _load_tables(layer, phases, stage, approve, run)
        run.status = "finished"
    except LoadError as error:
        run.status, run.error = "failed", str(error)
        if on_error == "raise":
            raise
    finally:
        run.seconds = round(time.monotonic() - start_time, 3)
        _write_audit_entry(layer, run)
    return LoadRun(layer, run.load_no, run.run_no, run.error)
