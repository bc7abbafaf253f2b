"""Runtime utilities for Spark jobs: shared scratch storage, materialization and concurrency."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import ExitStack, contextmanager
from contextvars import ContextVar, copy_context
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from starmill.sources.folders import Folder, TemporaryFolder

_scratch_scope: ContextVar[ExitStack] = ContextVar("scratch_scope")


def checkpoint_root(spark: SparkSession) -> str:
    """Return the shared checkpoint folder (``spark.checkpoint.dir``). Only local sessions fall back to a temp folder."""
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if root:
        return root
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that every executor can reach."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="starmill-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a temporary folder on shared storage, deleted when its ``scratch_scope`` or the application ends."""
    folder = TemporaryFolder(Folder(spark, checkpoint_root(spark)), label)
    if scope := _scratch_scope.get(None):
        scope.callback(folder.remove)
    return folder.path


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete scratch folders created in the wrapped block or function on exit. All results must be written to tables."""
    with ExitStack() as scope:
        scope.callback(_scratch_scope.reset, _scratch_scope.set(scope))
        yield


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to Parquet on shared storage and return a DataFrame that reads it back.

    The result is computed once, survives executor loss and freezes partition-dependent values. It also gives
    the optimizer accurate size statistics for deciding whether to broadcast the table.
    """
    spark = rows.sparkSession
    path = f"{create_scratch_folder(spark, 'stage')}/rows"
    rows.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def small_frame(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame, such as a job summary, via Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


@contextmanager
def submitted(spark: SparkSession, *tasks: Callable[[], Any]) -> Iterator[list[Future]]:
    """Submit independent Spark jobs concurrently, yield their futures and wait for all of them on exit."""
    with ThreadPoolExecutor(max(len(tasks), 1)) as pool:
        yield [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(task))
            for task in tasks
        ]


def run_in_parallel(spark: SparkSession, *tasks: Callable[[], Any]) -> list[Any]:
    """Run independent Spark jobs concurrently and return their results in submission order."""
    with submitted(spark, *tasks) as futures:
        return [future.result() for future in futures]


def describe_error(error: Exception) -> str:
    """Return the exception type and the first line of its message, omitting Spark's stack trace."""
    message = str(error).strip().partition("\n")[0]
    return f"{type(error).__name__}: {message}"
