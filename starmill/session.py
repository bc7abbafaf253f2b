"""Spark sessions for warehouse jobs."""

from collections.abc import Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from starmill.sizing import target_partition_bytes, estimate_shuffle_tasks

SESSION_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.ui.showConsoleProgress": "false",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    # Listing a table's monthly partitions on the driver is faster than launching a listing job.
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "256",
    # One load generates more classes than the default cache size of 100, which would cause repeated recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # No job adds its own classes. With isolation on, executors request every class name the compiler tries to resolve.
    "spark.sql.artifact.isolation.enabled": "false",
    # Capturing the Python call site of every expression triples plan construction time.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Approximate ratio of in-memory size to compressed shuffle size for narrow rows.
_COMPRESSION_RATIO = 8


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session. ``master`` defaults to the one passed to ``spark-submit``."""
    builder = SparkSession.builder.appName("starmill").config(
        map={**SESSION_SETTINGS, **(settings or {})}
    )
    return (builder.master(master) if master else builder).getOrCreate()


@contextmanager
def session_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply ``settings``, restoring the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def use_small_partitions(spark: SparkSession) -> AbstractContextManager[None]:
    """Temporarily lower the advisory partition size for aggregating or sorting narrow rows.

    AQE coalesces shuffle partitions by compressed size, which would otherwise give one task millions of such rows.
    """
    advisory_bytes = max(target_partition_bytes(spark) // _COMPRESSION_RATIO, 1)
    return session_settings(
        spark, {"spark.sql.adaptive.advisoryPartitionSizeInBytes": str(advisory_bytes)}
    )


def create_isolated_session(
    spark: SparkSession, settings: Mapping[str, str]
) -> SparkSession:
    """Create a session with the config of ``spark`` plus ``settings``, so job tuning does not affect the caller."""
    session = spark.newSession()
    inherited_settings = spark.conf.getAll.items() - session.conf.getAll.items()
    for key, value in {**dict(inherited_settings), **settings}.items():
        session.conf.set(key, value)
    return session


def with_concurrent_writers(df: DataFrame, max_open_files: int) -> DataFrame:
    """Configure ``df`` for a partitioned write with up to ``max_open_files`` concurrent writers per task.

    By default, a task first sorts all its rows by partition, buffering them in memory or spilling to disk. The
    sort-based write still applies to small inputs and to the rows that remain once a task reaches the limit.
    """
    if estimate_shuffle_tasks(df) <= 1:
        return df
    spark = df.sparkSession
    view_name = f"starmill_{uuid4().hex}"
    session = create_isolated_session(
        spark, {"spark.sql.maxConcurrentOutputFileWriters": str(max_open_files)}
    )
    df.createGlobalTempView(view_name)
    try:
        return session.table(
            f"{spark.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        spark.catalog.dropGlobalTempView(view_name)
