import os
from functools import partial
from pathlib import Path
from threading import Event, Thread

import pytest
from pyspark.sql import DataFrameWriter

from starmill.runtime import small_frame
from starmill.session import build_session, session_settings
from tests.compare import LARGE_DATA_SETTINGS, assert_scalable
from tests.datasets import generate_edge_case_tables, write_extracts
from tests.workload import LOW_BROADCAST_SETTINGS, generate_skewed_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        # Thousands of tiny jobs run faster without the JVM's optimising JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -XX:+UseParallelGC",
        "spark.sql.shuffle.partitions": "4",
        # The recovery tests lose shuffle output far more often than a cluster would.
        "spark.stage.maxConsecutiveAttempts": "100",
        # A zone with daylight saving time exposes any logic that depends on the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
    }
    session = build_session("local[*]", settings)
    session.sparkContext.setLogLevel("OFF")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def frame(spark):
    """Return a factory that creates a DataFrame from rows and a schema."""
    return partial(small_frame, spark)


def sample_folder(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample extracts sf0.001 and sf0.01.",
            pytrace=False,
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


@pytest.fixture(scope="session")
def small_folder() -> str:
    return sample_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_folder() -> str:
    return sample_folder("sf0.01")


@pytest.fixture(scope="session")
def awkward_folder(tmp_path_factory) -> str:
    return write_extracts(
        tmp_path_factory.mktemp("awkward"), generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def busy_folder(tmp_path_factory) -> str:
    return write_extracts(tmp_path_factory.mktemp("busy"), generate_skewed_tables())


@pytest.fixture
def few_broadcasts(spark):
    with session_settings(spark, LOW_BROADCAST_SETTINGS):
        yield


@pytest.fixture
def as_if_large(spark):
    with session_settings(spark, LARGE_DATA_SETTINGS):
        yield


@pytest.fixture(scope="module")
def scalable_writes():
    """Apply ``assert_scalable`` to every Parquet write, including intermediate results."""
    original_write = DataFrameWriter.parquet

    def checked_write(writer, *args, **kwargs):
        assert_scalable(writer._df)
        return original_write(writer, *args, **kwargs)

    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(DataFrameWriter, "parquet", checked_write)
        yield


@pytest.fixture
def retried_stages(spark) -> set[int]:
    """Simulate one worker loss during each multi-task stage, and collect the IDs of the retried stages."""
    context = spark.sparkContext._jsc.sc()
    tracker = spark.sparkContext.statusTracker()
    host = context.env().blockManager().blockManagerId().host()
    injected_stage_ids = set()
    retried_stage_ids = set()
    stop_event = Event()

    def inject_worker_loss() -> None:
        while not stop_event.wait(0.002):
            for stage in filter(
                None, map(tracker.getStageInfo, tracker.getActiveStageIds())
            ):
                if stage.currentAttemptId > 0:
                    retried_stage_ids.add(stage.stageId)
                elif stage.stageId not in injected_stage_ids and stage.numTasks > 1:
                    injected_stage_ids.add(stage.stageId)
                    context.dagScheduler().workerRemoved(
                        "worker", host, "lost for the test"
                    )

    fault_injector = Thread(target=inject_worker_loss)
    fault_injector.start()
    yield retried_stage_ids
    stop_event.set()
    fault_injector.join()
