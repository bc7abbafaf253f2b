"""Backfill a streaming job by replaying historical deliveries and files.

The history is written once, partitioned by replay round (``wave``). Each round is moved into the job's inbox, and
the job resumes from its checkpoint, catches up and stops, as it does when a scheduler runs it after every delivery.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from starmill.functions.dates import ntz_to_instant
from starmill.operators.columns import union_by_name
from starmill.runtime import create_scratch_folder
from starmill.session import create_isolated_session
from starmill.sizing import largest_input_bytes, choose_partition_count
from starmill.sources.extracts import read_deliveries
from starmill.sources.folders import Folder
from starmill.sources.landing import RESTORED, restore_files

REPLAY_ROUNDS = 3

_MIN_PARTITION_BYTES = 128 * 2**10


def _release(
    homes: Sequence[Folder], waves: int, start: Callable[[], StreamingQuery]
) -> None:
    for round_id in range(waves):
        for root in homes:
            (root / "inbox").create()
            staged = root / f"held/wave={round_id}"
            if staged.exists():
                staged.move_to(root / f"inbox/wave-{round_id}")
        start().awaitTermination()


def replay_deliveries(
    start: Callable[..., StreamingQuery],
    *deliveries: DataFrame,
    waves: int = REPLAY_ROUNDS,
) -> None:
    """Replay each of ``deliveries`` as a separate stream to ``start``, in equal intervals of ``delivered_at``."""
    spark = deliveries[0].sparkSession
    epoch_seconds = F.unix_seconds(ntz_to_instant(F.col("delivered_at")))
    timestamps = union_by_name(
        df.select(epoch_seconds.alias("second")) for df in deliveries
    )
    min_seconds, max_seconds = timestamps.selectExpr(
        "zeroifnull(min(second))", "zeroifnull(max(second))"
    ).first()
    round_id = F.floor(
        (epoch_seconds - min_seconds) * waves / (max_seconds - min_seconds + 1)
    )

    roots = [Folder(spark, create_scratch_folder(spark, "replay")) for _ in deliveries]
    for root, df in zip(roots, deliveries, strict=True):
        df.withColumn("wave", round_id).write.partitionBy("wave").parquet(
            (root / "held").path
        )

    # State store partitions add overhead to every batch and are never coalesced, so use few for small inputs.
    num_partitions = min(
        choose_partition_count(timestamps),
        2 + largest_input_bytes(timestamps) // _MIN_PARTITION_BYTES,
    )
    session = create_isolated_session(
        spark, {"spark.sql.shuffle.partitions": str(num_partitions)}
    )

    def resume_stream() -> StreamingQuery:
        sources = zip(roots, deliveries, strict=True)
        return start(
            *[
                read_deliveries(session, (root / "inbox").path, df.schema)
                for root, df in sources
            ]
        )

    _release(roots, waves, resume_stream)


def replay_files(
    start: Callable[[str], StreamingQuery],
    archive: DataFrame,
    waves: int = REPLAY_ROUNDS,
) -> None:
    """Restore files from archived lines and replay them, as whole files, into the folder passed to ``start``."""
    root = Folder(
        archive.sparkSession, create_scratch_folder(archive.sparkSession, "replay")
    )
    restore_files(
        archive.withColumn("wave", F.pmod(F.xxhash64("file_name"), waves)),
        (root / "inbox").path,
    )
    (root / "inbox" / RESTORED).move_to(root / "held")
    _release([root], waves, lambda: start((root / "inbox").path))
