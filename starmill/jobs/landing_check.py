"""Pre-load validation of a landing folder."""

from collections.abc import Collection

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.operators.columns import union_by_name
from starmill.runtime import small_frame
from starmill.sources.landing import Landing
from starmill.sources.schemas import RAW_SCHEMAS
from starmill.sources.tables import Table


def check_landing(
    spark: SparkSession,
    source: str,
    results_table: Table,
    required: Collection[str] = tuple(RAW_SCHEMAS),
) -> DataFrame:
    """Write and return each file's feed, data line count and status, plus a row for each missing required feed.

    A file's status is 'unknown_feed' if its feed is not required, 'wrong_header' unless line 1 lists the feed's
    columns in order (case-insensitive), and otherwise 'no_data' or 'ready'. A feed without files is 'absent'.
    Only 'absent' is ``blocking``: a load that requires the feed rejects the folder.
    """
    landing = Landing(spark, source)
    header = F.max(
        F.when(F.col("is_header"), F.upper(F.regexp_replace("line", r"\r\z", "")))
    )
    file_stats = (
        landing.lines()
        .groupBy("path")
        .agg(header.alias("header"), F.expr("count_if(NOT is_header) AS data_lines"))
    )
    # The file listing also covers empty files, which have no lines to aggregate.
    file_listing = small_frame(
        spark, landing.feeds_by_path.items(), "path string, feed string"
    )
    files = (
        landing.named(union_by_name([file_stats, file_listing]))
        .groupBy("file_name", "archived_feed")
        .agg(
            F.max("feed").alias("feed"),
            F.max("header").alias("header"),
            F.sum("data_lines").alias("data_lines"),
        )
        .withColumn("feed", F.coalesce("archived_feed", "feed"))
    )
    expected_header = F.coalesce(
        *[
            F.when(F.col("feed") == feed, ",".join(RAW_SCHEMAS[feed].names).upper())
            for feed in RAW_SCHEMAS
        ]
    )
    status = (
        F.when(F.isnull("file_name"), "absent")
        .when(F.isnull("feed") | ~F.col("feed").isin(*required), "unknown_feed")
        .when(~F.col("header").eqNullSafe(expected_header), "wrong_header")
        .when(F.col("data_lines") == 0, "no_data")
        .otherwise("ready")
    )
    results = union_by_name(
        [files, small_frame(spark, zip(landing.absent(required)), "feed string")]
    ).select(
        "feed",
        "file_name",
        F.zeroifnull("data_lines").alias("data_lines"),
        status.alias("status"),
        F.isnull("file_name").alias("blocking"),
    )
    return results_table.replace(results).read()
