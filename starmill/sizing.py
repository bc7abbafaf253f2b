"""DataFrame size estimates based on optimizer statistics and session config. None of these trigger a Spark job."""

from pyspark.sql import Column, DataFrame, SparkSession

# Approximate ratio of shuffle size to Parquet size.
_EXPANSION_FACTOR = 8


def largest_input_bytes(df: DataFrame) -> int:
    """Return the size in bytes of the largest input in the plan of ``df``."""
    leaves = df._jdf.queryExecution().analyzed().collectLeaves()
    return max(
        int(leaves.apply(index).computeStats().sizeInBytes())
        for index in range(leaves.size())
    )


def broadcast_threshold_bytes(spark: SparkSession) -> int:
    """Return the session's auto broadcast join threshold, which is negative if disabled."""
    return spark._jsparkSession.sessionState().conf().autoBroadcastJoinThreshold()


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether ``df`` is within the broadcast threshold. Spark tends to overestimate sizes after joins."""
    estimated_bytes = int(
        df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    )
    return estimated_bytes <= broadcast_threshold_bytes(df.sparkSession)


def target_partition_bytes(spark: SparkSession) -> int:
    """Return the session's advisory shuffle partition size in bytes."""
    advisory_size = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    return getattr(
        spark._jvm, "org.apache.spark.network.util.JavaUtils"
    ).byteStringAsBytes(advisory_size)


def estimate_shuffle_tasks(df: DataFrame) -> int:
    """Estimate how many target-size shuffle partitions the largest input of ``df`` would fill."""
    return (
        largest_input_bytes(df)
        * _EXPANSION_FACTOR
        // target_partition_bytes(df.sparkSession)
    )


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_partition_count(df: DataFrame) -> int:
    """Choose a partition count for ``df`` that uses the whole cluster, capped at ``spark.sql.shuffle.partitions``."""
    spark = df.sparkSession
    return min(
        max(spark.sparkContext.defaultParallelism, estimate_shuffle_tasks(df)),
        shuffle_partitions(spark),
    )


def repartition_for_fanout(df: DataFrame, *keys: Column | str) -> DataFrame:
    """Hash-partition before a fan-out. The explicit partition count stops AQE from coalescing small partitions."""
    return df.repartition(choose_partition_count(df), *keys)
