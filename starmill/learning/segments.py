"""Customer segmentation by recency, frequency and monetary value (RFM)."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.runtime import materialize

MEASURES = ("recency_days", "order_count", "sales_amount")

_BUYERS_PER_TASK, _MIN_TASKS = 1_000_000, 8

# K-means has converged once no centroid moves by more than this many standard deviations.
_TOLERANCE = 0.01


def segment_buyers(
    measures: DataFrame, n_segments: int = 5, seed: int = 0
) -> DataFrame:
    """Add ``segment`` to the output of ``compute_rfm_measures``, using k-means on the standardised log measures.

    The log transform keeps a few very large customers from dominating the clusters. Initial centroids are sampled
    per partition, so partitioning and sort order depend only on customer id and row count, for reproducibility.
    """
    customers = materialize(measures)
    log_cols = [F.log1p(F.greatest(name, F.lit(0))) for name in MEASURES]
    moments = F.array(
        *[
            F.struct(F.round(F.avg(col), 9), F.round(F.stddev_pop(col), 9))
            for col in log_cols
        ]
    )
    customer_count, stats = customers.agg(F.count("*"), moments).first()
    if customer_count == 0:
        return customers.withColumn("segment", F.lit(0))

    scaled = F.array(
        *[
            (col - mean) / (stddev or 1.0)
            for col, (mean, stddev) in zip(log_cols, stats, strict=True)
        ]
    )
    with_features = customers.withColumn("features", array_to_vector(scaled))
    n_partitions = max(customer_count // _BUYERS_PER_TASK, _MIN_TASKS)
    training = with_features.repartition(
        n_partitions, "customer_id"
    ).sortWithinPartitions("customer_id")
    model = KMeans(
        k=n_segments, seed=seed, tol=_TOLERANCE, maxIter=100, predictionCol="segment"
    ).fit(training)
    return model.transform(with_features).drop("features")
