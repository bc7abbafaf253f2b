"""Queries that train and apply the models on a folder of extracts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from starmill.defaults import TODAY
from starmill.functions.dates import date_literal
from starmill.learning.anomalies import compute_anomaly_scores
from starmill.learning.categories import predict_categories
from starmill.learning.churn import churn_scores
from starmill.learning.demand import forecast_demand
from starmill.learning.offers import recommend
from starmill.learning.segments import segment_buyers
from starmill.learning.shipping import forecast_shipping_days
from starmill.plans.extracted import order_lines_from_extracts, star_from_extracts
from starmill.plans.queries import gold_dim_products
from starmill.reports.customers import compute_rfm_measures


def customer_segments(
    spark: SparkSession, folder: str, today: date = TODAY
) -> DataFrame:
    """Cluster customers with orders into five segments by recency, frequency and monetary value (RFM)."""
    return segment_buyers(
        compute_rfm_measures(order_lines_from_extracts(spark, folder), today)
    )


def customer_churn_scores(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 6, 1)
) -> DataFrame:
    """Return each customer's probability of not ordering in the 180 days from ``cutoff``, and the actual outcome."""
    return churn_scores(order_lines_from_extracts(spark, folder), cutoff)


def forecast_product_demand(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Return forecast and actual order line counts per product for the six months from ``cutoff``."""
    return forecast_demand(order_lines_from_extracts(spark, folder), cutoff)


def recommend_products(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 6, 1)
) -> DataFrame:
    """Recommend ten products per customer, based on purchases before ``cutoff``."""
    return recommend(
        order_lines_from_extracts(spark, folder).filter(
            F.col("order_date") < date_literal(cutoff)
        )
    )


def infer_product_category(
    spark: SparkSession, folder: str, holdout_start: date = date(2025, 1, 1)
) -> DataFrame:
    """Predict each product's category from its name, cost and product line."""
    return predict_categories(gold_dim_products(spark, folder), holdout_start)


def predict_shipping_days(
    spark: SparkSession, folder: str, cutoff: date = date(2025, 1, 1)
) -> DataFrame:
    """Return predicted and actual days to ship for each line ordered on or after ``cutoff``."""
    return forecast_shipping_days(star_from_extracts(spark, folder), cutoff)


def sales_anomaly_scores(
    spark: SparkSession, folder: str, review_threshold: float = 5.0
) -> DataFrame:
    """Score each fact row for product and customer anomalies, and rank rows at or above ``review_threshold``."""
    return compute_anomaly_scores(star_from_extracts(spark, folder), review_threshold)
