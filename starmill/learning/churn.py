"""Customer churn prediction."""

from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import date_literal
from starmill.operators.columns import drop_null_keys
from starmill.runtime import materialize, small_frame

_REGULARISATION = 0.001


def _aggregate_history_before(cutoff: date) -> Column:
    """Aggregate a customer's distinct order dates strictly before ``cutoff`` into recency, tenure and frequency."""
    days_ago = F.when(
        F.col("order_date") < date_literal(cutoff),
        F.datediff(date_literal(cutoff), "order_date"),
    )
    return F.struct(
        F.min(days_ago).alias("days_since_last"),
        F.max(days_ago).alias("days_since_first"),
        F.count(days_ago).alias("visits"),
        F.count_if(days_ago <= 365).alias("visits_last_year"),
    )


def _is_inactive_from(start_date: date, days: int) -> Column:
    return (
        F.count_if(
            F.datediff("order_date", date_literal(start_date)).between(0, days - 1)
        )
        == 0
    )


def _build_features(history: Column) -> list[Column]:
    visits_missed = history.days_since_last * history.visits / history.days_since_first
    measures = (
        history.days_since_last,
        history.days_since_first,
        history.visits,
        history.visits_last_year,
    )
    return [F.log1p(value) for value in (*measures, visits_missed)]


def churn_scores(lines: DataFrame, cutoff: date, days: int = 180) -> DataFrame:
    """Return the churn probability and actual outcome for each customer who ordered before ``cutoff``.

    Churn means no order within ``days`` days starting at the cutoff. A logistic regression is trained on the last
    complete window: features use the history up to ``days`` before the cutoff, and the label is whether the
    customer was inactive between then and the cutoff.
    """
    training_cutoff = cutoff - timedelta(days)
    order_dates = (
        drop_null_keys(lines, "customer_id", "order_date")
        .select("customer_id", "order_date")
        .distinct()
    )
    customers = materialize(
        order_dates.groupBy("customer_id")
        .agg(
            _aggregate_history_before(training_cutoff).alias("earlier"),
            _is_inactive_from(training_cutoff, days).cast("double").alias("label"),
            _aggregate_history_before(cutoff).alias("latest"),
            _is_inactive_from(cutoff, days).alias("churned"),
        )
        .filter("latest.visits > 0")
    )

    features = _build_features(F.col("earlier"))
    examples = customers.filter("earlier.visits > 0").select(
        F.array(*features).alias("features"), "label"
    )
    # Add one all-zero example per class so the model can be fitted on single-class or empty training data.
    dummy_rows = [([0.0] * len(features), label) for label in (0.0, 1.0)]
    training = examples.union(
        small_frame(
            lines.sparkSession, dummy_rows, "features array<double>, label double"
        )
    )
    classifier = LogisticRegression(regParam=_REGULARISATION, family="binomial")
    model = classifier.fit(training.withColumn("features", array_to_vector("features")))

    # Round the coefficients for determinism: their last digits depend on task completion order.
    log_odds = F.lit(round(model.intercept, 6))
    for weight, feature in zip(
        model.coefficients, _build_features(F.col("latest")), strict=True
    ):
        log_odds += round(float(weight), 6) * feature
    return customers.select(
        "customer_id",
        (1 / (1 + F.exp(-log_odds))).alias("churn_probability"),
        "churned",
    )
