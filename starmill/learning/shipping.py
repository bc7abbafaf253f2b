"""Predict the number of days an order line will take to ship.

The model is additive: a baseline plus one effect each for customer country, product category and month of
year. Each effect is a median of the residuals (Tukey's median polish), which makes it robust to outliers
such as the occasional shipment that takes months.
"""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from starmill.functions.dates import date_literal
from starmill.functions.text import fold
from starmill.operators.joins import lookup_each
from starmill.plans.gold import Star
from starmill.runtime import materialize

FACTORS = ("country", "category", "month_of_year")

#: Longer shipping times are treated as date errors. This also bounds the cardinality of the median's input.
MAX_DAYS = 365

# Shrinkage prior: a country, category or month with this many order lines gets half of its observed effect.
_PRIOR_LINES = 2


@dataclass(frozen=True)
class ShippingModel:
    """Baseline shipping days and, for each factor, a lookup table mapping its values to an additive ``effect``."""

    usual_days: float
    effects: Mapping[str, DataFrame]

    def predict(self, lines: DataFrame) -> DataFrame:
        """Add ``predicted_days`` to order lines that have the ``FACTORS`` columns."""
        effects = [
            table.toDF(factor, f"{factor}_effect")
            for factor, table in self.effects.items()
        ]
        days = sum(
            (F.zeroifnull(f"{factor}_effect") for factor in self.effects),
            F.lit(self.usual_days),
        )
        return lookup_each(lines, *effects).select(
            *lines.columns, F.greatest(days, F.lit(0.0)).alias("predicted_days")
        )


def fit_shipping_model(shipments: DataFrame) -> ShippingModel:
    """Fit the model on the ``FACTORS`` of rows with non-null ``actual_days``.

    The input is scanned once and aggregated into a histogram.
    """
    line_counts = shipments.groupBy(*FACTORS, "actual_days").agg(
        F.count("actual_days").alias("lines")
    )
    histogram = materialize(line_counts.filter("lines > 0"))
    (median_days,) = histogram.agg(
        F.zeroifnull(F.percentile("actual_days", 0.5, F.col("lines")))
    ).first()
    model = ShippingModel(median_days, {})
    median_residual = F.percentile(
        F.col("actual_days") - F.col("predicted_days"), 0.5, F.col("lines")
    )
    for factor in FACTORS:
        effect = (
            median_residual * F.sum("lines") / (F.sum("lines") + _PRIOR_LINES)
        ).alias("effect")
        effects = materialize(model.predict(histogram).groupBy(factor).agg(effect))
        model = ShippingModel(median_days, {**model.effects, factor: effects})
    return model


def forecast_shipping_days(star: Star, cutoff: date) -> DataFrame:
    """Return actual and predicted shipping days for fact rows ordered on or after ``cutoff``.

    The model is trained on rows shipped before ``cutoff``.
    """
    days = F.datediff("shipping_date", "order_date")
    sales = star.sales("country", "category").withColumns(
        {
            "country": F.coalesce(fold("country"), F.lit("")),
            "category": F.coalesce(fold("category"), F.lit("")),
            "month_of_year": F.month("order_date"),
            "actual_days": F.when(days.between(0, MAX_DAYS), days),
        }
    )
    model = fit_shipping_model(
        sales.filter(F.col("shipping_date") < date_literal(cutoff))
    )
    lines = model.predict(sales.filter(F.col("order_date") >= date_literal(cutoff)))
    return lines.select(
        "order_number",
        "product_key",
        "customer_key",
        "order_date",
        "actual_days",
        "predicted_days",
    )
