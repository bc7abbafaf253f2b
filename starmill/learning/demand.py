"""Top-down monthly demand forecast: total expected order lines times each product's expected share.

Most products have sales too sparse for their own time series. Trend and baseline seasonality come from total
demand, and each product's seasonality is shrunk toward that baseline according to its sales volume.
"""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from starmill.functions.dates import date_literal, truncate_to_month
from starmill.functions.measures import total
from starmill.operators.columns import drop_null_keys
from starmill.runtime import materialize

# Half-life of the exponential recency decay, in months.
_HALF_LIFE = 18

# Number of in-season order lines at which a product's own seasonality and the baseline have equal weight.
_SEASONAL_PRIOR_WEIGHT = 10

# Probability that each additional order line in a month is just an outlier date.
_STRAY_CHANCE = 0.6


def forecast_monthly_totals(
    lines_by_age: Mapping[int, int], months: int
) -> list[float]:
    """Forecast total order lines per month with a seasonal naive model adjusted for year-over-year growth.

    ``lines_by_age`` holds the line counts of past months with sales, where age 1 is the most recent month. The
    fewer lines last year's month had, the more it is shrunk toward the recency-weighted mean. Growth is measured
    on the months present in both years and scaled by the fraction of the year they cover.
    """
    min_age = min(lines_by_age, default=0)
    weights = {age: 0.5 ** ((age - min_age) / _HALF_LIFE) for age in lines_by_age}
    mean = sum(weight * lines_by_age[age] for age, weight in weights.items()) / (
        sum(weights.values()) or 1
    )
    paired_ages = [
        age for age in range(1, 13) if age in lines_by_age and age + 12 in lines_by_age
    ]
    last_year, year_before = (
        sum(lines_by_age[age + lag] for age in paired_ages) for lag in (0, 12)
    )
    growth = (
        len(paired_ages)
        / 12
        * (last_year - year_before)
        / max(last_year, year_before, 1)
    )
    seasonal_naive = [lines_by_age.get(12 - step % 12, 0) for step in range(months)]
    return [
        (lines + (mean - lines) * _STRAY_CHANCE**lines) * (1 + growth)
        for lines in seasonal_naive
    ]


def _add_forecast_weights(monthly: DataFrame, months: int) -> DataFrame:
    """Explode by forecast ``step`` and weight line counts by recency (``recent``) and also by season (``seasonal``).

    The weights are binary fractions, so their floating-point sums do not depend on summation order.
    """
    decay = F.when(
        F.col("age") > 0, F.ceil(F.pow(0.5, F.col("age") / _HALF_LIFE) * 256) / 256
    )
    months_apart = F.abs(F.pmod(F.col("age") + F.col("step") + 6, 12) - 6)
    season_weight = (
        F.when(months_apart == 0, 1.0).when(months_apart == 1, 0.75).otherwise(0.0)
    )
    steps = monthly.withColumn(
        "step", F.explode(F.sequence(F.lit(0), F.lit(months - 1)))
    )
    return steps.withColumns(
        {
            "recent": F.col("lines") * decay,
            "seasonal": F.col("lines") * decay * season_weight,
        }
    )


def forecast_demand(lines: DataFrame, cutoff: date, months: int = 6) -> DataFrame:
    """Return forecast and actual line counts for ``months`` months from ``cutoff``, per product sold before it."""
    if cutoff.day != 1:
        raise ValueError(f"The cutoff must be the first day of a month, not {cutoff}")
    monthly = materialize(
        drop_null_keys(lines, "product_number", "order_date")
        .groupBy("product_number", truncate_to_month("order_date").alias("month"))
        .agg(F.count("*").alias("lines"))
        .select(
            "product_number",
            F.months_between(date_literal(cutoff), "month").cast("int").alias("age"),
            "lines",
        )
    )
    monthly_totals = materialize(
        monthly.filter("age > 0").groupBy("age").agg(F.sum("lines").alias("lines"))
    )
    forecast_totals = forecast_monthly_totals(dict(monthly_totals.collect()), months)

    # Compute each product's share only over the months since its first sale, so new products are not penalised.
    cumulative_window = Window.partitionBy("step").orderBy("age")
    cumulative_totals = _add_forecast_weights(monthly_totals, months).select(
        "step",
        "age",
        *[
            F.sum(name).over(cumulative_window).alias(f"all_{name}")
            for name in ("recent", "seasonal")
        ],
    )
    products = (
        _add_forecast_weights(monthly, months)
        .groupBy("product_number", "step")
        .agg(
            F.max("age").alias("age"),
            F.sum("recent").alias("recent"),
            F.sum("seasonal").alias("seasonal"),
            total(F.when(F.col("age") == -F.col("step"), F.col("lines"))).alias(
                "actual_lines"
            ),
        )
    )
    share = F.col("recent") / F.col("all_recent")
    seasonal_index = (F.col("seasonal") + _SEASONAL_PRIOR_WEIGHT) / (
        share * F.col("all_seasonal") + _SEASONAL_PRIOR_WEIGHT
    )
    return products.join(cumulative_totals, ["step", "age"]).select(
        "product_number",
        F.add_months(date_literal(cutoff), "step").alias("forecast_month"),
        (F.get(F.lit(forecast_totals), "step") * share * seasonal_index).alias(
            "forecast_lines"
        ),
        "actual_lines",
    )
