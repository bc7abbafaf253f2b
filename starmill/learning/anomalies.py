"""Detect order lines that are anomalous for their product or customer, such as a mistyped price or quantity.

Measures are compared on a log scale with leave-one-out group statistics, so an outlier cannot mask itself.
Estimates for small groups are shrunk toward the global statistics (empirical Bayes).
Each group needs only a count, a sum and a sum of squares, which are partially aggregated before the shuffle.
"""

from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.functions.text import fold
from starmill.operators.columns import drop_null_keys, union_by_name
from starmill.operators.joins import lookup_dimensions
from starmill.operators.ordering import add_row_numbers
from starmill.plans.gold import FACT_COLUMN_MAP, Star
from starmill.runtime import run_in_parallel, materialize

#: The signals evaluated for each grouping key.
SIGNALS = {
    "product_key": ("price_for_product", "quantity_for_product"),
    "customer_key": ("amount_for_customer",),
    "category": ("markup_for_category",),
}

# Prior weight of the pooled within-group variance, as a pseudo-count of order lines.
_PRIOR_LINES = 10


class SignalStats(NamedTuple):
    """Global statistics of a signal: mean, within-group variance and between-group variance."""

    mean: float
    within: float
    between: float


def _build_signal_columns() -> dict[str, Column]:
    def log_scale(measure: str) -> Column:
        # Like 100 * log, but defined for zeros and negative values (returns). Rounding to integers keeps sums exact.
        return F.signum(measure) * F.rint(
            100 * F.asinh(F.abs(F.col(measure).cast("double")))
        )

    return {
        "price_for_product": log_scale("price"),
        "quantity_for_product": log_scale("quantity"),
        "amount_for_customer": log_scale("sales_amount"),
        "markup_for_category": F.when(
            F.col("product_cost") > 0, log_scale("price") - log_scale("product_cost")
        ),
    }


def _compute_signal_stats(
    n_groups: int, n_lines: int | None, total: float, sum_sq: float, explained_ss: float
) -> SignalStats:
    if not n_lines:
        return SignalStats(0.0, 1.0, 1.0)
    total_var = sum_sq / n_lines - (total / n_lines) ** 2
    within_var = (
        (sum_sq - explained_ss) / (n_lines - n_groups)
        if n_lines > n_groups
        else total_var
    )
    return SignalStats(
        total / n_lines, max(within_var, 1.0), max(total_var - within_var, 1.0)
    )


def _fit_group_stats(
    lines: DataFrame, key: str
) -> tuple[DataFrame, dict[str, SignalStats]]:
    """Return each signal's count, sum and sum of squares grouped by ``key``, and its global statistics."""

    def aggregate_signal(signal: str) -> Column:
        sums = [
            F.sum(signal).alias("total"),
            F.sum(F.col(signal) ** 2).alias("squares"),
        ]
        return F.struct(F.count(signal).alias("lines"), *sums).alias(f"{signal}_tally")

    def pool_groups(signal: str) -> Column:
        group = F.col(f"{signal}_tally")
        explained_ss = F.sum(F.try_divide(group.total**2, group.lines))
        return F.struct(
            F.count(group.total),
            F.sum(group.lines),
            F.sum(group.total),
            F.sum(group.squares),
            explained_ss,
        )

    with_signals = drop_null_keys(lines, key).withColumns(_build_signal_columns())
    group_stats = materialize(
        with_signals.groupBy(key).agg(*map(aggregate_signal, SIGNALS[key]))
    )
    pooled = group_stats.agg(*map(pool_groups, SIGNALS[key])).first()
    return group_stats, {
        signal: _compute_signal_stats(*sums)
        for signal, sums in zip(SIGNALS[key], pooled, strict=True)
    }


def _leave_one_out_z_score(signal: str, prior: SignalStats) -> Column:
    """Return a line's absolute z-score against the other lines in its group, with shrinkage toward ``prior``."""
    value = F.col(signal)
    group = F.col(f"{signal}_tally")
    loo_count = F.zeroifnull(group.lines - 1)
    loo_sum = F.zeroifnull(group.total - value)
    sum_sq_dev = F.zeroifnull(
        group.squares - value**2 - F.try_divide(loo_sum**2, loo_count)
    )

    prior_weight = prior.within / prior.between
    expected = (loo_sum + prior_weight * prior.mean) / (loo_count + prior_weight)
    variance = (sum_sq_dev + _PRIOR_LINES * prior.within) / (loo_count + _PRIOR_LINES)
    stddev = F.sqrt(
        F.greatest(variance, F.lit(1.0)) * (1 + 1 / (loo_count + prior_weight))
    )
    return F.rint(1000 * F.abs(value - expected) / stddev) / 1000


def compute_anomaly_scores(star: Star, review_threshold: float = 5.0) -> DataFrame:
    """Return every fact row with its ``anomaly_score``, in standard deviations, and the top-scoring ``main_signal``.

    Rows that score at least ``review_threshold`` also get a ``review_rank``, in descending score order.
    """
    # Signals are recomputed from each row's own columns, so they do not need to be materialized or shuffled.
    lines = materialize(
        star.sales("category", "product_cost").withColumn("category", fold("category"))
    )
    fitted = run_in_parallel(
        lines.sparkSession, *[partial(_fit_group_stats, lines, key) for key in SIGNALS]
    )
    z_scores = {
        signal: _leave_one_out_z_score(signal, prior)
        for _, priors in fitted
        for signal, prior in priors.items()
    }
    main_signal = F.coalesce(
        *[
            F.when(F.col(signal) == F.col("anomaly_score"), signal)
            for signal in z_scores
        ]
    )
    scored = materialize(
        lookup_dimensions(lines, *[group_stats for group_stats, _ in fitted])
        .withColumns(_build_signal_columns())
        .withColumns(z_scores)
        .withColumn("anomaly_score", F.greatest(*z_scores, F.lit(0.0)))
        .select(
            *FACT_COLUMN_MAP.values(), "anomaly_score", main_signal.alias("main_signal")
        )
    )
    is_anomaly = F.col("anomaly_score") >= review_threshold
    ranked = add_row_numbers(
        scored.filter(is_anomaly),
        [F.desc("anomaly_score"), *FACT_COLUMN_MAP.values()],
        "review_rank",
    )
    return union_by_name([ranked, scored.filter(~is_anomaly)]).select(
        *scored.columns, "review_rank"
    )
