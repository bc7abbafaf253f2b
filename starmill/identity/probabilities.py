"""Unsupervised probabilistic record linkage for customer accounts (Fellegi and Sunter, 1969).

Each attribute of a pair compares as 'same', 'close' (edit distance 1), 'different' or 'unknown'. Its match weight
depends on the ratio of that outcome's probability among matches (m) to its probability among non-matches (u).
The u probabilities come from value frequencies, so a rare name carries more weight than a common one. The
m probabilities and the prior match rate are estimated by expectation maximisation (EM).
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starmill.identity.candidates import (
    ATTRIBUTES,
    IDENTITY_ATTRIBUTES,
    UNKNOWN,
    generate_candidate_pairs,
    normalize_accounts,
)
from starmill.operators.joins import lookup
from starmill.operators.pairs import generate_linked_pairs
from starmill.runtime import run_in_parallel, materialize

OUTCOMES = ("same", "close", "different", "unknown")
_SAME, _CLOSE, _DIFFERENT, _UNKNOWN = range(len(OUTCOMES))

# Initial m probability of each outcome for EM, also used as a smoothing prior with the weight of one pair.
_INITIAL_RATES = np.array([0.8, 0.07, 0.03, 0.1])

# Approximate number of equally frequent values within one edit of a given value.
_NEAR_VALUES = 10


@dataclass(frozen=True)
class MatchModel:
    """The prior log odds that two random accounts match, and the log m probabilities per attribute and outcome."""

    prior_log_odds: float
    log_rates: np.ndarray

    def probability(self) -> Column:
        """Return the posterior match probability of a compared pair."""
        log_odds = self.prior_log_odds - F.col("log_chance")
        for name, log_m_probs in zip(ATTRIBUTES, self.log_rates, strict=True):
            log_odds += F.get(F.lit(log_m_probs.tolist()), name)
        return 1 / (1 + F.exp(-log_odds))


def _compare_pairs(
    pairs: DataFrame, frequencies: DataFrame, account_count: int
) -> DataFrame:
    """Compute each pair's ``OUTCOMES`` index per attribute and its joint log u probability (``log_chance``)."""
    stack_args = ", ".join(f"'{name}', a.{name}, b.{name}" for name in ATTRIBUTES)
    value_pairs = pairs.selectExpr(
        "*", f"stack({len(ATTRIBUTES)}, {stack_args}) AS (attribute, value_a, value_b)"
    )
    relative_freqs = frequencies.select(
        "attribute", "value", F.col("count") / (account_count + 1)
    )
    for side in "ab":
        join_keys = ["attribute", f"value_{side}"]
        value_pairs = lookup(
            value_pairs, relative_freqs.toDF(*join_keys, f"share_{side}"), join_keys
        )

    mean_freq = (F.col("share_a") + F.col("share_b")) / 2
    missing_freq = F.coalesce(
        *[
            F.when(F.col(f"value_{side}") == UNKNOWN, F.col(f"share_{side}"))
            for side in "ab"
        ]
    )
    outcome = (
        F.when(F.isnotnull(missing_freq), _UNKNOWN)
        .when(F.col("value_a") == F.col("value_b"), _SAME)
        .when(
            F.col("attribute").isin(*IDENTITY_ATTRIBUTES)
            & (F.levenshtein("value_a", "value_b", 1) == 1),
            _CLOSE,
        )
        .otherwise(_DIFFERENT)
    )
    u_probs = F.array(
        mean_freq,
        F.least(mean_freq * _NEAR_VALUES, 1 - mean_freq),
        1 - mean_freq,
        missing_freq * (2 - missing_freq),
    )
    scored = value_pairs.withColumn("outcome", outcome).withColumn(
        "log_chance", F.log(F.get(u_probs, "outcome"))
    )
    return scored.groupBy(*pairs.columns).agg(
        *[
            F.max(F.when(F.col("attribute") == name, F.col("outcome"))).alias(name)
            for name in ATTRIBUTES
        ],
        # Sum as decimals so the result does not depend on row order.
        F.sum(F.col("log_chance").cast("decimal(12, 8)"))
        .cast("double")
        .alias("log_chance"),
    )


def _fit_match_model(
    comparisons: DataFrame, account_count: int, iterations: int = 100
) -> MatchModel:
    """Fit the model by EM on comparison pattern counts, a table whose size is independent of the data volume."""
    patterns = (
        comparisons.groupBy(*ATTRIBUTES, F.rint(F.col("log_chance") * 4) / 4)
        .sum("weight")
        .collect()
    )
    pattern_matrix = np.array(sorted(patterns), dtype=float).reshape(
        -1, len(ATTRIBUTES) + 2
    )
    outcomes = pattern_matrix[:, :-2]
    log_u_probs = pattern_matrix[:, -2]
    pattern_counts = pattern_matrix[:, -1]
    one_hot_outcomes = outcomes[:, :, None] == np.arange(len(OUTCOMES))
    total_pairs = account_count * (account_count - 1) / 2

    expected_matches = pattern_counts / 2
    m_probs = np.tile(_INITIAL_RATES, (len(ATTRIBUTES), 1))
    for _ in range(iterations):
        model = MatchModel(
            float(
                np.log(
                    (expected_matches.sum() + 1)
                    / (total_pairs - expected_matches.sum() + 1)
                )
            ),
            np.log(m_probs),
        )
        log_odds = (
            model.prior_log_odds
            + (one_hot_outcomes * model.log_rates).sum(axis=(1, 2))
            - log_u_probs
        )
        expected_matches = pattern_counts / (1 + np.exp(-log_odds))
        outcome_counts = (
            np.tensordot(expected_matches, one_hot_outcomes, axes=1) + _INITIAL_RATES
        )
        m_probs = outcome_counts / outcome_counts.sum(axis=1, keepdims=True)
    return model


def compute_match_probabilities(customers: DataFrame) -> DataFrame:
    """Return candidate customer id pairs with their match probability and per-attribute comparison outcomes."""
    accounts = materialize(normalize_accounts(customers))
    attribute_values = accounts.unpivot([], list(ATTRIBUTES), "attribute", "value")
    pairs, frequencies, account_count = run_in_parallel(
        customers.sparkSession,
        lambda: generate_candidate_pairs(accounts),
        lambda: materialize(attribute_values.groupBy("attribute", "value").count()),
        accounts.count,
    )
    comparisons = materialize(_compare_pairs(pairs, frequencies, account_count))
    model = _fit_match_model(comparisons, account_count)

    outcomes = [
        F.get(F.lit(list(OUTCOMES)), name).alias(f"{name}_match") for name in ATTRIBUTES
    ]
    score = F.struct(model.probability().alias("match_probability"), *outcomes)
    links = comparisons.select("a", "b", score).toDF("group_a", "group_b", "score")
    members = accounts.select(F.struct(*ATTRIBUTES), "customer_id").toDF(
        "group", "member"
    )
    linked_members = lookup(
        members,
        comparisons.selectExpr("explode(array(a, b)) AS group"),
        "group",
        "left_semi",
    )
    # An id may have several dimension rows, so keep the highest score for each pair of ids.
    best_scores = (
        generate_linked_pairs(linked_members, links)
        .filter("a < b")
        .groupBy("a", "b")
        .agg(F.max("score").alias("best"))
    )
    return best_scores.selectExpr("a AS customer_id_a", "b AS customer_id_b", "best.*")
