"""Test the models for holdout accuracy, temporal data leakage and valid results on edge-case rows."""

from collections import Counter, defaultdict
from datetime import date

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from starmill.learning import queries
from starmill.learning.anomalies import compute_anomaly_scores
from starmill.learning.categories import predict_categories
from starmill.learning.churn import churn_scores
from starmill.learning.demand import forecast_monthly_totals, forecast_demand
from starmill.learning.offers import PRIOR_PEERS, recommend
from starmill.learning.segments import MEASURES, segment_buyers
from starmill.learning.shipping import fit_shipping_model, forecast_shipping_days
from starmill.plans.extracted import order_lines_from_extracts, star_from_extracts
from starmill.plans.gold import Star
from starmill.registry import discover_queries
from tests.compare import assert_rows, assert_scalable, to_multiset
from tests.workload import ORDER_LINE_COUNT, recorded_writes

NEW_YEAR = date(2025, 1, 1)
SUMMER = date(2025, 6, 1)

PREDICTION_CONSTRAINTS = {
    "customer_segments": "segment BETWEEN 0 AND 4",
    "customer_churn_scores": "churn_probability BETWEEN 0 AND 1",
    "forecast_product_demand": "forecast_lines BETWEEN 0 AND 1e6",
    "recommend_products": "score BETWEEN 0 AND 1",
    "infer_product_category": "predicted_category IN ('SHELTER', 'CLIMBING')",
    "predict_shipping_days": "predicted_days BETWEEN 0 AND 1e6",
    "sales_anomaly_scores": "anomaly_score BETWEEN 0 AND 1e6",
}


def table(df) -> pd.DataFrame:
    return df.toArrow().to_pandas()


@pytest.mark.parametrize("name", discover_queries("learning"))
def test_predictions_are_valid_for_edge_case_and_empty_inputs(
    spark, awkward_folder, empty_folder, scalable_writes, name
):
    result_df = discover_queries()[name](spark, awkward_folder)
    assert_scalable(result_df)
    assert_rows(
        result_df.selectExpr(PREDICTION_CONSTRAINTS[name]).distinct(), [(True,)]
    )
    empty_df = discover_queries()[name](spark, empty_folder)
    assert (empty_df.dtypes, empty_df.count()) == (result_df.dtypes, 0)


def test_segments_are_compact_and_deterministic(spark, medium_folder):
    segments_df = queries.customer_segments(spark, medium_folder)
    buyers = table(segments_df)
    log_features = np.log1p(buyers[list(MEASURES)].clip(lower=0))
    points = (log_features - log_features.mean()) / log_features.std(ddof=0)
    distances = (
        (points.to_numpy()[:, None] - points.groupby(buyers.segment).mean().to_numpy())
        ** 2
    ).sum(axis=2)
    assert (distances.argmin(axis=1) == buyers.segment).mean() > 0.98
    assert distances[buyers.index, buyers.segment].sum() < 0.3 * points.size
    assert to_multiset(
        segment_buyers(segments_df.drop("segment").repartition(3))
    ) == to_multiset(segments_df)


def test_buyers_with_identical_features_share_a_segment(frame):
    features_df = frame(
        [(id_, 3, 1, -5) for id_ in range(3)],
        f"customer_id int, {' int, '.join(MEASURES)} int",
    )
    assert_rows(segment_buyers(features_df).select("segment"), [(0,)] * 3)


def test_churn_scores_have_high_auc_and_are_calibrated(spark, medium_folder):
    buyers = table(queries.customer_churn_scores(spark, medium_folder))
    churned, retained = (
        buyers.churn_probability[buyers.churned == outcome].to_numpy()
        for outcome in (True, False)
    )
    assert (churned[:, None] > retained).mean() > 0.8
    assert buyers.churn_probability.mean() == pytest.approx(
        buyers.churned.mean(), abs=0.08
    )


def test_buyer_is_churned_without_order_within_180_days_of_cutoff(frame):
    next_orders = {
        1: date(2025, 6, 1),
        2: date(2025, 11, 27),
        3: date(2025, 11, 28),
        4: None,
    }
    rows = [
        (id_, day)
        for id_, next_date in next_orders.items()
        for day in (date(2025, 5, 31), next_date)
    ] + [(5, SUMMER)]
    scores_df = churn_scores(frame(rows, "customer_id bigint, order_date date"), SUMMER)
    assert_rows(
        scores_df, [(1, 0.5, False), (2, 0.5, False), (3, 0.5, True), (4, 0.5, True)]
    )


@pytest.mark.parametrize(
    "model, outcome", [(churn_scores, "churned"), (forecast_demand, "actual_lines")]
)
def test_lines_on_or_after_cutoff_do_not_leak_into_predictions(
    spark, small_folder, model, outcome
):
    lines_df = order_lines_from_extracts(spark, small_folder)
    train_df = lines_df.where(F.col("order_date") < NEW_YEAR).repartition(3)
    assert to_multiset(model(train_df, NEW_YEAR).drop(outcome)) == to_multiset(
        model(lines_df, NEW_YEAR).drop(outcome)
    )


def test_demand_forecasts_beat_prior_year_average(spark, medium_folder):
    forecasts = table(queries.forecast_product_demand(spark, medium_folder))
    lines = table(
        order_lines_from_extracts(spark, medium_folder).selectExpr(
            "product_number", "trunc(order_date, 'month') AS month"
        )
    )
    lines = lines.dropna()
    assert set(forecasts.product_number) == set(
        lines.product_number[lines.month < NEW_YEAR]
    )
    assert len(forecasts) == 6 * forecasts.product_number.nunique()
    counts = Counter(lines.itertuples(index=False))
    assert list(forecasts.actual_lines) == [
        counts[row[:2]] for row in forecasts.itertuples(index=False)
    ]

    prior_year_counts = lines.product_number[
        lines.month.between(date(2024, 1, 1), date(2024, 12, 1))
    ].value_counts()
    baseline = forecasts.product_number.map(prior_year_counts).fillna(0) / 12
    errors = [
        ((pred - forecasts.actual_lines) ** 2).sum()
        for pred in (forecasts.forecast_lines, baseline)
    ]
    assert errors[0] < 0.6 * errors[1]


def test_monthly_forecast_captures_seasonality_and_trend():
    seasonal = {age: 100 if age % 12 else 200 for age in range(1, 25)}
    with_trend = {
        age: count if age <= 12 else count * 3 // 4 for age, count in seasonal.items()
    }
    assert forecast_monthly_totals(with_trend, 2) == [250, 125]
    assert forecast_monthly_totals({1: 30, 19: 60}, 2) == [40, 40]
    assert forecast_monthly_totals(
        {age: 400 if age <= 12 else 100 for age in range(1, 25)}, 1
    ) == [700]


@pytest.mark.parametrize("stray_age", [12, 14, 1500])
def test_short_history_forecast_is_robust_to_outlier_date(stray_age):
    forecasts = forecast_monthly_totals(
        {**dict.fromkeys(range(1, 7), 100), stray_age: 1}, 6
    )
    assert 50 < min(forecasts) <= max(forecasts) < 110


def test_group_effect_shrinkage_decreases_smoothly_with_sample_size(frame):
    lines = [("usual", "a", 1, 3)] * 100 + [
        (f"far {size}", "a", 1, 13) for size in range(1, 8) for _ in range(size)
    ]
    shipped_df = frame(
        lines, "country string, category string, month_of_year int, actual_days int"
    )
    effects = [
        effect
        for _, effect in sorted(
            fit_shipping_model(shipped_df).effects["country"].collect()
        )
    ]
    assert effects == pytest.approx(
        [10 * size / (size + 2) for size in range(1, 8)] + [0]
    )


@pytest.mark.parametrize("folder", ["small_folder", "awkward_folder"])
def test_recommendations_match_brute_force_scoring(spark, request, folder):
    lines_df = order_lines_from_extracts(spark, request.getfixturevalue(folder))
    purchases = defaultdict(Counter)
    for buyer, product in (
        lines_df.select("customer_id", "product_number").dropna().collect()
    ):
        purchases[buyer][product] += 1
    popularity = Counter(
        product for products in purchases.values() for product in products
    )
    top_products = {
        buyer: max(counts, key=lambda p: (counts[p], popularity[p], p))
        for buyer, counts in purchases.items()
    }

    expected = {}
    for buyer, top_product in top_products.items():
        peers = [
            purchases[peer] for peer in purchases if top_products[peer] == top_product
        ]
        scores = {
            p: sum(p in counts for counts in peers)
            + popularity[p] * PRIOR_PEERS / len(purchases)
            for p in popularity
        }
        recommended = sorted(
            set(popularity) - set(purchases[buyer]), key=lambda p: (-scores[p], p)
        )[:10]
        for rank, product in enumerate(recommended, 1):
            expected[buyer, rank, product] = scores[product] / (
                len(peers) + PRIOR_PEERS
            )
    assert {
        row[:3]: row.score for row in recommend(lines_df).collect()
    } == pytest.approx(expected)


def test_recommendations_beat_popularity_baseline(spark, medium_folder):
    lines = table(
        order_lines_from_extracts(spark, medium_folder)
        .select("customer_id", "product_number", "order_date")
        .dropna()
    )
    splits = lines.groupby(lines.order_date >= SUMMER)
    train, holdout = (
        set(zip(split.customer_id, split.product_number, strict=True))
        for _, split in splits
    )
    bestsellers = [
        product
        for product, _ in Counter(sorted(product for _, product in train)).most_common()
    ]
    baseline = {
        pair
        for buyer in {buyer for buyer, _ in train}
        for pair in [
            (buyer, product) for product in bestsellers if (buyer, product) not in train
        ][:10]
    }
    recommended = set(
        to_multiset(
            queries.recommend_products(spark, medium_folder).select(
                "customer_id", "product_number"
            )
        )
    )
    assert len(recommended) == len(baseline) and not recommended & train
    assert len(recommended & holdout) > 1.05 * len(baseline & holdout)


def test_category_predictions_are_accurate_on_held_out_products(spark, medium_folder):
    products = table(
        queries.infer_product_category(spark, medium_folder).where(
            "held_out AND known_category <> ''"
        )
    )
    assert len(products) >= 50
    assert (products.known_category == products.predicted_category).mean() > 0.85


def test_category_training_excludes_held_out_products(frame):
    schema = "product_key int, product_name string, category string, start_date date, product_cost int, product_line string"
    train_row = (1, "Tent", "Shelter ", None, 0, None)
    holdout_row = (2, "Rope", "Climbing", NEW_YEAR, -1, "Road")
    for rows, expected in (
        ([train_row, holdout_row], "SHELTER"),
        ([holdout_row], None),
    ):
        predictions_df = predict_categories(frame(rows, schema), NEW_YEAR)
        assert_rows(
            predictions_df.select("predicted_category"), [(expected,)] * len(rows)
        )


def test_shipping_predictions_beat_median_baseline_without_leakage(
    spark, medium_folder
):
    star = star_from_extracts(spark, medium_folder)
    predictions_df = forecast_shipping_days(star, NEW_YEAR)
    lines = table(predictions_df)
    errors = [
        (lines.actual_days - pred).abs().mean()
        for pred in (lines.predicted_days, lines.actual_days.median())
    ]
    assert errors[0] < 0.6 * errors[1]
    assert len(lines) == star.sales().where(F.col("order_date") >= NEW_YEAR).count()

    masked_df = star.lines.withColumn(
        "sls_ship_dt", F.when(F.col("sls_ship_dt") < NEW_YEAR, F.col("sls_ship_dt"))
    )
    masked_predictions_df = forecast_shipping_days(
        Star(star.customers, star.products, masked_df), NEW_YEAR
    )
    assert to_multiset(masked_predictions_df.drop("actual_days")) == to_multiset(
        predictions_df.drop("actual_days")
    )


def test_injected_data_entry_errors_are_ranked_for_review(spark, medium_folder):
    star = star_from_extracts(spark, medium_folder)
    # Inject corrupted copies of normal lines, tagged with a synthetic order number.
    sample_df = star.lines.where("hash(sls_ord_num, sls_prd_key) % 700 = 0")
    normal_df = sample_df.where("sls_price > 1 AND sls_quantity BETWEEN 1 AND 3")
    corruptions = {
        "sls_price": F.col("sls_price") * 10,
        "sls_quantity": F.col("sls_quantity") * 111,
    }
    anomaly_dfs = [
        normal_df.withColumns({name: expr, "sls_ord_num": F.lit(name)})
        for name, expr in corruptions.items()
    ]
    corrupted = Star(
        star.customers,
        star.products,
        star.lines.union(anomaly_dfs[0]).union(anomaly_dfs[1]),
    )
    lines = table(compute_anomaly_scores(corrupted))

    is_ranked = lines.review_rank.notna()
    assert len(lines) == corrupted.sales().count()
    assert all(
        is_ranked[lines.order_number == name].mean() > 0.9 for name in corruptions
    )
    assert is_ranked[~lines.order_number.isin(corruptions)].mean() < 0.01
    review_queue = lines[is_ranked].sort_values("review_rank")
    assert list(review_queue.review_rank) == list(range(1, len(review_queue) + 1))
    assert review_queue.anomaly_score.is_monotonic_decreasing


def test_anomaly_scoring_avoids_bulk_shuffles(spark, busy_folder, few_broadcasts):
    with recorded_writes() as workload:
        assert (
            queries.sales_anomaly_scores(spark, busy_folder).count() == ORDER_LINE_COUNT
        )
    assert workload.bulk_shuffles() == []
