"""Tests for model jobs: holdout accuracy, data leakage and numerical correctness."""

import math
from collections import Counter, defaultdict
from datetime import timedelta
from itertools import islice

import numpy as np
import pandas as pd
import pytest

from marketgauge.concurrency import run_concurrently
from marketgauge.jobs import GROUPS, JOBS
from marketgauge.models.accuracy import MODELS, evaluate_predictions, model_accuracy
from marketgauge.models.churn import customer_churn_model
from marketgauge.models.clusters import FEATURE_COLUMNS, customer_rfm_clusters
from marketgauge.models.order_risks import bad_review_model, late_delivery_model
from marketgauge.models.recommender import product_recommender
from marketgauge.models.review_effects import PRIOR_UNITS, seller_product_review_effects
from marketgauge.models.seller_comparisons import fair_freight_model
from marketgauge.models.weight_fitting import seller_weight_fitting
from marketgauge.models.zip_centers import geo_zip_robust_center, zip_centroid_drift
from marketgauge.plans.scorecards import SELLER_CARD
from marketgauge.reports.review_drivers import review_driver_regression
from tests.comparison import assert_rows, select
from tests.geometry import distances_km, search_min_mean_distance_km
from tests.marketplace import (
    item,
    generate_edge_case_tables,
    order,
    review,
    write_tables,
)


def area_under_roc(predictions) -> float:
    _, labels, probabilities = map(np.array, zip(*predictions, strict=True))
    ranks = pd.Series(probabilities).rank().to_numpy()
    return (ranks[labels].mean() - (labels.sum() + 1) / 2) / (~labels).sum()


def write_tables_with_modified_future(path, holdout_days, table, transform) -> str:
    """Write the edge-case tables, applying ``transform`` to the holdout rows of ``table``."""
    tables = generate_edge_case_tables()
    purchase_dates = {row[0]: row[3].date() for row in tables["raw_orders"]}
    cutoff = max(purchase_dates.values()) - timedelta(holdout_days)
    holdout_ids = {order_id for order_id, day in purchase_dates.items() if day > cutoff}
    tables[table] = [
        transform(row) if holdout_ids.intersection(row[:2]) else row
        for row in tables[table]
    ]
    return write_tables(path, **tables)


def delivered_a_week_later(row):
    return *row[:6], row[6] and row[6] + timedelta(7), row[7]


def test_models_handle_empty_input(spark, empty_dir):
    names = [job.__name__ for job in [*GROUPS["Models"], review_driver_regression]]
    counts = run_concurrently(
        spark, lambda name: len(JOBS[name](spark, empty_dir).collect()), names
    )
    summary_counts = {
        "model_accuracy": 3,
        "seller_weight_fitting": 4,
        "review_driver_regression": 5,
    }
    assert counts == dict.fromkeys(names, 0) | summary_counts


def test_bad_review_model_outperforms_base_rate(spark, medium_dir):
    predictions = bad_review_model(spark, medium_dir).collect()
    samples = select(
        medium_dir,
        """SELECT DISTINCT order_id, review_score <= 2,
            purchase_date > (SELECT max(purchase_date) - 120 FROM orders_enriched)
        FROM sales_mart WHERE review_score IS NOT NULL""",
    )
    assert_rows(
        [row[:2] for row in predictions],
        [sample[:2] for sample in samples if sample[2]],
    )
    base_rate = np.mean([is_bad for _, is_bad, is_holdout in samples if not is_holdout])
    squared_error = sum(
        (is_bad - probability) ** 2 for _, is_bad, probability in predictions
    )
    assert squared_error < sum(
        (is_bad - base_rate) ** 2 for _, is_bad, _ in predictions
    )
    assert area_under_roc(predictions) >= 0.65


@pytest.mark.parametrize(
    ("job", "least_area"), [(late_delivery_model, 0.58), (customer_churn_model, 0.70)]
)
def test_holdout_auc_meets_minimum(spark, medium_dir, job, least_area):
    assert area_under_roc(job(spark, medium_dir).collect()) >= least_area


@pytest.mark.parametrize(
    ("job", "days", "table", "change"),
    [
        (
            bad_review_model,
            120,
            "raw_reviews",
            lambda row: (*row[:2], row[2] and 1, *row[3:]),
        ),
        (late_delivery_model, 120, "raw_orders", delivered_a_week_later),
        (customer_churn_model, 180, "raw_orders", lambda row: (row[0], "c1", *row[2:])),
    ],
)
def test_holdout_labels_do_not_leak_into_predictions(
    spark, odd_dir, tmp_path, job, days, table, change
):
    ids, labels, probabilities = zip(
        *sorted(job(spark, odd_dir).collect()), strict=True
    )
    modified = job(
        spark, write_tables_with_modified_future(tmp_path, days, table, change)
    ).collect()
    new_ids, new_labels, new_probabilities = zip(*sorted(modified), strict=True)
    assert new_ids == ids
    assert new_labels != labels
    assert new_probabilities == pytest.approx(probabilities, abs=1e-9)
    assert all(0 <= probability <= 1 for probability in probabilities)


def test_insufficient_labels_fall_back_to_smoothed_base_rate(spark, tmp_path):
    source = write_tables(
        tmp_path,
        raw_orders=[order("reviewed"), order("open")],
        raw_order_items=[item("reviewed"), item("open")],
        raw_reviews=[review("reviewed", 1)],
    )
    assert_rows(bad_review_model(spark, source), [("reviewed", True, 0.5)])
    assert_rows(bad_review_model(spark, source, pending=True), [("open", None, 2 / 3)])


def test_pending_mode_scores_undelivered_orders_and_all_customers(spark, odd_dir):
    undelivered_sql = """
        SELECT DISTINCT order_id, NULL FROM sales_mart
        WHERE delivery_delay_days IS NULL
            AND purchase_date > (SELECT max(purchase_date) - 120 FROM orders_enriched)"""
    orders_df = late_delivery_model(spark, odd_dir, pending=True).drop(
        "late_probability"
    )
    assert_rows(orders_df, select(odd_dir, undelivered_sql))

    customers_sql = "SELECT DISTINCT customer_unique_id, NULL FROM raw_orders NATURAL JOIN raw_customers"
    customers_df = customer_churn_model(spark, odd_dir, pending=True).drop(
        "churn_probability"
    )
    assert_rows(customers_df, select(odd_dir, customers_sql))


def test_auc_gives_half_credit_for_ties(frame):
    predictions = [(1, True, 0.9), (2, True, 0.5), (3, False, 0.5), (4, False, 0.1)]
    df = frame(predictions, "id int, outcome boolean, probability double")
    assert_rows(evaluate_predictions(df), [(4, 0.5, 0.5, 0.13, 3.5 / 4)])
    assert_rows(evaluate_predictions(df.where("outcome")), [(2, 1.0, 0.7, 0.13, None)])


def test_model_accuracy_summarizes_predictions_per_model(spark, small_dir):
    metrics = {row.model: row for row in model_accuracy(spark, small_dir).collect()}
    predictions = run_concurrently(
        spark, lambda name: MODELS[name](spark, small_dir).collect(), MODELS
    )
    for name, rows in predictions.items():
        assert metrics[name].cases == len(rows)
        assert metrics[name].area_under_roc == pytest.approx(
            area_under_roc(rows), abs=1e-3
        )


def split_purchase_history(source):
    """Return each customer's products in the recommender's training and holdout periods."""
    history = defaultdict(set)
    holdout = defaultdict(set)
    purchases_sql = """
        SELECT customer_unique_id, product_id,
            purchase_date > (SELECT max(purchase_date) - 90 FROM orders_enriched)
        FROM sales_mart JOIN raw_customers USING (customer_id)"""
    for customer, product, is_holdout in select(source, purchases_sql):
        (holdout if is_holdout else history)[customer].add(product)
    return history, holdout


def validate_recommendation_lists(recommendations_df, history):
    """Assert that recommendations are complete, ranked and unpurchased; return them by customer."""
    by_customer = defaultdict(list)
    products = set().union(*history.values())
    for customer, rank, product in sorted(recommendations_df.collect()):
        by_customer[customer].append(product)
        assert rank == len(set(by_customer[customer]))
        assert product in products and product not in history[customer]
    for customer, purchased in history.items():
        assert len(by_customer[customer]) == min(10, len(products) - len(purchased))
    return by_customer


def test_recommender_outperforms_popularity_baseline(spark, medium_dir):
    history, holdout = split_purchase_history(medium_dir)
    recommendations = validate_recommendation_lists(
        product_recommender(spark, medium_dir), history
    )
    buyer_counts = Counter(
        product for purchased in history.values() for product in purchased
    )
    popular = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )
    hits = baseline_hits = 0
    for customer, purchased in history.items():
        hits += len(holdout[customer].intersection(recommendations[customer]))
        candidates = (product for product in popular if product not in purchased)
        baseline_hits += len(holdout[customer].intersection(islice(candidates, 10)))
    assert hits > baseline_hits


def test_holdout_purchases_do_not_leak_into_recommendations(spark, odd_dir, tmp_path):
    history, _ = split_purchase_history(odd_dir)
    modified_dir = write_tables_with_modified_future(
        tmp_path, 90, "raw_order_items", lambda row: item(*row[:2], "p9")
    )
    expected = validate_recommendation_lists(
        product_recommender(spark, odd_dir), history
    )
    assert (
        validate_recommendation_lists(product_recommender(spark, modified_dir), history)
        == expected
    )


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_clusters_converge_and_fit_at_least_as_well_as_segments(spark, request, data):
    source = request.getfixturevalue(data)
    actual = customer_rfm_clusters(spark, source).toPandas()
    points = actual[FEATURE_COLUMNS]
    centroids = actual.filter(like="center_").to_numpy()
    segments = dict(
        select(source, "SELECT customer_id, customer_segment FROM customer_scores")
    )
    segment_means = points.groupby(actual.customer_id.map(segments)).transform("mean")
    sq_distances = (
        (points.to_numpy()[:, None] - np.unique(centroids, axis=0)) ** 2
    ).sum(axis=2)
    assigned_sq_distances = ((points.to_numpy() - centroids) ** 2).sum(axis=1)

    assert sorted(actual.customer_id) == sorted(segments)
    assert set(actual.cluster) == {1, 2, 3, 4}
    assert (
        np.abs(
            points.groupby(actual.cluster).transform("mean").to_numpy() - centroids
        ).max()
        <= 1
    )
    assert assigned_sq_distances == pytest.approx(sq_distances.min(axis=1))
    assert (
        assigned_sq_distances.sum() <= ((points - segment_means) ** 2).to_numpy().sum()
    )


@pytest.mark.parametrize("days", [[0, 0], [0, 0, 1, 2], [0] * 900 + [1, 2, 3, 4]])
def test_cluster_count_is_min_of_four_and_distinct_points(spark, tmp_path, days):
    orders = [order(f"o{n}", f"c{n}", day) for n, day in enumerate(days)]
    actual = customer_rfm_clusters(
        spark, write_tables(tmp_path, raw_orders=orders)
    ).collect()
    assert {row.cluster - 1 for row in actual} == set(range(min(4, len(set(days)))))


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_seller_and_product_effects_match_regularized_mean_residuals(
    spark, request, data
):
    source = request.getfixturevalue(data)
    actual = seller_product_review_effects(spark, source).collect()
    effects = {(row.kind, row.entity_id): row.effect for row in actual}
    query = "SELECT seller_id, product_id, review_score AS s FROM sales_mart WHERE s NOT NULL"
    units = select(source, query)
    mean = np.mean([score for _, _, score in units])
    residuals = defaultdict(list)
    for seller, product, score in units:
        residuals["seller", seller].append(score - mean - effects["product", product])
        residuals["product", product].append(score - mean - effects["seller", seller])

    assert_rows(
        [row[:4] for row in actual],
        [(*k, len(v), float(mean)) for k, v in residuals.items()],
    )
    for key, values in residuals.items():
        assert effects[key] == pytest.approx(
            sum(values) / (len(values) + PRIOR_UNITS), abs=0.01
        )


@pytest.mark.parametrize("data", ["tiny_dir", "odd_dir"])
def test_zip_center_mean_distance_is_within_50m_of_optimum(spark, request, data):
    source = request.getfixturevalue(data)
    zip_points = defaultdict(list)
    for code, lat, lng, _, _ in select(source, "SELECT * FROM raw_geolocation"):
        if None not in (code, lat, lng) and abs(lat) <= 90 and abs(lng) <= 180:
            zip_points[int(code)].append((lat, lng))
    actual = geo_zip_robust_center(spark, source).collect()
    assert_rows(
        [row[:2] for row in actual],
        [(code, len(points)) for code, points in zip_points.items()],
    )
    for code, _, lat, lng, mean_km in actual:
        assert mean_km == pytest.approx(
            distances_km((lat, lng), zip_points[code]).mean(), abs=1e-6
        )
        assert mean_km <= search_min_mean_distance_km(zip_points[code]) + 0.05


def test_outlier_causes_centroid_drift(spark, tmp_path):
    points = [(code, -20.0, -45.0, None, None) for code in "111222"]
    source = write_tables(
        tmp_path,
        raw_geolocation=[*points, ("1", 20.0, -45.0, None, None)],
        raw_sellers=[("s", "01", None, None)],
    )
    (actual,) = zip_centroid_drift(spark, source).collect()
    assert actual == (1, 4, pytest.approx(1111.95, abs=0.1), 0, 1)


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_review_regression_matches_numpy_lstsq(spark, request, data):
    source = request.getfixturevalue(data)
    query = "SELECT 1, delay, delay > 0, distance / 100, freight, review_score FROM reviewed_orders"
    samples = np.array(
        [row for row in select(source, query) if None not in row], dtype=float
    )
    coefficients, rss, _, _ = np.linalg.lstsq(samples[:, :-1], samples[:, -1])
    fit_stats = (len(samples), float(1 - rss[0] / len(samples) / samples[:, -1].var()))
    names = ["intercept", "delay", "late", "distance", "freight"]
    expected = [
        (*term, *fit_stats) for term in zip(names, coefficients.tolist(), strict=True)
    ]
    assert_rows(review_driver_regression(spark, source), expected)


@pytest.mark.parametrize("data", ["small_dir", "odd_dir"])
def test_fair_freight_matches_numpy_lstsq(spark, request, data):
    source = request.getfixturevalue(data)
    query = """
        SELECT seller_id, freight_value, 1, product_weight_g, distance_km,
            product_length_cm::DOUBLE * product_width_cm * product_height_cm
        FROM sales_with_distance JOIN core_products USING (product_id)"""
    samples = pd.DataFrame(select(source, query)).dropna().set_index(0).astype(float)
    freight, features = samples.pop(1), samples
    fitted = features @ np.linalg.lstsq(features, freight)[0]
    expected = []
    for seller, charged in freight.groupby(level=0):
        avg_charged = float(charged.mean())
        avg_fitted = float(fitted[[seller]].mean())
        expected.append(
            (seller, len(charged), avg_charged, avg_fitted, avg_charged / avg_fitted)
        )
    assert_rows(fair_freight_model(spark, source), expected)


def test_fitted_seller_weights_outperform_defaults_on_holdout(spark, medium_dir):
    actual = seller_weight_fitting(spark, medium_dir).collect()
    card = SELLER_CARD.tuned([row.fitted_weight for row in actual])
    assert [row.dimension for row in actual] == card.subscore_columns
    assert math.isclose(sum(card.weights), 1)
    assert actual[0].test_fitted_correlation > actual[0].test_standard_correlation > 0
