"""Test models against reference fits and holdout periods, and with insufficient training data."""

import math
from collections import Counter, defaultdict
from datetime import timedelta

import numpy as np
import pytest

from tests.compare import assert_same_rows, connect_duckdb, collect_rows, fetch_sql_rows
from tests.samples import time_at, make_edge_case_lines, make_export_df, make_line
from tillstream.models.recommendations import recommend_products
from tillstream.models.repeat_purchase import predict_repeat_purchases
from tillstream.models.segments import segment_customers
from tillstream.models.unusual_invoices import score_invoices
from tillstream.operators.cleaning import clean_lines, filter_finite_sales
from tillstream.plans import crosscheck, inputs, predictions

MIN_CUSTOMERS = 300


def make_clean_lines(spark, lines):
    return filter_finite_sales(clean_lines(make_export_df(spark, lines)))


def test_forecast_matches_least_squares_fit(spark, data_dir):
    daily_sales = fetch_sql_rows(
        data_dir, "SELECT country, sales_day, amount::DOUBLE FROM {daily_sales}"
    )
    last_day = max((day for _, day, _ in daily_sales), default=None)
    series = defaultdict(lambda: np.zeros(366))
    for country, day, sales in daily_sales:
        if (last_day - day).days < 366:
            series[country][365 - (last_day - day).days] = sales

    design_matrix = np.array(
        [[day, *(day % 7 == np.arange(7))] for day in range(380)], dtype=float
    )
    expected = []
    for country, sales in series.items():
        forecast = design_matrix[366:] @ np.linalg.lstsq(design_matrix[:366], sales)[0]
        for days, value in enumerate(forecast.tolist(), 1):
            expected.append(
                (country, last_day + timedelta(days), value if value >= 0.005 else 0.0)
            )
    assert_same_rows(
        predictions.country_sales_forecast(spark, data_dir), expected, 1e-8
    )


def test_segments_are_compact_and_assigned_by_nearest_centroid(spark, data_dir):
    rows = collect_rows(predictions.customer_segments(spark, data_dir))
    expected_rfm = (
        connect_duckdb(data_dir)
        .sql(crosscheck.load_statements()["customer_rfm"])
        .fetchall()
    )
    assert_same_rows([row[:4] for row in rows], [row[:4] for row in expected_rfm])
    if not rows:
        return
    features, segments = np.log1p([row[1:4] for row in rows]), np.array(
        [row[4] for row in rows]
    )
    features = (features - features.mean(axis=0)) / features.std(axis=0)
    assert set(segments) == set(range(5))
    centroids = np.array(
        [features[segments == segment].mean(axis=0) for segment in range(5)]
    )
    distances = ((features[:, None] - centroids) ** 2).sum(axis=2)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.95
    assert ((features - centroids[segments]) ** 2).sum() <= 0.35 * (features**2).sum()


def test_few_distinct_customer_profiles_get_one_segment_each(spark):
    lines = [make_line(customer_id=i, quantity=1 + i % 3) for i in range(9)]
    segments_df = segment_customers(make_clean_lines(spark, lines)).select(
        "customer_id", "segment"
    )
    assert_same_rows(segments_df, [(str(i), i % 3) for i in range(9)])


def test_repeat_buyers_get_higher_probabilities(spark, data_dir):
    result = predict_repeat_purchases(inputs.load_finite_lines(spark, data_dir))
    rows = collect_rows(result.predictions)
    expected_labels = fetch_sql_rows(
        data_dir,
        """
        SELECT customer_id, bool_or(later)
        FROM (SELECT *, invoice_date::DATE > max(invoice_date::DATE) OVER () - 60 AS later
              FROM {finite_lines})
        GROUP BY customer_id HAVING NOT bool_and(later)
        """,
    )
    assert_same_rows(
        [(customer, label) for customer, _, label in rows], expected_labels
    )
    assert all(0 <= probability <= 1 for _, probability, _ in rows)
    if len(rows) >= MIN_CUSTOMERS:
        positive_scores = np.array(
            [probability for _, probability, label in rows if label]
        )
        negative_scores = np.array(
            [probability for _, probability, label in rows if not label]
        )
        auc = (np.sign(positive_scores[:, None] - negative_scores).mean() + 1) / 2
        assert auc >= 0.8 and result.auc == pytest.approx(auc, abs=1e-3)


def test_recommendations_are_unseen_complete_and_beat_popularity_baseline(
    spark, data_dir
):
    result = recommend_products(inputs.load_valid_lines(spark, data_dir))
    train = defaultdict(set)
    holdout = defaultdict(set)
    for customer, product, is_holdout in fetch_sql_rows(
        data_dir,
        """
        SELECT customer_id, stock_code, invoice_date::DATE > max(invoice_date::DATE) OVER () - 60
        FROM {valid_lines} WHERE stock_code NOT IN ('', 'None')
        """,
    ):
        (holdout if is_holdout else train)[customer].add(product)
    buyer_counts = Counter(
        product for purchased in train.values() for product in purchased
    )
    popularity_ranking = sorted(
        buyer_counts, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(list)
    for customer, *rec in sorted(collect_rows(result.picks)):
        recommendations[customer].append(rec)
    assert recommendations.keys() <= train.keys()
    hits = baseline_hits = 0
    for customer, purchased in train.items():
        candidates = [
            product for product in popularity_ranking if product not in purchased
        ]
        ranks, products, scores = (
            [rec[n] for rec in recommendations[customer]] for n in range(3)
        )
        assert ranks == list(range(1, min(10, len(candidates)) + 1))
        assert len(set(products) & set(candidates)) == len(products)
        assert scores == sorted(scores, reverse=True) and all(
            map(math.isfinite, scores)
        )
        hits += len(holdout[customer] & set(products))
        baseline_hits += len(holdout[customer] & set(candidates[:10]))
    assert (result.hits, result.baseline_hits) == (hits, baseline_hits)
    assert len(train) < MIN_CUSTOMERS or hits >= 1.3 * baseline_hits


@pytest.mark.parametrize(
    "predict",
    [
        lambda df: predict_repeat_purchases(df).predictions.drop("bought_again"),
        lambda df: recommend_products(df).picks,
    ],
    ids=["repeat_purchases", "recommendations"],
)
def test_holdout_data_does_not_leak_into_predictions(spark, predict):
    history = make_edge_case_lines(200, seed=14)
    holdouts = [
        [
            make_line(
                invoice_date=time_at(days=190),
                customer_id=customer,
                stock_code=f"P{customer}",
            )
            for customer in customers
        ]
        for customers in ([1], range(2, 20))
    ]
    first, second = (
        collect_rows(predict(make_clean_lines(spark, history + holdout)))
        for holdout in holdouts
    )
    assert first
    assert_same_rows(first, second, 1e-9)


def test_frequent_buyer_has_higher_repeat_probability_without_training_examples(spark):
    purchase_days = {"1": [0, 5, 10, 15], "2": [0], "3": [80]}
    lines = [
        make_line(customer_id=customer, invoice_date=time_at(days=day))
        for customer in purchase_days
        for day in purchase_days[customer]
    ]
    result = predict_repeat_purchases(make_clean_lines(spark, lines))
    probabilities = {
        customer: probability
        for customer, probability, _ in collect_rows(result.predictions)
    }
    assert 0 < probabilities["2"] < probabilities["1"] < 1 and result.auc is None


def test_every_customer_has_finite_lifetime_value(spark, data_dir):
    rows = collect_rows(predictions.customer_lifetime_value(spark, data_dir))
    customers = fetch_sql_rows(
        data_dir, "SELECT DISTINCT customer_id FROM {finite_lines}"
    )
    assert_same_rows([row[:1] for row in rows], customers)
    assert all(
        0 <= near_term <= lifetime < math.inf for *_, near_term, lifetime in rows
    )


def test_invoices_are_scored_against_per_customer_baseline(spark):
    baseline_quantities = {"1": 2, "2": 500, "3": 20}
    lines = [
        make_line(
            invoice_no=f"{customer}-{i}",
            customer_id=customer,
            quantity=quantity + i % 3,
        )
        for customer, quantity in baseline_quantities.items()
        for i in range(60)
    ]
    lines.append(make_line(invoice_no="bulk", customer_id="1", quantity=500))
    lines.append(
        make_line(invoice_no="dear", customer_id="3", quantity=1, unit_price="51")
    )
    flagged_df = (
        score_invoices(make_clean_lines(spark, lines))
        .filter("flagged")
        .select("invoice_no", "reason")
    )
    reasons = dict(collect_rows(flagged_df))
    assert reasons.keys() == {"bulk", "dear"}
    assert reasons["dear"] == "high_price" and reasons["bulk"] in (
        "high_value",
        "high_quantity",
    )


def test_every_invoice_has_finite_score_and_few_are_flagged(spark, data_dir):
    scores_df = predictions.unusual_invoice_scores(spark, data_dir)
    rows = collect_rows(
        scores_df.select("invoice_no", "customer_id", "score", "flagged")
    )
    invoices = fetch_sql_rows(
        data_dir,
        "SELECT DISTINCT invoice_no, customer_id FROM {finite_lines} "
        "WHERE invoice_no NOT IN ('', 'None')",
    )
    assert_same_rows([row[:2] for row in rows], invoices)
    assert all(0 <= row[2] < math.inf for row in rows)
    assert sum(row[3] for row in rows) <= 0.05 * len(rows)
