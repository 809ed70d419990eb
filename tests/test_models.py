"""Evaluate the models on post-cutoff holdout data, which must never leak into training."""

from collections import Counter, defaultdict
from datetime import date, datetime

import numpy as np
import pandas as pd
import pytest

from orelake.entities import GUEST_CUSTOMER
from orelake.queries import predictions
from tests import odd_shop
from tests.comparing import (
    assert_matches_sql,
    assert_same_rows,
    connect_duckdb,
    collect_sorted_rows,
)

CUSTOMERS_AT_END_OF_JUNE_SQL = """
SELECT customer_id, (DATE '2024-06-30' - max(order_date))::INT AS recency_days,
    count(*) AS order_count, sum(amount)::DECIMAL(18, 2) AS spend
FROM stored_orders WHERE amount > 0 AND order_date <= '2024-06-30' GROUP BY customer_id"""

CHURN_OUTCOMES_SQL = """
SELECT customer_id, count(*) FILTER (is_past) AS past_orders,
    (DATE '2024-05-01' - max(order_date) FILTER (is_past))::INT AS recency_days,
    NOT bool_or(order_date BETWEEN '2024-05-01' AND '2024-06-30') AS churned
FROM (SELECT *, order_date < '2024-05-01' AS is_past FROM stored_orders)
GROUP BY customer_id HAVING past_orders > 0"""

RETURN_OUTCOMES_SQL = """
SELECT order_id, status = 'RETURNED' AS was_returned FROM stored_orders
WHERE status IN ('COMPLETED', 'RETURNED') AND order_date >= '2024-06-01'"""

SESSION_OUTCOMES_SQL = """
SELECT trim(session_id, ' ') AS session_id, min(event_timestamp) AS started_at,
    count(*) FILTER (event_type = 'purchase') > 0 AS purchased
FROM stored_events WHERE trim(session_id, ' ') != '' GROUP BY 1
HAVING started_at >= '2024-06-01' AND count(*) >= 3
    AND NOT list_contains(list(event_type ORDER BY event_timestamp, event_id)[:3], 'purchase')"""

CATEGORY_OUTCOMES_SQL = """
WITH sold AS (
    FROM stored_orders JOIN product_catalog USING (product_name) WHERE status = 'COMPLETED')
SELECT category, DATE '2024-06-17' + day::INT AS sales_date,
    (SELECT count(*) FROM sold WHERE category = c.category AND order_date = sales_date)
        AS actual_orders,
    (SELECT count(*) / 28 FROM sold
        WHERE category = c.category AND order_date BETWEEN '2024-05-20' AND '2024-06-16')
        AS baseline_orders
FROM (SELECT DISTINCT category, unnest(range(14)) AS day FROM product_catalog) c
WHERE category IS NOT NULL"""

# Per model: the prediction column, its upper bound, and reference SQL for the other columns.
PREDICTION_CASES = {
    predictions.customer_segments: ("segment", 4, CUSTOMERS_AT_END_OF_JUNE_SQL),
    predictions.customer_churn_scores: ("churn_probability", 1, CHURN_OUTCOMES_SQL),
    predictions.order_return_risk: ("return_probability", 1, RETURN_OUTCOMES_SQL),
    predictions.session_purchase_scores: (
        "purchase_probability",
        1,
        SESSION_OUTCOMES_SQL,
    ),
    predictions.category_sales_forecast: (
        "forecast_orders",
        1e9,
        CATEGORY_OUTCOMES_SQL,
    ),
}


@pytest.fixture(params=["sf0.01", "sf0.1"])
def shop(request, snapshots):
    return str(snapshots / request.param)


def run_and_validate_predictions(spark, query, data_dir) -> pd.DataFrame:
    prediction_col, upper_bound, reference_sql = PREDICTION_CASES[query]
    result_df = query(spark, data_dir)
    assert_matches_sql(result_df.drop(prediction_col), reference_sql, data_dir)
    pdf = result_df.toArrow().to_pandas()
    assert pdf[prediction_col].between(0, upper_bound).all()
    return pdf


def compute_roc_auc(scores: pd.Series, labels: pd.Series) -> float:
    positives = labels.sum()
    negatives = (~labels).sum()
    return (scores.rank()[labels].mean() - (positives + 1) / 2) / negatives


def evaluate_recommendations(spark, data_dir) -> tuple[int, int]:
    """Validate recommendations and return holdout hits for the model and best-seller baseline."""
    with connect_duckdb(data_dir) as conn:
        catalog = {name for name, *_ in conn.execute("FROM product_catalog").fetchall()}
        orders = conn.execute(
            "FROM stored_orders WHERE status = 'COMPLETED'"
        ).fetchall()
    train_items = defaultdict(set)
    holdout_items = defaultdict(set)
    for _, customer, order_date, product, *_ in orders:
        if product in catalog and customer != GUEST_CUSTOMER:
            (train_items if order_date < date(2024, 6, 1) else holdout_items)[
                customer
            ].add(product)
    buyer_counts = Counter(
        product for products in train_items.values() for product in products
    )
    best_sellers = sorted(
        catalog, key=lambda product: (-buyer_counts[product], product)
    )

    recommendations = defaultdict(list)
    rows = collect_sorted_rows(predictions.product_recommendations(spark, data_dir))
    for customer, rank, product, bought_later in rows:
        recommendations[customer].append(product)
        assert (rank, bought_later) == (
            len(recommendations[customer]),
            product in holdout_items[customer],
        )
    assert recommendations.keys() == train_items.keys()

    baseline_hits = 0
    for customer, products in recommendations.items():
        candidates = [
            product for product in best_sellers if product not in train_items[customer]
        ]
        assert (
            len(products)
            == len(set(products).intersection(candidates))
            == len(candidates[:10])
        )
        baseline_hits += len(holdout_items[customer].intersection(candidates[:10]))
    return sum(row[-1] for row in rows), baseline_hits


@pytest.mark.parametrize("query", PREDICTION_CASES, ids=lambda query: query.__name__)
def test_all_edge_case_rows_get_a_prediction(spark, odd_dir, query):
    run_and_validate_predictions(spark, query, odd_dir)


def test_recommendations_fill_top_k_unless_candidates_are_exhausted(spark, odd_dir):
    evaluate_recommendations(spark, odd_dir)


@pytest.mark.snapshot
@pytest.mark.parametrize(
    "query, outcome, least_area, calibration",
    [
        (predictions.customer_churn_scores, "churned", 0.75, 0.2),
        (predictions.order_return_risk, "was_returned", 0.58, 0.04),
        (predictions.session_purchase_scores, "purchased", 0.72, 0.1),
    ],
)
def test_scores_meet_auc_and_calibration_thresholds(
    spark, shop, query, outcome, least_area, calibration
):
    pdf = run_and_validate_predictions(spark, query, shop)
    scores = pdf[PREDICTION_CASES[query][0]]
    assert compute_roc_auc(scores, pdf[outcome]) >= least_area
    assert abs(scores.mean() - pdf[outcome].mean()) <= calibration


@pytest.mark.snapshot
def test_segments_have_low_within_cluster_variance(spark, shop):
    pdf = run_and_validate_predictions(spark, predictions.customer_segments, shop)
    log_features = np.log1p(pdf[["recency_days", "order_count", "spend"]].astype(float))
    scaled_features = (log_features - log_features.mean()) / log_features.std(ddof=0)
    centroids = scaled_features.groupby(pdf.segment).mean().to_numpy()
    squared_distances = ((scaled_features.to_numpy()[:, None] - centroids) ** 2).sum(
        axis=2
    )
    assert len(centroids) == 5
    assert (squared_distances.argmin(axis=1) == pdf.segment).mean() >= 0.95
    assert (
        squared_distances[pdf.index, pdf.segment].sum() <= 0.32 * scaled_features.size
    )


@pytest.mark.snapshot
def test_forecast_error_is_bounded_relative_to_constant_baseline(spark, shop):
    pdf = run_and_validate_predictions(spark, predictions.category_sales_forecast, shop)
    errors = (
        pdf[["forecast_orders", "baseline_orders"]].sub(pdf.actual_orders, axis=0).abs()
    )
    max_error_ratio = 0.8 if pdf.actual_orders.sum() >= 3_000 else 1.1
    assert (
        errors.forecast_orders.sum() <= max_error_ratio * errors.baseline_orders.sum()
    )


@pytest.mark.snapshot
def test_recommendations_outperform_best_seller_baseline(spark, shop):
    hits, baseline_hits = evaluate_recommendations(spark, shop)
    assert hits >= 1.25 * baseline_hits


@pytest.mark.parametrize(
    "query, cutoff, outcome",
    [
        (predictions.customer_churn_scores, date(2024, 5, 1), "churned"),
        (predictions.category_sales_forecast, date(2024, 6, 17), "actual_orders"),
        (predictions.product_recommendations, date(2024, 6, 1), "bought_later"),
    ],
)
def test_no_leakage_from_post_cutoff_orders(
    spark, odd_dir, tmp_path, query, cutoff, outcome
):
    tables = odd_shop.generate_tables()
    tables["stored_orders"] = [
        order for order in tables["stored_orders"] if order[2] < cutoff
    ]
    assert_same_predictions(
        spark, query, outcome, odd_dir, odd_shop.write(tmp_path, tables)
    )


def test_no_leakage_from_post_cutoff_returns(spark, odd_dir, tmp_path):
    flipped_statuses = {"COMPLETED": "RETURNED", "RETURNED": "COMPLETED"}
    tables = odd_shop.generate_tables()
    tables["stored_orders"] = [
        (
            order
            if order[2] < date(2024, 6, 1)
            else (*order[:5], flipped_statuses.get(order[5]), order[6])
        )
        for order in tables["stored_orders"]
    ]
    modified_dir = odd_shop.write(tmp_path, tables)
    assert_same_predictions(
        spark, predictions.order_return_risk, "was_returned", odd_dir, modified_dir
    )


def test_no_leakage_from_post_cutoff_purchases(spark, odd_dir, tmp_path):
    def score_sessions(spark_session, data_dir):
        return predictions.session_purchase_scores(
            spark_session, data_dir, datetime(2024, 6, 23, 0, 10)
        )

    tables = odd_shop.generate_tables()
    events_per_session = Counter(event[5] for event in tables["stored_events"])
    future_ts = datetime(2050, 1, 1)
    tables["stored_events"] += [
        (f"late {session_id}", "U1", "purchase", "/", future_ts, session_id, future_ts)
        for session_id, event_count in events_per_session.items()
        if event_count >= 3
    ]
    assert_same_predictions(
        spark, score_sessions, "purchased", odd_dir, odd_shop.write(tmp_path, tables)
    )


def assert_same_predictions(spark, query, label_col: str, *data_dirs: str) -> None:
    first, second = (
        collect_sorted_rows(query(spark, data_dir).drop(label_col))
        for data_dir in data_dirs
    )
    assert first
    assert_same_rows(first, second)
