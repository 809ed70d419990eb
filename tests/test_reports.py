"""Test each report on a small synthetic shop dataset against hand-computed results."""

from datetime import date, datetime
from decimal import Decimal

import pytest

from orelake.entities import ORDERS
from orelake.reports import (
    audience,
    customers,
    deliveries,
    history,
    navigation,
    runs,
    sales,
    sessions,
)
from orelake.schemas import EVENT_FIELDS, LANDING_FILES, ORDER_FIELDS, RUN_LOG
from tests.building import bronze_rows, create_df, july_datetime
from tests.comparing import assert_same_rows, collect_sorted_rows

MAY, JUNE = date(2024, 5, 1), date(2024, 6, 1)
MAY_31 = date(2024, 5, 31)
JUNE_1 = JUNE
JUNE_4 = date(2024, 6, 4)


def at(day: date, minute: int) -> datetime:
    return datetime(day.year, day.month, day.day, 10, minute)


def assert_report_rows(report_df, *expected: tuple) -> None:
    assert_same_rows(collect_sorted_rows(report_df), list(expected))


@pytest.fixture(scope="module")
def orders(spark):
    rows = [
        ("O1", "Ann", MAY_31, "Lamp", 60, "COMPLETED"),
        ("O2", "Ann", JUNE_1, "Mug", 10, "COMPLETED"),
        ("O3", "Ann", JUNE_4, "Mug", 10, "RETURNED"),
        ("O4", "Bob", JUNE_1, "Mug", 12, "COMPLETED"),
        ("O5", "Bob", JUNE_1, "Lamp", 4, "CANCELLED"),
        ("O6", "Cy", JUNE_4, "Lamp", 4, "COMPLETED"),
    ]
    return create_df(
        spark, ORDER_FIELDS, [(*row[:4], Decimal(row[4]), row[5]) for row in rows]
    )


@pytest.fixture(scope="module")
def events(spark):
    rows = [
        ("E1", "phone", "page_view", "/?utm_campaign=spring", at(MAY_31, 0), "S1"),
        ("E2", "ann", "product_view", "/lamp", at(MAY_31, 1), "S1"),
        ("E3", "ann", "purchase", "/thanks", at(MAY_31, 5), "S1"),
        ("E4", "bob", "page_view", "/", at(JUNE_4, 0), "S2"),
        ("E5", "bob", "product_view", "/lamp#top", at(JUNE_4, 3), "S2"),
        ("E6", "bob", "add_to_cart", None, at(JUNE_4, 4), "S2"),
        ("E7", "bob", "add_to_cart", None, at(JUNE_4, 4), "S2"),
    ]
    return create_df(spark, EVENT_FIELDS, rows)


@pytest.fixture(scope="module")
def known(spark):
    schema = "customer_id string, user_id string, customer_segment string"
    return create_df(spark, schema, [("Ann", "phone", " Student"), ("Dee", None, None)])


@pytest.fixture(scope="module")
def catalog(spark):
    schema = "product_name string, category string, page_path string"
    return create_df(
        spark, schema, [("Lamp", "home", "/lamp"), ("Mug", "home", "/mug")]
    )


@pytest.fixture(scope="module")
def delivered(spark):
    returned_order = ("O1", "Ann", "2024-05-31", "Lamp", "60", "returned")
    new_order = ("O7", "Dee", "2024-06-04", "Mug", "5", "completed")
    invalid_orders = [
        ("O2", "Ann", "soon", "Mug", "10", "completed"),
        ("O8", "", "", "", "", "completed"),
    ]
    return bronze_rows(
        spark,
        ORDERS,
        {1: [new_order], 2: [new_order], 3: [returned_order, *invalid_orders]},
    )


@pytest.fixture(scope="module")
def log(spark):
    attempts = [
        (
            "bronze",
            "orders",
            july_datetime(1, 1, 0),
            july_datetime(1, 1, 2),
            "FAILED",
            None,
            "first",
        ),
        (
            "bronze",
            "orders",
            july_datetime(1, 1, 5),
            july_datetime(1, 1, 6),
            " failed",
            None,
            "second",
        ),
        ("silver", "orders", july_datetime(1, 1, 7), None, None, None, None),
        (
            "bronze",
            "orders",
            july_datetime(1, 1, 10),
            july_datetime(1, 1, 14),
            "SUCCESS",
            9,
            None,
        ),
        (
            "bronze",
            "events",
            july_datetime(1, 1, 0),
            july_datetime(1, 1, 1),
            "SUCCESS",
            5,
            None,
        ),
    ]
    return create_df(
        spark,
        RUN_LOG,
        [(run_id, "shop", *attempt, None) for run_id, attempt in enumerate(attempts)],
    )


def test_latest_daily_sales(orders):
    assert_report_rows(
        sales.latest_daily_sales(orders, date(2024, 6, 3), days=1),
        (1, JUNE_1, 2, 22, 11, 12, 2),
    )


def test_rollup(orders, known, catalog):
    assert_report_rows(
        sales.rollup(orders, known, catalog).filter("summed_over IN (3, 6, 7)"),
        (3, "2024-05", None, None, 1, 60, 1),
        (3, "2024-06", None, None, 3, 26, 3),
        (6, None, None, "student", 2, 70, 1),
        (6, None, None, "unknown", 2, 16, 2),
        (7, None, None, None, 4, 86, 3),
    )


def test_product_trend(orders):
    assert_report_rows(
        sales.product_trend(orders, MAY_31, date(2024, 6, 7)).filter(
            "day(sales_date) = 7"
        ),
        ("Lamp", date(2024, 6, 7), 0, 4, 4, 4 / 60),
        ("Mug", date(2024, 6, 7), 0, 22, 22, None),
    )


def test_status_rates(orders):
    rates_df = sales.status_rates(orders)
    assert_report_rows(
        rates_df, ("Lamp", 3, 2, 1, 0, 0, 4, 0.0), ("Mug", 3, 2, 0, 1, 0, 10, 1 / 3)
    )


def test_monthly_best_sellers(orders, catalog):
    assert_report_rows(
        sales.monthly_best_sellers(orders, catalog),
        (MAY, "home", 1, "Lamp", 60, 1.0, None),
        (JUNE, "home", 1, "Mug", 22, 22 / 26, None),
        (JUNE, "home", 2, "Lamp", 4, 4 / 26, 1),
    )


def test_bought_together(orders):
    assert_report_rows(
        sales.bought_together(orders),
        ("Lamp", 1, "Mug", 1, 0.75),
        ("Mug", 1, "Lamp", 1, 0.75),
    )


def test_most_valuable_customers(orders):
    assert_report_rows(
        customers.most_valuable(orders, 2),
        (1, "Ann", 80, 3, JUNE_4),
        (2, "Bob", 16, 2, JUNE_1),
    )


def test_rfm_scores(orders):
    assert_report_rows(
        customers.rfm_scores(orders, JUNE_4),
        ("Ann", 3, 2, 70, 1, 4, 4),
        ("Bob", 3, 1, 12, 1, 1, 2),
        ("Cy", 0, 1, 4, 4, 1, 1),
    )


def test_cohort_retention(orders):
    assert_report_rows(
        customers.cohort_retention(orders),
        (MAY, 0, 1, 1, 1.0, 60, 60),
        (MAY, 1, 1, 1, 1.0, 10, 70),
        (JUNE, 0, 2, 2, 1.0, 16, 16),
    )


def test_revenue_concentration(orders):
    assert_report_rows(
        customers.revenue_concentration(orders),
        ("Ann", 1, 80, 80, 0.8, "A"),
        ("Bob", 2, 16, 96, 0.96, "B"),
        ("Cy", 3, 4, 100, 1.0, "C"),
    )


def test_activity_profile(known, orders, events):
    assert_report_rows(
        customers.activity_profile(known, orders, events),
        ("Ann", 3, 80, "Mug", 2.0, 1, 1, at(MAY_31, 0)),
        ("Dee", 0, 0, None, None, 0, 0, None),
    )


def test_session_summary(events):
    assert_report_rows(
        sessions.summary(events),
        (
            "S1",
            at(MAY_31, 0),
            at(MAY_31, 5),
            3,
            2,
            "ann",
            "/",
            "/thanks",
            3,
            True,
            False,
        ),
        (
            "S2",
            at(JUNE_4, 0),
            at(JUNE_4, 4),
            4,
            1,
            "bob",
            "/",
            "/lamp",
            2,
            False,
            False,
        ),
    )


def test_ordered_funnel(events):
    assert_report_rows(
        sessions.ordered_funnel(events),
        (1, "page_view", 2, None, 1.0),
        (2, "product_view", 2, 1.0, 1.0),
        (3, "add_to_cart", 1, 0.5, 0.5),
        (4, "checkout", 0, 0.0, 0.0),
        (5, "purchase", 0, None, 0.0),
    )


def test_abandoned_carts(events):
    assert_report_rows(
        sessions.abandoned_carts(events), ("S2", "bob", at(JUNE_4, 4), 2, "/lamp#top")
    )


def test_page_transitions(events):
    assert_report_rows(
        navigation.transitions(events),
        ("/", "/lamp", 2, 1.0, 120.0),
        ("/lamp", "/thanks", 1, 1.0, 240.0),
    )


def test_page_rank_after_one_iteration(events):
    base_rank = 0.15 / 3 + 0.85 / 9
    assert_report_rows(
        navigation.importance(events, iterations=1),
        ("/", 0, base_rank),
        ("/lamp", 2, base_rank + 0.85 / 3),
        ("/thanks", 1, base_rank + 0.85 / 3),
    )


def test_purchase_probability(events):
    probabilities_df = navigation.purchase_probability(events, moves=2)
    assert_report_rows(
        probabilities_df, ("/", 2, 0.5), ("/lamp", 2, 0.5), ("/thanks", 1, 0.0)
    )


def test_active_users(events):
    assert_report_rows(
        audience.active_users(events), (MAY_31, 2, 2, 2, 2), (JUNE_4, 1, 3, 3, 1)
    )


def test_campaign_attribution(orders, events, known):
    attribution_df = audience.campaign_attribution(
        orders, events, known, lookback_days=0
    )
    unattributed = [(order_id, None) for order_id in ("O2", "O4", "O6")]
    assert_report_rows(
        attribution_df.select("order_id", "campaign"), ("O1", "spring"), *unattributed
    )


def test_view_conversion(catalog, events, orders):
    assert_report_rows(
        audience.view_conversion(catalog, events, orders),
        ("Lamp", "home", 2, 2, 2, 64, 1.0),
        ("Mug", "home", 0, 0, 2, 22, None),
    )


def test_identity_groups(events):
    groups_df = audience.identity_groups(events)
    assert_report_rows(
        groups_df, ("ann", "ann", 2), ("phone", "ann", 2), ("bob", "bob", 1)
    )


def test_change_feed(orders, delivered):
    assert_report_rows(
        history.change_feed(orders, delivered, ORDERS),
        ("O1", "update_before", "Ann", MAY_31, "Lamp", 60, "COMPLETED", "status"),
        ("O1", "update_after", "Ann", MAY_31, "Lamp", 60, "RETURNED", "status"),
        ("O7", "insert", "Dee", JUNE_4, "Mug", 5, "COMPLETED", None),
    )


def test_as_of_snapshot(orders, delivered):
    snapshot_df = history.as_of(
        orders.filter("order_id < 'O3'"), delivered, ORDERS, july_datetime(2)
    )
    assert_report_rows(
        snapshot_df.select("order_id", "status", "changed_since"),
        ("O1", "COMPLETED", True),
        ("O2", "COMPLETED", False),
        ("O7", "COMPLETED", False),
    )


def test_scd2_history(spark):
    loads = {
        day: [("A", "C", "2024-06-01", "Mug", amount, "")]
        for day, amount in enumerate("5575", 1)
    }
    versions_df = history.scd2_history(bronze_rows(spark, ORDERS, loads), ORDERS)
    assert_report_rows(
        versions_df.select(
            "version_no", "amount", "valid_from", "valid_to", "is_current"
        ),
        (1, 5, july_datetime(1), july_datetime(3), False),
        (2, 7, july_datetime(3), july_datetime(4), False),
        (3, 5, july_datetime(4), None, True),
    )


def test_sales_restatements(orders, delivered):
    restatements_df = history.sales_restatements(orders, delivered)
    assert_report_rows(
        restatements_df,
        (july_datetime(1), JUNE_4, 1, 5, 2, 9),
        (july_datetime(3), MAY_31, -1, -60, 0, 0),
    )


def test_step_summary(log):
    assert_report_rows(
        runs.step_summary(log).drop("job_name"),
        ("bronze", "events", 1, 1, 0, 0, 5, 60.0, july_datetime(1, 1, 1), "SUCCESS"),
        ("bronze", "orders", 3, 1, 2, 0, 9, 240.0, july_datetime(1, 1, 14), "SUCCESS"),
        ("silver", "orders", 1, 0, 0, 1, 0, None, None, None),
    )


def test_nightly_run_summary(log):
    common_fields = "shop", july_datetime(1).date(), july_datetime(1)
    assert_report_rows(
        runs.nightly_run_summary(log), (*common_fields, 3, 5, 1, 180.0, None)
    )
    bronze_summary_df = runs.nightly_run_summary(log.filter("layer = 'bronze'"))
    assert_report_rows(
        bronze_summary_df, (*common_fields, 2, 4, 0, 180.0, july_datetime(1, 1, 14))
    )


def test_outages(log):
    outages_df = runs.outages(log).drop("job_name")
    assert_report_rows(
        outages_df,
        (
            "bronze",
            "orders",
            july_datetime(1),
            2,
            "first",
            False,
            july_datetime(1, 1, 14),
        ),
    )


def test_dependency_violations(log):
    assert_report_rows(
        runs.dependency_violations(log),
        (2, "orders", "shop", "silver", "orders", july_datetime(1, 1, 7)),
    )


def test_volume_anomalies(spark):
    rows = [
        (
            day,
            "shop",
            "bronze",
            "orders",
            july_datetime(day),
            None,
            "SUCCESS",
            count,
            None,
            None,
        )
        for day, count in enumerate([10, 30, 20, 40, 14, 41], 1)
    ]
    anomalies_df = runs.volume_anomalies(create_df(spark, RUN_LOG, rows), history=3)
    assert_report_rows(
        anomalies_df.drop(*runs.STEP_KEY, "run_date"), (14, 30, "low"), (41, 20, "high")
    )


def test_source_freshness(spark):
    files = [
        ("a", "new", july_datetime(2), "é"),
        ("b", "new", july_datetime(1), ""),
        ("c", "old", july_datetime(1), "x"),
    ]
    landing_files_df = create_df(
        spark, LANDING_FILES, [*files, ("d", "stray", july_datetime(3), "x")]
    )
    sources = {"new": True, "old": True, "mute": True, "off": False}
    registry_df = create_df(spark, "folder string, is_enabled boolean", sources.items())
    assert_report_rows(
        deliveries.source_freshness(landing_files_df, registry_df, july_datetime(3)),
        ("new", 2, 1, 2, 2, july_datetime(2), "fresh"),
        ("old", 1, 0, 1, 1, july_datetime(1), "overdue"),
        ("stray", 1, 0, 1, 1, july_datetime(3), "unregistered"),
        ("mute", 0, 0, 0, 0, None, "never_delivered"),
        ("off", 0, 0, 0, 0, None, "disabled"),
    )


def test_duplicate_files(delivered):
    duplicates_df = deliveries.repeated_files(delivered, ORDERS)
    assert_report_rows(
        duplicates_df,
        ("orders", "day-2", july_datetime(2), 1, "day-1", july_datetime(1)),
    )


def test_duplicate_events(events):
    duplicates_df = deliveries.double_fired(events.filter("event_type < 'pr'"))
    assert_report_rows(
        duplicates_df, ("add_to_cart", 2, 1, 2, 0.5), ("page_view", 2, 0, 1, 0.0)
    )


def test_quarantine_backlog(spark, orders, delivered):
    resolved_in_same_load_df = bronze_rows(
        spark, ORDERS, {1: [("O7", "Dee", "", "", "0", "")]}
    )
    assert_report_rows(
        deliveries.quarantine_backlog(
            orders, delivered.union(resolved_in_same_load_df), ORDERS
        ),
        ("orders", "bad_amount", 1, 1, 0, 0),
        ("orders", "bad_order_date", 1, 0, 1, 0),
        ("orders", "missing_customer_id", 1, 0, 0, 1),
    )


def test_distribution_drift(delivered):
    assert_report_rows(
        deliveries.distribution_drift(delivered, ORDERS, "status"),
        ("orders", july_datetime(1), 1, 0.2, "COMPLETED"),
        ("orders", july_datetime(2), 1, 0.2, "COMPLETED"),
        ("orders", july_datetime(3), 3, 1 / 3 - 0.2, "RETURNED"),
    )
