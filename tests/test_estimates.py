"""Compare approximate query results with exact values."""

from collections import defaultdict
from datetime import date
from decimal import Decimal

import pytest

from orelake.operators.bloom import build_filter, with_membership
from orelake.queries import estimates
from orelake.reports.estimates import order_value_quantiles
from tests.building import create_df
from tests.comparing import connect_duckdb, collect_sorted_rows


@pytest.fixture(params=["odd", pytest.param("sf0.01", marks=pytest.mark.snapshot)])
def shop(request):
    if request.param == "odd":
        return request.getfixturevalue("odd_dir")
    return str(request.getfixturevalue("snapshots") / request.param)


def run_reference_sql(data_dir: str, sql: str) -> list[tuple]:
    with connect_duckdb(data_dir) as connection:
        return connection.execute(sql).fetchall()


def test_approx_distinct_users_are_within_five_percent(spark, shop):
    users_by_group = defaultdict(list)
    events = run_reference_sql(
        shop, "SELECT event_type, event_timestamp, user_id FROM stored_events"
    )
    for event_type, timestamp, user_id in events:
        for period in (f"{timestamp:%Y-%m}", "all"):
            users_by_group[event_type, period].append(user_id)

    for event_type, period, count, estimate in collect_sorted_rows(
        estimates.approx_event_funnel(spark, shop)
    ):
        user_ids = users_by_group.pop((event_type, period))
        assert count == len(user_ids)
        assert 1 <= estimate == pytest.approx(len(set(user_ids)), rel=0.05, abs=2)
    assert not users_by_group


def test_approx_quantiles_are_observed_amounts_within_rank_tolerance(spark, shop):
    amounts_by_period = defaultdict(list)
    sales_sql = (
        "SELECT order_date, amount FROM stored_orders WHERE status = 'COMPLETED'"
    )
    for order_date, amount in run_reference_sql(shop, sales_sql):
        for period in (f"{order_date:%Y-%m}", "all"):
            amounts_by_period[period].append(amount)

    for period, count, *quantiles in collect_sorted_rows(
        estimates.approx_order_value_quantiles(spark, shop)
    ):
        values = amounts_by_period.pop(period)
        assert count == len(values)
        for probability, quantile in zip((0.5, 0.9, 0.99), quantiles):
            assert quantile in values
            assert (
                sum(value <= quantile for value in values)
                >= (probability - 0.001) * count - 1
            )
            assert (
                sum(value < quantile for value in values)
                <= (probability + 0.001) * count + 1
            )
    assert not amounts_by_period


def test_event_membership_has_no_false_negatives_and_few_false_positives(spark, shop):
    stored_ids = {
        event_id
        for (event_id,) in run_reference_sql(shop, "SELECT event_id FROM stored_events")
    }
    id_counts_sql = "SELECT trim(event_id, ' ') id, count(*) FROM bronze_events WHERE id != '' GROUP BY 1"
    result_rows = collect_sorted_rows(estimates.approx_new_event_screen(spark, shop))
    assert [row[:2] for row in result_rows] == sorted(
        run_reference_sql(shop, id_counts_sql)
    )

    assert all(
        maybe_stored
        for event_id, _, maybe_stored in result_rows
        if event_id in stored_ids
    )
    false_positive_flags = [
        maybe_stored
        for event_id, _, maybe_stored in result_rows
        if event_id not in stored_ids
    ]
    assert sum(false_positive_flags) <= max(10, 0.02 * len(false_positive_flags))


@pytest.mark.parametrize("known", [0, 20_000])
def test_bloom_filter_uses_two_bytes_per_key(spark, known):
    bloom_df = build_filter(spark.range(known), "id")
    assert 8 * bloom_df.selectExpr("sum(size(words))").first()[0] <= 2 * known + 8
    matched_df = with_membership(spark.range(40_000), "id", bloom_df, "found").filter(
        "found"
    )
    assert matched_df.filter(f"id < {known}").count() == known
    assert matched_df.count() <= 1.01 * known


def test_quantiles_preserve_decimal_precision_for_large_amounts(spark):
    large_amount = Decimal("99999999999999.99")
    max_amount = Decimal("9999999999999999.99")
    orders = [
        (date(2024, 1, 1), amount, "COMPLETED")
        for amount in (large_amount, large_amount, max_amount)
    ]
    orders_df = create_df(
        spark, "order_date date, amount decimal(18,2), status string", orders
    )
    expected = [
        (period, 3, large_amount, max_amount, max_amount)
        for period in ("2024-01", "all")
    ]
    assert collect_sorted_rows(order_value_quantiles(orders_df)) == expected
