"""Tests for daily pipeline runs, including interrupted runs."""

import json
from dataclasses import replace

import pytest

from orelake.entities import ORDERS
from orelake.plans.daily_run import DailyRun
from orelake.plans.run_log import RUN_LOG_SERVING_TABLE, log_table
from orelake.sources.serving import temporary_store
from tests.building import PowerCut, write_landing_files, july_datetime, power_cut_at
from tests.comparing import collect_sorted_rows


def write_raw_orders(lake, file_name: str, *orders: str) -> None:
    lines = [",".join(ORDERS.fields), *[f"{order},Cup,5,completed" for order in orders]]
    write_landing_files(lake.path("raw", "orders"), {file_name: "\n".join(lines)})


def test_failed_load_blocks_downstream_layers_and_is_logged_to_lake_and_serving_store(
    spark, lake
):
    write_raw_orders(lake, "1.csv", "A,Ann,2024-07-01")
    with temporary_store(spark) as store:
        with pytest.raises(PowerCut), power_cut_at(1, under="bronze/orders"):
            DailyRun(replace(lake, serving=store), july_datetime(2)).execute()
        for log_df in (log_table(lake).read(), store.read(RUN_LOG_SERVING_TABLE)):
            assert collect_sorted_rows(log_df.select("layer", "entity", "status")) == [
                ("bronze", "events", "SUCCESS"),
                ("bronze", "orders", "FAILED"),
            ]
    assert not lake.silver(ORDERS).exists()


def test_rejects_unknown_layer(lake):
    with pytest.raises(ValueError, match="Unknown layers"):
        DailyRun(lake, july_datetime(1)).execute(["platinum"])
