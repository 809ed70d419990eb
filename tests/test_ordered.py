"""Test sliced window operators against native windows, with one group holding half of all rows."""

from random import Random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from orelake.operators.dedupe import deduplicate_by_key
from orelake.operators.ordered import (
    SLICE_COLUMN,
    find_cuts,
    with_suffix_min,
    with_next_row,
    with_running_sums,
    with_slices,
)
from orelake.operators.ranking import top, top_per_group
from tests.building import create_df, get_query_plan
from tests.comparing import collect_sorted_rows

COLUMNS = "team string, time int, id int, value int"
ORDER = ["time", "id"]


def team_window():
    return Window.partitionBy("team").orderBy(*ORDER)


@pytest.fixture(params=[0, 1, 900], ids="{} rows".format)
def rows(spark, request):
    choice = Random(1).choice
    teams = ["kiosk"] * 30 + [None] * 10 + [f"t{i}" for i in range(20)]
    records = [
        (choice(teams), choice(range(40)), n, choice([None, *range(50)]))
        for n in range(request.param)
    ]
    return create_df(spark, COLUMNS, records)


def test_next_row_matches_lead_across_slices(rows):
    next_row = F.lead(F.struct("id", "value")).over(team_window()).alias("next")
    actual_df = with_next_row(rows, ["team"], ORDER, ["id", "value"])
    expected_df = rows.select("id", next_row)
    assert collect_sorted_rows(actual_df.select("id", "next.*")) == collect_sorted_rows(
        expected_df.select("id", "next.*")
    )


@pytest.mark.parametrize("group", [["team"], []])
def test_running_sums_match_native_window(rows, group):
    group_window = Window.partitionBy(*group)
    running_window = group_window.orderBy(*ORDER)
    expected_df = rows.select(
        "*", F.sum("time").over(running_window), F.sum("time").over(group_window)
    )
    actual_df = with_running_sums(rows, group, ORDER, {"time": F.col("time")})
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(expected_df)


def test_suffix_min_matches_native_window(rows):
    suffix_window = team_window().rowsBetween(
        Window.currentRow, Window.unboundedFollowing
    )
    actual_df = with_suffix_min(rows, ["team"], ORDER, "least", F.col("value"))
    assert collect_sorted_rows(actual_df) == collect_sorted_rows(
        rows.select("*", F.min("value").over(suffix_window))
    )


def test_skewed_group_is_split_into_small_slices(spark):
    df = spark.range(20_000).selectExpr("if(id % 2 = 0, 0, id) AS team", "id")
    slice_sizes_df = (
        with_slices(df, ["team"], ["id"]).groupBy("team", SLICE_COLUMN).count()
    )
    assert slice_sizes_df.agg(F.max("count")).first()[0] < 2_500


def test_group_with_long_key_is_split_without_oversized_slice_boundaries(spark):
    df = spark.range(20_000).selectExpr("repeat('x', 4000) AS team", "id")
    boundaries = find_cuts(df, ["team"], ["id"], slices=400)
    assert len(boundaries.rows) > 15
    assert sum(map(len, boundaries.rows)) < 400 * 400


def test_deduplication_is_independent_of_row_order(spark):
    versions = [
        ("a", 1, 9, 9),
        ("a", 2, None, 7),
        ("a", 2, 1, None),
        ("a", 2, 1, 0),
        (None, 1, 1, 1),
    ]
    for input_rows in (versions, versions[::-1]):
        deduplicated_df = deduplicate_by_key(
            create_df(spark, COLUMNS, input_rows), ["team"], ORDER
        )
        assert collect_sorted_rows(deduplicated_df) == [("a", 2, 1, 0), (None, 1, 1, 1)]


def test_top_n_limit_is_applied_before_shuffle(spark):
    df = spark.range(100, numPartitions=4).selectExpr("id % 2 AS team", "id")
    overall_df = top(df, 2, F.desc("id"))
    per_team_df = top_per_group(df, ["team"], 1, F.desc("id"))
    assert collect_sorted_rows(overall_df) == [(1, 1, 99), (2, 0, 98)]
    assert collect_sorted_rows(per_team_df) == [(0, 98, 1), (1, 99, 1)]
    assert "TakeOrderedAndProject" in get_query_plan(overall_df)
    assert "row_number(), 1, Partial" in get_query_plan(per_team_df)
