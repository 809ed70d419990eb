import pytest
from pyspark.sql import functions as F

from orelake.operators.joins import (
    fits_broadcast,
    join_on_unskewed_key,
    lookup_join,
    prefilter_for_join,
    salted_join,
)
from orelake.scratch import cached, materialize
from tests.building import create_df, get_query_plan
from tests.comparing import collect_sorted_rows


@pytest.fixture(scope="module")
def facts(spark):
    keys = ["guest", "guest", "a", "b", "stranger", None]
    return materialize(
        create_df(spark, "key string, id int", [(keys[n % 6], n) for n in range(600)])
    )


@pytest.fixture(scope="module")
def lookup(spark):
    rows = [("guest", 0), ("a", 1), ("a", 2), ("b", None), ("unused", 3), (None, 4)]
    return materialize(create_df(spark, "key string, detail int", rows))


@pytest.mark.parametrize(
    "how", ["inner", "left", "right", "full", "left_semi", "left_anti"]
)
def test_small_lookup_is_broadcast_and_matches_native_join(facts, lookup, how):
    joined_df = lookup_join(facts, lookup, "key", how)
    assert "BroadcastHashJoin" in get_query_plan(joined_df)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts.join(lookup, "key", how)
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_native_join(facts, lookup, how):
    joined_df = salted_join(facts, lookup, ["key"], how, rows_per_salt=20)
    assert collect_sorted_rows(joined_df) == collect_sorted_rows(
        facts.join(lookup, "key", how)
    )


def test_salted_join_matches_keys_of_different_types(spark):
    bigint_key_df = spark.range(100).selectExpr("id % 2 AS key", "id")
    int_key_df = spark.range(2).selectExpr("int(id) AS key")
    assert (
        salted_join(
            bigint_key_df, int_key_df, ["key"], "inner", rows_per_salt=5
        ).count()
        == 100
    )


def test_lookup_join_falls_back_to_salting_above_broadcast_limit(facts, lookup):
    assert not fits_broadcast(lookup, limit_bytes=100)
    assert "_salt" in get_query_plan(lookup_join(facts, lookup, "key", limit_bytes=100))


def test_salted_join_spreads_hot_key_across_partitions(setting, facts, lookup):
    setting("spark.sql.autoBroadcastJoinThreshold", -1)
    setting("spark.sql.adaptive.coalescePartitions.enabled", False)
    joined_df = salted_join(facts, lookup, ["key"], rows_per_salt=10)
    partition_counts_df = (
        joined_df.withColumn("task", F.spark_partition_id())
        .groupBy("key", "task")
        .count()
    )
    assert (
        max(
            row_count
            for key, _, row_count in partition_counts_df.collect()
            if key == "guest"
        )
        < 120
    )


def test_join_keys_are_broadcast_only_to_prefilter_much_larger_table(spark):
    small_df = spark.range(5)
    large_df = spark.range(500)
    assert collect_sorted_rows(
        prefilter_for_join(large_df, small_df, "id")
    ) == collect_sorted_rows(small_df)
    assert prefilter_for_join(large_df, large_df, "id") is large_df
    assert collect_sorted_rows(
        join_on_unskewed_key(large_df, small_df, "id", "left_anti")
    ) == collect_sorted_rows(spark.range(5, 500))


def test_unsupported_join_type_raises(facts, lookup):
    with pytest.raises(ValueError, match="Unsupported join type"):
        lookup_join(facts, lookup, "key", "cross")


def test_cached_unpersists_on_context_exit(facts):
    with cached(facts, grouped_by="key") as cached_df:
        assert "InMemoryTableScan" in get_query_plan(cached_df.filter("key = 'a'"))
        assert collect_sorted_rows(cached_df) == collect_sorted_rows(facts)
    assert not cached_df.is_cached
