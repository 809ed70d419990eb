import re
from dataclasses import replace
from unittest.mock import patch

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrameWriter
from orelake.operators.quality import QualityError
from orelake.session import map_concurrently
from orelake.sources.serving import (
    ConnectionConfig,
    ServingStore,
    ServingTable,
    temporary_store,
)
from tests.building import create_df
from tests.comparing import sort_rows, collect_sorted_rows

PRICES = ServingTable("prices", {"code": "string", "cents": "int"}, "code", {"code": 3})


@pytest.fixture
def store(spark):
    with temporary_store(spark) as store:
        store.replace(
            PRICES, create_df(spark, PRICES.columns, [("a", 1), ("a ", 2), ("A", 3)])
        )
        yield store


def test_upsert_distinguishes_keys_by_case_and_trailing_spaces(spark, store):
    updates_df = create_df(spark, PRICES.columns, [("a ", 20), ("b", 4)])
    store.upsert(PRICES, updates_df, removed=create_df(spark, "code string", [("A",)]))
    assert collect_sorted_rows(store.read(PRICES)) == sort_rows(
        [("a", 1), ("a ", 20), ("b", 4)]
    )


def test_upsert_indexes_staged_keys_before_lookup(spark, store):
    with patch.object(store, "execute", wraps=store.execute) as execute_spy:
        store.upsert(PRICES, create_df(spark, PRICES.columns, [("b", 4)]))
    statements = "; ".join(
        sql for call in execute_spy.call_args_list for sql in call.args
    )
    assert re.search(
        r"CREATE INDEX \w+ ON (\w+) \(code\); DELETE .* FROM \1 k", statements
    )


def test_replace_deduplicates_rows_staged_by_task_retry(spark, store):
    original_jdbc = DataFrameWriter.jdbc

    def write_twice(*args):
        for _ in range(2):
            original_jdbc(*args)

    with patch.object(DataFrameWriter, "jdbc", write_twice):
        store.replace(PRICES, create_df(spark, PRICES.columns, [("z", 9), ("z ", 9)]))
    assert collect_sorted_rows(store.read(PRICES)) == [("z", 9), ("z ", 9)]


def test_replace_preserves_primary_key(spark, store):
    store.replace(PRICES, create_df(spark, PRICES.columns, [("z", 9)]))
    with pytest.raises(Py4JJavaError, match="duplicate key"):
        store.insert_record(PRICES, {"code": "z", "cents": 1})
    assert collect_sorted_rows(store.read(PRICES)) == [("z", 9)]


def test_replace_swaps_in_indexed_staging_table_without_copying_rows(spark, store):
    ranked_table = replace(PRICES, ranked_by="cents")
    with patch.object(store, "execute", wraps=store.execute) as execute_spy:
        for _ in range(2):
            store.replace(ranked_table, create_df(spark, PRICES.columns, [("z", 9)]))
    statements = "; ".join(
        sql for call in execute_spy.call_args_list for sql in call.args
    )
    assert re.search(
        r"ON (\w+) \(cents DESC\); DROP TABLE \w+; RENAME TABLE \1 ", statements
    )
    assert not re.search("DELETE|INSERT", statements)


@pytest.mark.parametrize("url", [None, "jdbc:derby:memory:shared;create=true"])
def test_multiple_stores_can_publish_concurrently(spark, store, url):
    def publish(cents: int) -> list[tuple]:
        with temporary_store(spark, url) as temp_store:
            for _ in range(2):
                temp_store.replace(
                    PRICES, create_df(spark, PRICES.columns, [("a", cents)])
                )
            return collect_sorted_rows(temp_store.read(PRICES))

    assert map_concurrently(spark, publish, range(8)) == [
        [("a", cents)] for cents in range(8)
    ]


@pytest.mark.parametrize(
    "columns, rows, message",
    [
        (PRICES.columns, [("b", 1), ("b", 2)], "Duplicate check FAILED"),
        (PRICES.columns, [("b", None)], "Null check FAILED"),
        ("code string, cents double", [("b", 1.5)], "Schema check FAILED"),
    ],
)
def test_replace_rejects_invalid_rows(spark, store, columns, rows, message):
    with pytest.raises(QualityError, match=message):
        store.replace(PRICES, create_df(spark, columns, rows))
    assert store.read(PRICES).count() == 3


def test_rejects_unsupported_database(spark):
    with pytest.raises(ValueError, match="Unsupported database"):
        ServingStore(spark, ConnectionConfig("jdbc:unknown:shop"))
