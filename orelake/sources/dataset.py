"""Readers for a snapshot directory of the shop's tables, each stored as NAME.parquet."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orelake import schemas
from orelake.entities import Entity
from orelake.schemas import EVENT_FIELDS, LINEAGE, ORDER_FIELDS, TIME, as_text, ddl

TABLE_COLUMNS = {
    "landing_files": schemas.LANDING_FILES,
    "source_registry": schemas.SOURCE_REGISTRY,
    "bronze_orders": {**as_text(ORDER_FIELDS), **LINEAGE},
    "bronze_events": {**as_text(EVENT_FIELDS), **LINEAGE},
    "stored_orders": {**ORDER_FIELDS, "silver_timestamp": TIME},
    "stored_events": {**EVENT_FIELDS, "silver_timestamp": TIME},
    "customer_lookup": schemas.CUSTOMER_LOOKUP,
    "product_catalog": schemas.PRODUCT_CATALOG,
    "run_log": schemas.RUN_LOG,
    # Tables from external systems, limited to the columns that the quality checks need.
    "events": {"value": "double"},
    "lineitem": {"l_orderkey": "bigint", "l_linenumber": "bigint"},
}


def table_path(data_dir: str, name: str) -> str:
    return f"{str(data_dir).rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table with its declared schema, skipping schema inference."""
    return spark.read.schema(ddl(TABLE_COLUMNS[name])).parquet(
        table_path(data_dir, name)
    )


def read_tables(spark: SparkSession, data_dir: str, *names: str) -> list[DataFrame]:
    return [read_table(spark, data_dir, name) for name in names]


def read_silver_snapshot(
    spark: SparkSession, data_dir: str, entity: Entity
) -> DataFrame:
    """Read the entity's silver table from the snapshot."""
    return read_table(spark, data_dir, f"stored_{entity.name}")


def read_bronze(spark: SparkSession, data_dir: str, entity: Entity) -> DataFrame:
    """Read the entity's bronze table with its inferred schema, for jobs that validate it."""
    return spark.read.parquet(table_path(data_dir, f"bronze_{entity.name}"))
