"""Table schemas, defined as ordered mappings from column name to Spark SQL type.

All timestamps are UTC and stored without a zone, so results do not depend on the session time zone.
"""

from __future__ import annotations

from collections.abc import Mapping

from orelake.functions.text import quoted

Columns = Mapping[str, str]

MONEY = "decimal(18,2)"
TIME = "timestamp_ntz"

ORDER_FIELDS = {
    "order_id": "string",
    "customer_id": "string",
    "order_date": "date",
    "product_name": "string",
    "amount": MONEY,
    "status": "string",
}
EVENT_FIELDS = {
    "event_id": "string",
    "user_id": "string",
    "event_type": "string",
    "page_url": "string",
    "event_timestamp": TIME,
    "session_id": "string",
}

LINEAGE = {"ingestion_timestamp": TIME, "source_file": "string"}
BRONZE_AUDIT = {**LINEAGE, "layer": "string", "ingest_date": "date"}
PARSE_OUTCOME = {"is_corrupt": "boolean", "corrupt_text": "string"}
SILVER_AUDIT = {"silver_timestamp": TIME, "layer": "string"}
GOLD_AUDIT = {"gold_timestamp": TIME}

DAILY_SALES = {
    "sales_date": "date",
    "total_orders": "int",
    "total_revenue": MONEY,
    "avg_order_value": MONEY,
    "max_order_value": MONEY,
    "unique_customers": "int",
}
CUSTOMER_SUMMARY = {
    "customer_id": "string",
    "total_orders": "int",
    "lifetime_value": MONEY,
    "avg_order_value": MONEY,
    "last_order_date": "date",
    "first_order_date": "date",
}
EVENT_FUNNEL = {"event_type": "string", "event_count": "bigint", "unique_users": "int"}

RUN_LOG = {
    "log_id": "bigint",
    "job_name": "string",
    "layer": "string",
    "entity": "string",
    "run_start": TIME,
    "run_end": TIME,
    "status": "string",
    "rows_processed": "bigint",
    "error_message": "string",
    "created_at": TIME,
}
LANDING_FILES = {
    "file_path": "string",
    "folder": "string",
    "landed_at": TIME,
    "body": "string",
}
SOURCE_REGISTRY = {
    "folder": "string",
    "entity": "string",
    "source_format": "string",
    "field_separator": "string",
    "key_column": "string",
    "expected_columns": "array<string>",
    "is_enabled": "boolean",
}
CUSTOMER_LOOKUP = {
    "customer_id": "string",
    "user_id": "string",
    "customer_segment": "string",
    "sales_area": "string",
    "signup_date": "date",
}
PRODUCT_CATALOG = {
    "product_name": "string",
    "category": "string",
    "page_path": "string",
    "list_price": MONEY,
}


def as_text(columns: Columns) -> dict[str, str]:
    """Return the schema with all columns as strings, since bronze stores raw values unchanged."""
    return dict.fromkeys(columns, "string")


def ddl(columns: Columns) -> str:
    """Format the columns as a DDL schema string for Spark readers."""
    return ", ".join(
        f"{quoted(name)} {data_type}" for name, data_type in columns.items()
    )
