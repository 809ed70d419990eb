"""Business rules for each entity: how its records are cleaned and validated for silver."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column
from pyspark.sql import functions as F

from orelake.functions.parsing import parse_amount, parse_date, parse_utc_time
from orelake.functions.text import (
    lower_trimmed_to_null,
    trim_to_null,
    upper_trimmed,
    without_spaces,
)
from orelake.schemas import EVENT_FIELDS, LINEAGE, ORDER_FIELDS, Columns

# Order statuses used in reports.
COMPLETED = "COMPLETED"
CANCELLED = "CANCELLED"
RETURNED = "RETURNED"

# Event types in the purchase funnel, in order.
FUNNEL_STEPS = ("page_view", "product_view", "add_to_cart", "checkout", "purchase")

# Placeholder ids shared by all anonymous users.
GUEST_CUSTOMER = "CU-00000000"
GUEST_USER = "U-00000000"


@dataclass(frozen=True)
class Rule:
    """A validation rule on one cleaned column, with the reason recorded for rows that fail it."""

    reason: str
    column: str
    holds: Callable[[Column], Column] = F.isnotnull


@dataclass(frozen=True)
class Entity:
    """Schema, cleaning and validation rules for one record type.

    cleaners: convert raw fields to their silver values; other fields pass through unchanged.
    rejections: rows that fail any are dropped before deduplication, so they cannot supersede
        valid rows.
    quarantine: checked after deduplication. If a record's latest row fails, the whole record is
        quarantined rather than published in a stale version.
    tie_breaks: columns that determine the latest row among rows from the same load and file.
    critical: the columns that are never null in silver.
    owner: the field that identifies the customer or user a record belongs to.
    """

    name: str
    key: str
    fields: Columns
    cleaners: Mapping[str, Callable[[str], Column]]
    rejections: Sequence[Rule]
    quarantine: Rule
    tie_breaks: Sequence[str]
    critical: Sequence[str]
    partition_by: str
    owner: str

    @property
    def time_column(self) -> str:
        """The name of the event-time column."""
        return self.quarantine.column

    @property
    def attributes(self) -> list[str]:
        """The names of all non-key fields."""
        return [name for name in self.fields if name != self.key]

    @property
    def recency(self) -> list[str]:
        """The columns that order a record's versions; greater values are newer."""
        return [*LINEAGE, *self.tie_breaks]

    def recency_for(self, columns: Collection[str]) -> list[str]:
        """Return the prefix of `recency` that determines `columns`; the rest need not be read."""
        return self.recency[: max(map(self.recency.index, columns)) + 1]

    def cleaned(self, name: str) -> Column:
        """Return the expression that converts the raw field `name` to its silver value."""
        return self.cleaners.get(name, F.col)(name)

    def with_time_forms(self, *fallback_parsers: Callable[[str], Column]) -> Entity:
        """Return a copy with fallback parsers for time formats the default parser cannot handle."""
        parsers = [self.cleaners[self.time_column], *fallback_parsers]

        def parse_with_fallback(name: str) -> Column:
            return F.coalesce(*[parse(name) for parse in parsers])

        return replace(
            self, cleaners={**self.cleaners, self.time_column: parse_with_fallback}
        )


def _is_positive(amount: Column) -> Column:
    return F.coalesce(amount > 0, F.lit(False))


ORDERS = Entity(
    name="orders",
    key="order_id",
    fields=ORDER_FIELDS,
    cleaners={
        "order_id": trim_to_null,
        "customer_id": trim_to_null,
        "order_date": parse_date,
        "product_name": F.trim,
        "amount": parse_amount,
        "status": upper_trimmed,
    },
    rejections=(
        Rule("missing_order_id", "order_id"),
        Rule("missing_customer_id", "customer_id"),
        Rule("bad_amount", "amount", _is_positive),
    ),
    quarantine=Rule("bad_order_date", "order_date"),
    tie_breaks=("order_date", "amount", "status", "customer_id", "product_name"),
    critical=("order_id", "customer_id", "order_date"),
    partition_by="order_date",
    owner="customer_id",
)

EVENTS = Entity(
    name="events",
    key="event_id",
    fields=EVENT_FIELDS,
    cleaners={
        "event_id": trim_to_null,
        "user_id": trim_to_null,
        "event_type": lower_trimmed_to_null,
        "page_url": without_spaces,
        "event_timestamp": parse_utc_time,
    },
    rejections=(
        Rule("missing_event_id", "event_id"),
        Rule("missing_user_id", "user_id"),
    ),
    quarantine=Rule("bad_event_timestamp", "event_timestamp"),
    tie_breaks=("event_timestamp", "user_id", "event_type", "page_url", "session_id"),
    critical=("event_id", "user_id", "event_timestamp"),
    partition_by="event_type",
    owner="user_id",
)

ENTITIES = (ORDERS, EVENTS)
