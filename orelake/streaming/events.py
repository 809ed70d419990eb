"""Streaming jobs that incrementally update tables from bronze events.

None of them sets a watermark. Events can arrive weeks late, and a single clock set to 2042 would
advance the watermark past all real events and drop them. They do not use a state store either:
processed ids and all other state live in tables, and a batch rewrites only the affected days.
"""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orelake.entities import EVENTS, Entity
from orelake.functions.text import trim_to_null
from orelake.functions.times import hour_start, minute_of_day, add_minutes
from orelake.lake import Lake
from orelake.operators.frames import union_by_name
from orelake.operators.joins import prefilter_for_join
from orelake.operators.layout import append_tidily
from orelake.operators.ordered import with_suffix_min
from orelake.plans.cleaning import valid_rows
from orelake.schemas import TIME
from orelake.scratch import materialize
from orelake.session import run_concurrently
from orelake.sources.partitions import NULL_PARTITION_LABEL
from orelake.sources.table import Table
from orelake.streaming.runner import catch_up

DEDUPLICATED_EVENT_SCHEMA = {**EVENTS.fields, "first_ingested_at": TIME}

_MINUTES_PER_DAY = 24 * 60


@dataclass(frozen=True)
class EventStream(ABC):
    """Base class for jobs that process each valid event once, using its first ingested version.

    Loads must arrive complete and in order of ingestion time.
    """

    lake: Lake
    name: str

    entity: ClassVar[Entity] = EVENTS
    reads: ClassVar[Sequence[str]] = EVENTS.attributes

    @abstractmethod
    def absorb(self, events_df: DataFrame, write_id: str) -> None:
        """Process a batch of new events with event_id, the `reads` fields and first_ingested_at."""

    @property
    def seen(self) -> Table:
        """The table of event ids processed so far."""
        return self.lake.table("control", f"{self.name}_seen", {"event_id": "string"})

    def catch_up(self, bronze_stream: DataFrame) -> None:
        """Process the data that has arrived in `bronze_stream` since the last call."""
        catch_up(
            bronze_stream,
            self.lake.path("control", f"checkpoints/{self.name}"),
            self._absorb_new,
        )

    def first_deliveries(self, batch_df: DataFrame) -> DataFrame:
        """Deduplicate a batch's valid events with one cleaning pass and one aggregation."""
        earliest_first = F.expr("timestamp_ntz '1970-01-01' - ingestion_timestamp")
        return (
            valid_rows(batch_df, EVENTS)
            .groupBy("event_id")
            .agg(
                F.max(F.struct(earliest_first, *EVENTS.recency_for(self.reads))).alias(
                    "first"
                )
            )
            .selectExpr(
                "event_id", "first.*", "first.ingestion_timestamp AS first_ingested_at"
            )
            .select("event_id", *self.reads, "first_ingested_at")
        )

    def _absorb_new(self, batch_df: DataFrame, write_id: str) -> None:
        events_df = materialize(
            self.first_deliveries(batch_df), read_with=self.lake.spark
        )
        self.seen.recover()
        if self.seen.exists():
            seen_ids_df = prefilter_for_join(
                self.seen.read().select("event_id"), events_df, "event_id"
            )
            events_df = materialize(
                events_df.join(seen_ids_df, "event_id", "left_anti")
            )
        self.absorb(events_df, write_id)
        # Record the ids last, so that a replayed batch treats the same events as new.
        append_tidily(self.seen, events_df, write_id=write_id)


def _get_date_partitions_in_range(
    df: DataFrame, time_column: str, minutes_before: int, minutes_after: int
) -> set[str]:
    """Return the labels of all dates within the given range around any row's `time_column`."""
    bounds = [
        F.to_date(add_minutes(time_column, minutes))
        for minutes in (-minutes_before, minutes_after)
    ]
    ranges_df = df.select(bounds[0].alias("first"), bounds[1].alias("last")).distinct()
    days_df = ranges_df.select(
        F.explode(F.sequence("first", "last").cast("array<string>"))
    )
    return {day for (day,) in days_df.collect()}


@dataclass(frozen=True)
class UniqueEvents(EventStream):
    """Write deduplicated events to an append-only table."""

    name: str = "unique_events"

    @property
    def events(self) -> Table:
        return self.lake.table("silver", self.name, DEDUPLICATED_EVENT_SCHEMA)

    seen = events

    def absorb(self, events_df: DataFrame, write_id: str) -> None:
        append_tidily(self.events, events_df, write_id=write_id)


@dataclass(frozen=True)
class HourlyFunnel(EventStream):
    """Count events and exact distinct users per hour and event type.

    Late events are quarantined and counted separately.
    """

    name: str = "hourly_funnel"
    late_after_hours: int = 72

    @property
    def counts(self) -> Table:
        metric_columns = dict.fromkeys(
            ("event_count", "unique_users", "late_count"), "bigint"
        )
        columns = {
            "hour_start": TIME,
            "event_type": "string",
            **metric_columns,
            "day": "date",
        }
        return self.lake.table("gold", self.name, columns, partition_by="day")

    @property
    def late_events(self) -> Table:
        return self.lake.table(
            "quarantine", f"{self.name}_late", DEDUPLICATED_EVENT_SCHEMA
        )

    @property
    def _activity(self) -> Table:
        """Per-batch event counts by hour, type and user; late events have a null user_id."""
        grain = {"hour_start": TIME, "event_type": "string", "user_id": "string"}
        columns = {**grain, "count": "bigint", "day": "date"}
        return self.lake.table(
            "silver", f"{self.name}_activity", columns, partition_by="day"
        )

    def absorb(self, events_df: DataFrame, write_id: str) -> None:
        deadline = add_minutes("event_timestamp", 60 * self.late_after_hours)
        is_late = F.col("first_ingested_at") > deadline
        grouped_events = events_df.groupBy(
            F.to_date("event_timestamp").alias("day"),
            hour_start("event_timestamp").alias("hour_start"),
            "event_type",
            F.when(~is_late, F.col("user_id")).alias("user_id"),
        )
        affected_days = _get_date_partitions_in_range(
            events_df, "event_timestamp", 0, 0
        )
        run_concurrently(
            self.lake.spark,
            lambda: append_tidily(
                self._activity, grouped_events.count(), affected_days, write_id=write_id
            ),
            lambda: append_tidily(
                self.late_events, events_df.filter(is_late), write_id=write_id
            ),
        )
        counts_df = (
            self._activity.read(affected_days)
            .groupBy("day", "hour_start", "event_type")
            .agg(
                F.expr("sum(if(user_id IS NULL, 0, count)) AS event_count"),
                F.count_distinct("user_id").alias("unique_users"),
                F.expr("sum(if(user_id IS NULL, count, 0)) AS late_count"),
            )
        )
        self.counts.replace_partitions(counts_df, affected_days, write_id=write_id)


@dataclass(frozen=True)
class UserVisits(EventStream):
    """Sessionize each user's events into visits with no gap longer than `gap_minutes`.

    Visits are partitioned by start date, except that those longer than a day go to the null
    partition. A new event can therefore only affect that partition and the days around its own.
    """

    name: str = "user_visits"
    gap_minutes: int = 30

    reads = ("event_timestamp", "user_id", "event_type")

    @property
    def visits(self) -> Table:
        interval_columns = {"user_id": "string", "visit_start": TIME, "visit_end": TIME}
        columns = {
            **interval_columns,
            "event_count": "bigint",
            "purchase_count": "bigint",
            "day": "date",
        }
        return self.lake.table("gold", self.name, columns, partition_by="day")

    def absorb(self, events_df: DataFrame, write_id: str) -> None:
        # Events in the same gap-sized time bucket always belong to one visit. Pre-aggregating
        # them limits the window's input to a few dozen rows per day, even for the busiest user.
        time_column = "event_timestamp"
        time_bucket = F.struct(
            F.to_date(time_column),
            F.floor(minute_of_day(time_column) / self.gap_minutes),
        )
        partial_visits_df = events_df.groupBy("user_id", time_bucket.alias("slot")).agg(
            F.min(time_column).alias("visit_start"),
            F.max(time_column).alias("visit_end"),
            F.count("*").alias("event_count"),
            F.count_if(F.col("event_type") == "purchase").alias("purchase_count"),
        )
        affected_days = _get_date_partitions_in_range(
            events_df,
            time_column,
            _MINUTES_PER_DAY + self.gap_minutes,
            self.gap_minutes,
        ) | {NULL_PARTITION_LABEL}
        self.visits.recover()
        merged_df = self._join_neighbours(
            union_by_name(
                [partial_visits_df.drop("slot"), self.visits.read(affected_days)]
            )
        )
        is_short_visit = F.col("visit_end") <= add_minutes(
            "visit_start", _MINUTES_PER_DAY
        )
        visits_df = merged_df.withColumn(
            "day", F.when(is_short_visit, F.to_date("visit_start"))
        )
        self.visits.replace_partitions(visits_df, affected_days, write_id=write_id)

    def _join_neighbours(self, intervals_df: DataFrame) -> DataFrame:
        user_window = Window.partitionBy("user_id").orderBy("visit_start", "visit_end")
        max_previous_end = F.max("visit_end").over(
            user_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        is_new_visit = F.col("visit_start") > add_minutes(
            max_previous_end, self.gap_minutes
        )
        return (
            intervals_df.withColumn("opens_visit", is_new_visit)
            .withColumn("visit_no", F.count_if("opens_visit").over(user_window))
            .groupBy("user_id", "visit_no")
            .agg(
                F.min("visit_start").alias("visit_start"),
                F.max("visit_end").alias("visit_end"),
                F.sum("event_count").alias("event_count"),
                F.sum("purchase_count").alias("purchase_count"),
            )
        )


@dataclass(frozen=True)
class CheckoutMatches(EventStream):
    """Match each checkout to the first purchase in its session within `within_minutes`, if any.

    Either side may arrive first, with unbounded delay, so both are persisted. Each batch
    recomputes the matches for the days affected by its checkouts and purchases.
    """

    name: str = "checkout_matches"
    within_minutes: int = 30

    @property
    def matches(self) -> Table:
        checkout_columns = {
            "checkout_event_id": "string",
            "user_id": "string",
            "checkout_at": TIME,
        }
        purchase_columns = {"purchase_event_id": "string", "purchased_at": TIME}
        columns = {
            **checkout_columns,
            **purchase_columns,
            "session_id": "string",
            "day": "date",
        }
        return self.lake.table("gold", self.name, columns, partition_by="day")

    @property
    def _purchases(self) -> Table:
        purchase_columns = {
            "session_id": "string",
            "event_timestamp": TIME,
            "event_id": "string",
        }
        columns = {**purchase_columns, "day": "date"}
        return self.lake.table(
            "silver", f"{self.name}_purchases", columns, partition_by="day"
        )

    def absorb(self, events_df: DataFrame, write_id: str) -> None:
        time_column = "event_timestamp"
        relevant_df = events_df.filter(
            "event_type IN ('checkout', 'purchase')"
        ).withColumns(
            {"session_id": trim_to_null("session_id"), "day": F.to_date(time_column)}
        )
        purchases_df = relevant_df.filter(
            "event_type = 'purchase' AND session_id IS NOT NULL"
        )
        affected_days, purchase_lookup_days = run_concurrently(
            self.lake.spark,
            lambda: _get_date_partitions_in_range(
                relevant_df, time_column, self.within_minutes, 0
            ),
            lambda: _get_date_partitions_in_range(
                relevant_df,
                time_column,
                self.within_minutes,
                _MINUTES_PER_DAY + self.within_minutes,
            ),
        )
        append_tidily(self._purchases, purchases_df, affected_days, write_id=write_id)
        self.matches.recover()
        existing_df = self.matches.read(affected_days).selectExpr(
            "session_id",
            f"checkout_at AS {time_column}",
            "checkout_event_id AS event_id",
            "user_id",
            "day",
        )
        checkouts_df = existing_df.union(
            relevant_df.filter("event_type = 'checkout'").select(*existing_df.columns)
        )
        matches_df = self._match(
            checkouts_df, self._purchases.read(purchase_lookup_days)
        )
        self.matches.replace_partitions(matches_df, affected_days, write_id=write_id)

    def _match(self, checkouts_df: DataFrame, purchases_df: DataFrame) -> DataFrame:
        """Run an as-of join in one ordered pass, avoiding a cross product within each session."""
        combined_df = union_by_name(
            [
                checkouts_df.withColumn("is_purchase", F.lit(False)),
                purchases_df.withColumn("is_purchase", F.lit(True)),
            ]
        )
        purchase = F.when(F.col("is_purchase"), F.struct("event_timestamp", "event_id"))
        sort_columns = ["event_timestamp", "is_purchase", "event_id"]
        deadline = add_minutes("event_timestamp", self.within_minutes)
        return (
            with_suffix_min(
                materialize(combined_df), ["session_id"], sort_columns, "paid", purchase
            )
            .filter("NOT is_purchase")
            .withColumn(
                "paid", F.when(F.col("paid.event_timestamp") <= deadline, F.col("paid"))
            )
            .selectExpr(
                "event_id AS checkout_event_id",
                "user_id",
                "event_timestamp AS checkout_at",
                "paid.event_id AS purchase_event_id",
                "paid.event_timestamp AS purchased_at",
                "session_id",
                "day",
            )
        )
