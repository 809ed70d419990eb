"""Web session reports. Kiosk sessions never end, so sessions can be arbitrarily large."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from orelake.entities import FUNNEL_STEPS, GUEST_USER
from orelake.functions.money import safe_divide
from orelake.functions.times import add_minutes
from orelake.functions.web import page_of
from orelake.operators.joins import lookup_join
from orelake.operators.ordered import SLICE_COLUMN, with_slices
from orelake.scratch import materialize

EVENT_ORDER = ("event_timestamp", "event_id")

_MINUTES_PER_DAY = 24 * 60


def get_session_events(events: DataFrame) -> DataFrame:
    """Filter to events with a non-blank session ID and trim the ID."""
    return events.filter(F.trim("session_id") != "").withColumn(
        "session_id", F.trim("session_id")
    )


def is_type(event_type: str) -> Column:
    """Return a null-safe equality check on the event type."""
    return F.col("event_type").eqNullSafe(event_type)


def summary(events: DataFrame) -> DataFrame:
    """Return one row per session with its time range, users, entry and exit pages, and outcome.

    First and last events are found with aggregates to avoid moving a whole session into one
    partition. These are sort-based, so the distinct counts, which expand the rows but can use
    hash aggregation, are computed separately.
    """
    session_events = get_session_events(events).withColumn("page", page_of("page_url"))
    page_view = F.when(F.isnotnull("page"), F.struct(*EVENT_ORDER, "page"))
    session_stats = session_events.groupBy("session_id").agg(
        F.min("event_timestamp").alias("started_at"),
        F.count("*").alias("event_count"),
        F.max(F.struct(*EVENT_ORDER, "user_id")).alias("last"),
        F.min(page_view)["page"].alias("entry_page"),
        F.max(page_view)["page"].alias("exit_page"),
        F.bool_or(is_type("purchase")).alias("purchased"),
        F.bool_or(is_type("bounce")).alias("bounced"),
    )
    distinct_counts = session_events.groupBy("session_id").agg(
        F.count_distinct("user_id").alias("user_count"),
        F.count_distinct("page").alias("page_count"),
    )
    return session_stats.join(distinct_counts, "session_id").selectExpr(
        "session_id",
        "started_at",
        "last.event_timestamp AS ended_at",
        "event_count",
        "user_count",
        "last.user_id AS last_user_id",
        "entry_page",
        "exit_page",
        "page_count",
        "purchased",
        "bounced",
    )


def ordered_funnel(events: DataFrame, steps: Sequence[str] = FUNNEL_STEPS) -> DataFrame:
    """Count the sessions that reach each funnel step after completing all prior steps in order."""
    depths = _funnel_depths(events, steps)
    count_exprs = [F.count_if(F.col("depth") > index) for index in range(len(steps))]
    counts = depths.agg(F.array(*count_exprs).alias("counts"))
    return counts.select(
        "counts", F.posexplode("counts").alias("index", "session_count")
    ).select(
        (F.col("index") + 1).alias("step_no"),
        F.get(F.lit(list(steps)), "index").alias("event_type"),
        "session_count",
        safe_divide("session_count", F.get("counts", F.col("index") - 1)).alias(
            "step_rate"
        ),
        safe_divide("session_count", F.get("counts", 0)).alias("overall_rate"),
    )


def _funnel_depths(events: DataFrame, steps: Sequence[str]) -> DataFrame:
    """Compute `depth`, the number of funnel steps each session completes in order.

    Each slice of a session is aggregated independently: `from_N` is the lowest step from which
    its events reach step N in order. The few summaries per session are then merged in slice order.
    """
    step_events = get_session_events(events).filter(F.col("event_type").isin(*steps))
    step = F.array_position(F.lit(list(steps)), F.col("event_type")).cast("int")
    # Break timestamp ties by step, so simultaneous events count as being in order.
    order_by = ["event_timestamp", "step", "event_id"]
    sliced_events = with_slices(
        step_events.withColumn("step", step), ["session_id"], order_by
    )

    running_window = Window.partitionBy("session_id", SLICE_COLUMN).orderBy(
        "event_timestamp", "step"
    )
    running_window = running_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    step_numbers = range(1, len(steps) + 1)
    for step_no in step_numbers:
        start_step = (
            F.least(f"from_{step_no - 1}", F.lit(step_no)) if step_no > 1 else F.lit(1)
        )
        min_start_step = F.min(F.when(F.col("step") == step_no, start_step)).over(
            running_window
        )
        sliced_events = sliced_events.withColumn(f"from_{step_no}", min_start_step)

    def update_depth(depth: Column, slice_summary: Column) -> Column:
        reached_steps = [
            F.when(slice_summary[f"from_{step_no}"] <= depth + 1, step_no)
            for step_no in step_numbers
        ]
        return F.greatest(depth, *reached_steps)

    start_columns = [f"from_{step_no}" for step_no in step_numbers]
    slice_summaries = F.sort_array(
        F.collect_list(F.struct(SLICE_COLUMN, *start_columns))
    )
    return (
        sliced_events.groupBy("session_id", SLICE_COLUMN)
        .agg(*[F.min(name).alias(name) for name in start_columns])
        .groupBy("session_id")
        .agg(F.aggregate(slice_summaries, F.lit(0), update_depth).alias("depth"))
    )


def abandoned_carts(events: DataFrame) -> DataFrame:
    """Find sessions whose last add-to-cart event was not followed by a purchase within 24 hours."""
    session_events = get_session_events(events)
    carts = materialize(
        session_events.filter(is_type("add_to_cart"))
        .groupBy("session_id")
        .agg(
            F.max(F.struct(*EVENT_ORDER, "user_id")).alias("last"),
            F.count("*").alias("cart_adds"),
        )
        .selectExpr(
            "session_id",
            "last.user_id",
            "last.event_timestamp AS cart_at",
            "cart_adds",
            "last.event_id AS cart_event_id",
        )
    )
    deadline = add_minutes("cart_at", _MINUTES_PER_DAY)
    is_conversion = is_type("purchase") & F.col("event_timestamp").between(
        F.col("cart_at"), deadline
    )
    is_before_cart = F.expr("(event_timestamp, event_id) < (cart_at, cart_event_id)")
    is_prior_view = is_type("product_view") & is_before_cart
    shopping_events = session_events.filter(
        F.col("event_type").isin("purchase", "product_view")
    )
    shopping_events = shopping_events.select(
        "session_id", *EVENT_ORDER, "event_type", "page_url"
    )
    last_view = F.max(F.when(is_prior_view, F.struct(*EVENT_ORDER, "page_url")))
    session_activity = (
        lookup_join(
            shopping_events, carts.drop("user_id", "cart_adds"), "session_id", "inner"
        )
        .groupBy("session_id")
        .agg(
            F.bool_or(is_conversion).alias("paid"),
            last_view["page_url"].alias("last_product_url"),
        )
    )

    # The 24-hour window spans two dates, so it is enough to check the user's last purchase on the
    # cart date and first purchase on the next. This avoids joining each cart to every purchase.
    dated_carts = carts.withColumn("day", F.to_date("cart_at"))
    has_user_purchase = F.expr("last_that_day >= cart_at") | (
        F.col("first_next_day") <= deadline
    )
    return (
        lookup_join(dated_carts, _purchases_by_user_and_day(events), ["user_id", "day"])
        .join(session_activity, "session_id", "left")
        .filter(~F.coalesce(F.col("paid") | has_user_purchase, F.lit(False)))
        .select("session_id", "user_id", "cart_at", "cart_adds", "last_product_url")
    )


def _purchases_by_user_and_day(events: DataFrame) -> DataFrame:
    return (
        events.filter(is_type("purchase") & (F.col("user_id") != GUEST_USER))
        .selectExpr("user_id", "event_timestamp", "explode(array(0, 1)) AS days_later")
        .groupBy("user_id", F.expr("to_date(event_timestamp) - days_later AS day"))
        .agg(
            F.expr("max(if(days_later = 0, event_timestamp, NULL)) AS last_that_day"),
            F.expr("min(if(days_later = 1, event_timestamp, NULL)) AS first_next_day"),
        )
    )
