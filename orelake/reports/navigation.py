"""Page navigation reports. A transition (move) is two consecutive page events in a session."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orelake.functions.money import safe_divide
from orelake.functions.times import seconds_between
from orelake.functions.web import url_path
from orelake.operators.graph import page_rank, propagate
from orelake.operators.joins import lookup_join
from orelake.operators.ordered import with_next_row, with_running_sums
from orelake.reports.sessions import EVENT_ORDER, get_session_events, is_type
from orelake.scratch import materialize


def _page_events(events: DataFrame, *lead_columns: str) -> DataFrame:
    """Return session events with a `page`; `next` has the next one's page and `lead_columns`."""
    df = get_session_events(events).select(
        "session_id",
        *EVENT_ORDER,
        url_path("page_url").alias("page"),
        is_type("purchase").alias("is_purchase"),
    )
    return with_next_row(
        df.filter("page != ''"), ["session_id"], EVENT_ORDER, ["page", *lead_columns]
    )


def transitions(events: DataFrame) -> DataFrame:
    """Compute the count, share and median duration of transitions for each pair of pages.

    Spark's exact median holds all of a group's values in one task. Deriving it from a running
    count over the sorted durations instead lets even skewed page pairs be split across tasks.
    """
    pair_keys = ["from_page", "to_page"]
    duration_counts = materialize(
        _page_events(events, "event_timestamp")
        .filter("next IS NOT NULL")
        .groupBy(
            F.col("page").alias("from_page"),
            F.col("next.page").alias("to_page"),
            seconds_between("event_timestamp", "next.event_timestamp").alias("seconds"),
        )
        .count()
    )
    medians = materialize(
        with_running_sums(
            duration_counts, pair_keys, ["seconds"], {"moves": F.col("count")}
        )
        .filter("total_moves BETWEEN 2 * (running_moves - count) AND 2 * running_moves")
        .groupBy(*pair_keys)
        .agg(
            F.max("total_moves").alias("move_count"),
            F.avg("seconds").cast("double").alias("median_seconds"),
        )
    )
    outbound_counts = medians.groupBy("from_page").agg(
        F.sum("move_count").alias("leaving")
    )
    return lookup_join(medians, outbound_counts, "from_page").select(
        *pair_keys,
        "move_count",
        safe_divide("move_count", "leaving").alias("move_share"),
        "median_seconds",
    )


def importance(events: DataFrame, iterations: int = 20) -> DataFrame:
    """Compute each page's PageRank and inbound count, using transitions as weighted edges."""
    counts = materialize(
        _page_events(events)
        .groupBy(F.col("page").alias("source"), F.col("next.page").alias("target"))
        .agg(F.count("*").alias("weight"))
    )
    edges = counts.filter("target IS NOT NULL")
    ranks = page_rank(counts.selectExpr("source AS node").distinct(), edges, iterations)
    inbound_counts = edges.groupBy(F.col("target").alias("node")).agg(
        F.sum("weight").alias("moves_in")
    )
    return ranks.join(inbound_counts, "node", "left").selectExpr(
        "node AS page", "coalesce(moves_in, 0) AS moves_in", "value AS importance"
    )


def purchase_probability(events: DataFrame, moves: int = 15) -> DataFrame:
    """Estimate each page's purchase probability within `moves` steps of a Markov chain."""
    counts = materialize(
        _page_events(events, "is_purchase")
        .groupBy(F.col("page").alias("node"), "next.page", "next.is_purchase")
        .count()
    )
    pages = counts.groupBy("node").agg(
        F.sum("count").alias("visit_count"),
        F.lit(0.0).alias("start"),
        F.expr("sum(if(is_purchase, count, 0)) / sum(count) AS bias"),
    )
    # Reverse the edges, since a page's probability depends on those of the pages that follow it.
    non_purchases = lookup_join(counts.filter("NOT is_purchase"), pages, "node")
    edges = non_purchases.selectExpr(
        "page AS source", "node AS target", "count / visit_count AS weight"
    )
    return (
        propagate(pages, edges, moves)
        .join(pages, "node")
        .selectExpr("node AS page", "visit_count", "value AS purchase_probability")
    )
