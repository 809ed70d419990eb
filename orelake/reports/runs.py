"""Run log reports. A step is identified by its job, layer and entity."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from orelake.entities import ENTITIES
from orelake.functions.money import safe_divide
from orelake.functions.text import upper_trimmed
from orelake.functions.times import seconds_between
from orelake.operators.dedupe import deduplicate_by_key
from orelake.operators.joins import lookup_join
from orelake.operators.ordered import with_running_sums
from orelake.plans.run_log import FAILED, SUCCESS
from orelake.scratch import materialize

STEP_KEY = ("job_name", "layer", "entity")


def _with_clean_status(run_log: DataFrame) -> DataFrame:
    return run_log.withColumn("status", upper_trimmed("status"))


def _successful_runs(run_log: DataFrame) -> DataFrame:
    successes = run_log.filter(upper_trimmed("status") == SUCCESS)
    return successes.withColumn("run_date", F.to_date("run_start"))


def _runs(run_log: DataFrame, *columns: str) -> DataFrame:
    """Deduplicate the log to one row per run, keeping the latest entry."""
    entries = _with_clean_status(run_log).select(
        *STEP_KEY, "run_start", "log_id", "status", *columns
    )
    return deduplicate_by_key(entries, [*STEP_KEY, "run_start"], ["log_id"])


def step_summary(run_log: DataFrame) -> DataFrame:
    """Summarize the reliability, volume, duration and freshness of each step."""
    succeeded = F.col("status") == SUCCESS
    failed = F.col("status") == FAILED
    is_timed_success = succeeded & (F.col("run_end") >= F.col("run_start"))
    duration_seconds = F.when(is_timed_success, seconds_between("run_start", "run_end"))
    rows_processed = F.sum(F.when(succeeded, F.col("rows_processed")))
    return (
        _runs(run_log, "run_end", "rows_processed")
        .groupBy(*STEP_KEY)
        .agg(
            F.count("*").alias("run_count"),
            F.count_if(succeeded).alias("success_count"),
            F.count_if(failed).alias("failed_count"),
            (F.count("*") - F.count_if(succeeded | failed)).alias("other_count"),
            F.coalesce(rows_processed, F.lit(0)).alias("rows_processed"),
            safe_divide(F.sum(duration_seconds), F.count(duration_seconds)).alias(
                "avg_seconds"
            ),
            F.max(F.when(succeeded, F.col("run_end"))).alias("last_success_end"),
            F.max_by("status", "run_start").alias("last_status"),
        )
    )


def nightly_run_summary(run_log: DataFrame) -> DataFrame:
    """Summarize attempts, time lost to failures and completion time per job and run date.

    The run date is the calendar day on which an attempt starts. `completed_at` is the earliest
    time by which every attempted step had succeeded, or null if any step has yet to succeed.
    """
    failed = F.col("status") == FAILED
    has_valid_duration = F.col("run_end") >= F.col("run_start")
    lost_seconds = F.when(
        failed & has_valid_duration, seconds_between("run_start", "run_end")
    ).otherwise(0)
    open_steps = F.count_if(F.isnull("done_at"))
    return (
        _runs(run_log, "run_end")
        .groupBy(*STEP_KEY, F.to_date("run_start").alias("run_date"))
        .agg(
            F.min("run_start").alias("started_at"),
            F.count("*").alias("tries"),
            F.sum(lost_seconds).alias("lost_seconds"),
            F.min(F.when(F.col("status") == SUCCESS, F.col("run_end"))).alias(
                "done_at"
            ),
        )
        .groupBy("job_name", "run_date")
        .agg(
            F.min("started_at").alias("started_at"),
            F.count("*").alias("step_count"),
            F.sum("tries").alias("try_count"),
            open_steps.alias("open_steps"),
            F.sum("lost_seconds").cast("double").alias("lost_seconds"),
            F.when(open_steps == 0, F.max("done_at")).alias("completed_at"),
        )
    )


def outages(run_log: DataFrame) -> DataFrame:
    """Return each streak of consecutive failures per step, with its recovery time.

    Uses gaps-and-islands grouping: the failures in a streak and the success that ends it have
    the same number of preceding successes, so that count serves as the group key.
    """
    runs = _runs(run_log, "run_end", "error_message").filter(
        F.col("status").isin(SUCCESS, FAILED)
    )
    succeeded = F.col("status") == SUCCESS
    success_flag = succeeded.cast("int")
    running_counts = with_running_sums(
        materialize(runs), STEP_KEY, ["run_start"], {"successes": success_flag}
    )
    return (
        running_counts.groupBy(
            *STEP_KEY, (F.col("running_successes") - success_flag).alias("series")
        )
        .agg(
            F.min("run_start").alias("started_at"),
            F.count_if(~succeeded).alias("failed_runs"),
            F.min_by("error_message", "run_start").alias("first_error"),
            F.bool_and(~succeeded).alias("is_open"),
            F.max(F.when(succeeded, F.col("run_end"))).alias("recovered_at"),
        )
        .filter("failed_runs > 0")
        .drop("series")
    )


def dependency_violations(run_log: DataFrame) -> DataFrame:
    """Find silver and gold runs that started before their upstream layer succeeded that day."""
    upstream_successes = (
        _successful_runs(run_log)
        .groupBy(
            "job_name",
            "run_date",
            F.col("layer").alias("upstream_layer"),
            F.col("entity").alias("upstream_entity"),
        )
        .agg(F.min("run_end").alias("ready_at"))
    )
    dependencies = run_log.filter("layer IN ('silver', 'gold')").select(
        "log_id",
        *STEP_KEY,
        "run_start",
        F.to_date("run_start").alias("run_date"),
        F.expr("if(layer = 'gold', 'silver', 'bronze') AS upstream_layer"),
        F.explode(F.lit([entity.name for entity in ENTITIES])).alias("upstream_entity"),
    )
    return (
        lookup_join(
            dependencies,
            upstream_successes,
            ["job_name", "run_date", "upstream_layer", "upstream_entity"],
        )
        .filter("ready_at IS NULL OR ready_at > run_start")
        .select("log_id", "upstream_entity", *STEP_KEY, "run_start")
    )


def volume_anomalies(
    run_log: DataFrame, history: int = 7, factor: int = 2
) -> DataFrame:
    """Find days when a step's row count was more than `factor` times above or below its baseline.

    The baseline is the median of the previous `history` days with a successful run. Only the last
    successful run of each day is used, which also limits each window partition to one row per day.
    """
    if history % 2 == 0:
        raise ValueError(
            "The history must be an odd number of days, so that it has a middle"
        )
    volumes = _successful_runs(run_log).filter("rows_processed IS NOT NULL")
    volumes = volumes.select(
        *STEP_KEY, "run_date", "run_start", "log_id", "rows_processed"
    )
    daily_volumes = deduplicate_by_key(
        volumes, [*STEP_KEY, "run_date"], ["run_start", "log_id"]
    )
    history_window = (
        Window.partitionBy(*STEP_KEY).orderBy("run_date").rowsBetween(-history, -1)
    )
    actual, baseline = (
        F.col(name).cast("decimal(20,0)") for name in ("rows_processed", "usual_rows")
    )
    anomaly = F.when(actual * factor < baseline, "low").when(
        actual > baseline * factor, "high"
    )
    return (
        daily_volumes.withColumn(
            "recent",
            F.sort_array(F.collect_list("rows_processed").over(history_window)),
        )
        .filter(F.size("recent") == history)
        .withColumn("usual_rows", F.get("recent", history // 2))
        .select(
            *STEP_KEY,
            "run_date",
            "rows_processed",
            "usual_rows",
            anomaly.alias("anomaly"),
        )
        .filter("anomaly IS NOT NULL")
    )
