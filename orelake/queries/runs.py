"""Run log queries for monitoring the nightly jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from orelake.reports import runs
from orelake.sources.dataset import read_table


def run_log_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the reliability, volume, duration and freshness of each job step."""
    return runs.step_summary(read_table(spark, data_dir, "run_log"))


def run_night_outcomes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the completion time and time lost to failed attempts for each job's nightly run."""
    return runs.nightly_run_summary(read_table(spark, data_dir, "run_log"))


def run_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each sequence of consecutive failures per job step, with its recovery time."""
    return runs.outages(read_table(spark, data_dir, "run_log"))


def run_dependency_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return silver and gold runs that started before their upstream layer had succeeded."""
    return runs.dependency_violations(read_table(spark, data_dir, "run_log"))


def run_volume_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return successful runs with row counts under half or over twice the step's rolling median."""
    return runs.volume_anomalies(read_table(spark, data_dir, "run_log"))
