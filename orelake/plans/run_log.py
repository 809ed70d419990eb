"""Run log that records every step attempt and lets a restarted run resume."""

from __future__ import annotations

import secrets
import time
from collections.abc import Mapping
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import functions as F

from orelake.functions.times import as_utc, time_literal, utc_now
from orelake.lake import Lake
from orelake.operators.frames import from_records
from orelake.operators.layout import append_tidily
from orelake.schemas import RUN_LOG, TIME
from orelake.sources.serving import ServingTable
from orelake.sources.table import Table

SUCCESS = "SUCCESS"
FAILED = "FAILED"

LOG_COLUMNS = {
    **RUN_LOG,
    "run_time": TIME,
    "attempt": "int",
    "step_no": "int",
    "run_date": "date",
}
RUN_LOG_SERVING_TABLE = ServingTable(
    name="run_log",
    columns=RUN_LOG,
    key="log_id",
    max_characters={"job_name": 200, "layer": 20, "entity": 200, "status": 20},
    optional=("run_end", "status", "rows_processed", "error_message"),
)


def log_table(lake: Lake) -> Table:
    """Return the run log table shared by all jobs, partitioned by run date."""
    return lake.table("control", "run_log", LOG_COLUMNS, partition_by="run_date")


@dataclass(frozen=True)
class RunLog:
    """The log entries for one run, identified by job name and run time."""

    lake: Lake
    job_name: str
    run_time: datetime

    def progress(self) -> tuple[int, set[tuple[str, str]]]:
        """Return the number of attempts so far and the (layer, entity) of each successful step."""
        log_df = log_table(self.lake).read([as_utc(self.run_time).date().isoformat()])
        job_df = log_df.filter(F.col("job_name") == self.job_name)
        run_df = job_df.filter(F.col("run_time") == time_literal(self.run_time))
        successful_step = F.when(
            F.col("status") == SUCCESS, F.struct("layer", "entity")
        )
        attempts, completed = run_df.agg(
            F.max("attempt"), F.collect_set(successful_step)
        ).first()
        return attempts or 0, set(map(tuple, completed))

    def record(self, step: Mapping[str, object], result: int | Exception) -> None:
        """Log a just-finished attempt with its table's row count, or its error if it failed."""
        failed = isinstance(result, Exception)
        now, run_time = utc_now(), as_utc(self.run_time)
        entry = {
            **step,
            "log_id": _new_log_id(),
            "job_name": self.job_name,
            "run_time": run_time,
            "run_date": run_time.date(),
            "run_end": now,
            "created_at": now,
            "status": FAILED if failed else SUCCESS,
            "rows_processed": None if failed else result,
            "error_message": str(result) if failed else None,
        }
        entry_df = from_records(self.lake.spark, [entry], LOG_COLUMNS)
        append_tidily(
            log_table(self.lake),
            entry_df,
            [run_time.date().isoformat()],
            keep_layout=True,
        )
        if self.lake.serving:
            self.lake.serving.insert_record(RUN_LOG_SERVING_TABLE, entry)


def _new_log_id() -> int:
    """Generate a time-ordered ID: the epoch time in microseconds, then three random digits."""
    return time.time_ns() // 1000 * 1000 + secrets.randbelow(1000)
