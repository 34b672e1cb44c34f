"""The job ledger: an append-only log of every run, also used to enforce dependencies between jobs."""

import json
import logging
import uuid
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from datetime import UTC, datetime, timedelta
from itertools import takewhile

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.files import Files
from riskloom.functions.dates import SECOND, utc_midnight, seconds_between
from riskloom.functions.grading import map_lookup
from riskloom.operators.ranking import last_row_per_group
from riskloom.plans.period import ALL_DAYS, Period
from riskloom.sources.tables import empty_dataframe

RUNNING = "RUNNING"
COMPLETED = "COMPLETED"
FAILED = "FAILED"
LEDGER_SCHEMA = """job_id string, run_id string, first_date date, last_date date, job_status string, start_time timestamp,
    end_time timestamp, records_processed bigint, report string, error_message string"""

# A run's counter values, keyed by name.
Report = dict[str, object]

log = logging.getLogger(__name__)


class RunLedger:
    """Stores one JSON file per status change. Writes need no Spark job, so they work even if executors are lost."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path
        self.files = Files(spark)

    @contextmanager
    def run(self, job_id: str, period: Period = ALL_DAYS) -> Iterator[Report]:
        """Record a run as RUNNING, then as COMPLETED with the report that the caller populates, or FAILED on error."""
        run = {
            "job_id": job_id,
            "run_id": uuid.uuid4().hex,
            "first_date": period.first,
            "last_date": period.last,
            "start_time": _utc_now_iso(),
        }
        report: Report = {}
        self._record(run, RUNNING)
        try:
            yield report
        except BaseException as error:
            self._record(
                run,
                FAILED,
                end_time=_utc_now_iso(),
                error_message=f"{type(error).__name__}: {error}",
            )
            raise
        report_json = json.dumps(report, default=str)
        record_count = report.get("records_processed")
        self._record(
            run,
            COMPLETED,
            end_time=_utc_now_iso(),
            records_processed=record_count,
            report=report_json,
        )
        log.info("%s completed: %s", job_id, report_json)

    def entries(self) -> DataFrame:
        """Return all ledger entries, one per status change."""
        if not self.files.exists(self.path):
            return empty_dataframe(self.spark, StructType.fromDDL(LEDGER_SCHEMA))
        return self.spark.read.schema(LEDGER_SCHEMA).json(self.path)

    def runs(self) -> DataFrame:
        """Return one row per run, with its latest status."""
        return last_row_per_group(self.entries(), ["job_id", "run_id"], ["end_time"])

    def completed_at(self, job_id: str, period: Period = ALL_DAYS) -> int | None:
        """Return the job's last end time in epoch microseconds, or None unless each day's latest run is COMPLETED."""
        history = self._newest_first(job_id, period)
        # The latest run can only change on the first day of a run's period or on the day after its last.
        boundary_dates = {period.first} | {
            entry.first_date for entry in history if entry.first_date in period
        }
        boundary_dates |= {
            entry.last_date + timedelta(1)
            for entry in history
            if entry.last_date < period.last
        }
        for day in boundary_dates:
            statuses = (
                entry.job_status
                for entry in history
                if entry.first_date <= day <= entry.last_date
            )
            if next(statuses, None) != COMPLETED:
                return None
        return history[0].end_time

    def outstanding(self, job_id: str, period: Period) -> Period:
        """Return the period that an incremental job must process, including any backfill.

        This is just `period` if the job completed all earlier days after they ended; otherwise it includes them too.
        """
        prior_period = period.earlier()
        end_time = prior_period and self.completed_at(job_id, prior_period)
        return (
            period
            if end_time and end_time >= utc_midnight(period.first).timestamp() * SECOND
            else period.with_history()
        )

    def unfinished_since(self, job_id: str, period: Period) -> int | None:
        """Return the start time of the first attempt at this exact period since it last completed, or None."""
        attempts = (
            e
            for e in self._newest_first(job_id, period)
            if Period(e.first_date, e.last_date) == period
        )
        unfinished = takewhile(lambda entry: entry.job_status != COMPLETED, attempts)
        return min((entry.start_time for entry in unfinished), default=None)

    def with_status(self, rows: DataFrame) -> DataFrame:
        """Add `job_status`, the latest status for each row's `job_id` and `process_date`."""
        entry = F.struct(
            "start_time", "end_time", "first_date", "last_date", "job_status"
        )
        history_df = (
            self.entries()
            .groupBy("job_id")
            .agg(F.collect_list(entry).alias("_history"))
        )
        matching_runs = F.filter(
            "_history",
            lambda run: F.col("process_date").between(run.first_date, run.last_date),
        )
        status = F.array_max(matching_runs)["job_status"]
        return rows.join(history_df, "job_id", "left").select(
            *rows.columns, status.alias("job_status")
        )

    def deadlines(self, hours_by_job: Mapping[str, float]) -> DataFrame:
        """Return the latest run of each given job, with its duration and whether it missed its deadline."""
        latest_df = last_row_per_group(
            self.entries().filter(F.col("job_id").isin(*hours_by_job)),
            ["job_id"],
            ["start_time", "end_time"],
        )
        run_seconds = seconds_between("start_time", "end_time")
        deadline_hours = map_lookup(
            "job_id", {job_id: float(hours) for job_id, hours in hours_by_job.items()}
        )
        return latest_df.select(
            "job_id",
            "run_id",
            "job_status",
            run_seconds.alias("run_seconds"),
            deadline_hours.alias("deadline_hours"),
            (run_seconds > deadline_hours * 3600).alias("deadline_missed"),
        )

    def _newest_first(self, job_id: str, period: Period) -> list[Row]:
        """Collect a job's entries that overlap the period, latest first, with timestamps in epoch microseconds."""
        overlaps = (F.col("first_date") <= F.lit(str(period.last))) & (
            F.col("last_date") >= F.lit(str(period.first))
        )
        entries_df = self.entries().filter((F.col("job_id") == job_id) & overlaps)
        time_cols = {
            "start_time": F.unix_micros("start_time"),
            "end_time": F.unix_micros("end_time"),
        }
        entries = (
            entries_df.withColumns(time_cols).drop("report", "error_message").collect()
        )
        return sorted(
            entries,
            key=lambda entry: (entry.start_time, entry.job_status != RUNNING),
            reverse=True,
        )

    def _record(
        self, run: Mapping[str, object], status: str, **extra_fields: object
    ) -> None:
        line = json.dumps({**run, "job_status": status, **extra_fields}, default=str)
        self.files.create_text(
            f"{self.path}/job_id={run['job_id']}/{run['run_id']}-{status}.json",
            line + "\n",
        )


def _utc_now_iso() -> str:
    return datetime.now(UTC).isoformat(timespec="microseconds")
