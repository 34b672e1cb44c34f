"""Taking in the landed feeds so that a file which cannot be read is neither fatal nor forgotten."""

from collections.abc import Iterator
from contextlib import contextmanager
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.plans.context import JobContext
from riskloom.plans.ledger import Report
from riskloom.plans.period import Period
from riskloom.sinks.warehouse import Table


def unreadable_files(job_id: str) -> Table:
    """The files that a job's last run could not read, and the day from which their payloads are still owed."""
    return Table(
        f"quarantine/{job_id}_files",
        "file_path string, dq_errors array<string>, owed_since string",
    )


@contextmanager
def feed_run(
    context: JobContext, job_id: str, period: Period
) -> Iterator[tuple[DataFrame, Report]]:
    """A ledger run over the payloads landed since the period began, or since whatever earlier day is still owed.

    Unreadable files are named in quarantine and counted in the report. As long as there are any, the next run goes
    back as far as this one did, so a file is applied on the first run after its repair, under whatever name.
    """
    warehouse = context.warehouse
    files = unreadable_files(job_id)
    days = context.ledger.outstanding(job_id, period)
    with context.ledger.run(job_id, days) as report:
        (owed_since,) = warehouse.read(files).agg(F.min("owed_since")).first()
        since = (
            min(days.first, date.fromisoformat(owed_since))
            if owed_since
            else days.first
        )
        payloads, faults = context.source.read_optional(
            "landed_feeds", Period(first=since).holds_time("received_at")
        )
        yield payloads, report
        if faults or owed_since:
            rows = [
                (path, [reason], since.isoformat()) for path, reason in faults.items()
            ]
            warehouse.publish(files, context.spark.createDataFrame(rows, files.schema))
        report["unreadable_files"] = len(faults)
