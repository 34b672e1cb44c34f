"""Run streaming queries with their triggers and checkpoints, and record each run in the job ledger."""

import logging
from collections import Counter
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.plans.context import Counters, JobContext, compute_counters
from riskloom.plans.ledger import Report
from riskloom.scratch import scratch_scope
from riskloom.sinks.warehouse import Table
from riskloom.streaming.batches import MicroBatch, read_current_rows

EPOCH = datetime.fromtimestamp(0, UTC)

log = logging.getLogger(__name__)


class CheckpointMissing(RuntimeError):
    """Raised when a stream has existing output but the checkpoint that tracks its batch IDs is missing."""


@dataclass(frozen=True)
class StreamJob:
    """A streaming job's trigger interval, watermark, output table and counters."""

    job_id: str
    trigger: str
    event_time: str
    watermark: str
    output: Table
    counters: Counters = field(default_factory=dict)


def run_foreach_batch(
    context: JobContext,
    job_id: str,
    trigger: str | None,
    stream: DataFrame,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call `batch_handler` on each micro-batch until all available input is processed.

    In a continuous context, a stream with a trigger runs until it is stopped.
    """
    files = context.warehouse.files
    checkpoint = f"{context.checkpoint_path}/{job_id}"
    start_marker = f"{context.warehouse.path}/_streams/{job_id}"
    if files.exists(start_marker) and not files.exists(checkpoint):
        raise CheckpointMissing(
            f"{job_id} has output but no checkpoint at {checkpoint}; give it a new output path"
        )

    def write_batch(batch_df: DataFrame, batch_id: int) -> None:
        if not files.exists(start_marker):
            files.create_text(start_marker, checkpoint)
        # Most batches are used several times, so persist to avoid rereading the source.
        batch_df.persist()
        try:
            with scratch_scope(context.spark):
                batch_handler(batch_df, batch_id)
        finally:
            batch_df.unpersist()

    writer = stream.writeStream.queryName(
        f"{job_id} in {context.warehouse.path}"
    ).foreachBatch(write_batch)
    trigger_options = (
        {"processingTime": trigger}
        if context.continuous and trigger
        else {"availableNow": True}
    )
    query = writer.trigger(**trigger_options).start(
        outputMode=output_mode, checkpointLocation=checkpoint
    )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def run_stream(
    context: JobContext,
    job: StreamJob,
    stream: DataFrame,
    process: Callable[[MicroBatch], None],
) -> Report:
    """Run a streaming job and report its counters for the rows written by this run."""
    warehouse = context.warehouse
    batch_ids: list[int] = []
    run_days: set[date] = set()
    run_counts = Counter()

    def compute_counters_since(first_batch_id: int, days: set[date]) -> Report:
        written_df = read_current_rows(
            warehouse,
            job.output,
            days,
            lambda df: df.filter(F.col("batch_id") >= first_batch_id),
        )
        return compute_counters(written_df, job.counters)

    def handle_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch = MicroBatch(
            job.job_id,
            batch_id,
            batch_df,
            _read_watermark(context, job, batch_id),
            warehouse,
        )
        context.together(
            lambda: process(batch), lambda: _advance_watermark(context, job, batch)
        )
        days = {
            day
            for day in warehouse.stored_days(job.output)
            if day in batch.written.get(job.output, ())
        }
        batch_ids.append(batch_id)
        run_days.update(days)
        run_counts.update(batch.tally)
        if context.continuous:
            log.info(
                "%s batch %d: %s",
                job.job_id,
                batch_id,
                {**compute_counters_since(batch_id, days), **batch.tally},
            )

    with context.ledger.run(job.job_id) as report:
        warehouse.finish_swaps(job.output)
        run_foreach_batch(
            context,
            job.job_id,
            job.trigger,
            stream.withWatermark(job.event_time, job.watermark),
            handle_batch,
        )
        report.update(
            compute_counters_since(min(batch_ids, default=0), run_days), **run_counts
        )
    return report


def _watermark_path(context: JobContext, job: StreamJob, batch_id: int) -> str:
    return f"{context.checkpoint_path}/{job.job_id}/watermarks/{batch_id}"


def _read_watermark(context: JobContext, job: StreamJob, batch_id: int) -> datetime:
    """Read the watermark for a batch. `foreachBatch` does not expose it, so the job tracks it separately."""
    files = context.warehouse.files
    path = _watermark_path(context, job, batch_id)
    return (
        datetime.fromisoformat(files.read_text(path)) if files.exists(path) else EPOCH
    )


def _advance_watermark(context: JobContext, job: StreamJob, batch: MicroBatch) -> None:
    files = context.warehouse.files
    path = _watermark_path(context, job, batch.batch_id + 1)
    if not files.exists(path):
        (micros,) = batch.rows.agg(
            F.unix_micros(F.max(job.event_time) - F.expr(f"INTERVAL {job.watermark}"))
        ).first()
        files.create_text(
            path,
            max(
                batch.watermark, EPOCH + timedelta(microseconds=max(micros or 0, 0))
            ).isoformat(),
        )
