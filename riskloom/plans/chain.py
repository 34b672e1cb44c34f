"""Run a domain's jobs in order, check their dependencies against the ledger and report their metrics."""

import logging
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from functools import partial
from itertools import dropwhile
from typing import Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.plans.context import Counters, JobContext, build_counter_columns
from riskloom.plans.ledger import Report
from riskloom.plans.period import ALL_DAYS, Period
from riskloom.sinks.warehouse import Table

RUN_TIMES = Table(
    "job_run_times",
    """job_id string, run_id string, job_status string, run_seconds double, deadline_hours double,
    deadline_missed boolean""",
    keys=("job_id", "run_id"),
)

log = logging.getLogger(__name__)


class DependencyNotMet(RuntimeError):
    """Raised when a job cannot start because the latest run of an upstream job is not COMPLETED."""


@dataclass(frozen=True)
class ChainStep:
    """A job in a chain, with its period, dependencies and optional deadline."""

    job_id: str
    run: Callable[[], Report]
    period: Period = ALL_DAYS
    needs: tuple[str, ...] = ()
    deadline_hours: float | None = None

    @classmethod
    def over(
        cls,
        context: JobContext,
        period: Period,
        job_id: str,
        job: Callable[[JobContext, Period], Report],
        **kwargs,
    ) -> Self:
        """Create a step that runs `job` for the given period."""
        return cls(job_id, partial(job, context, period), period, **kwargs)


def run_step(
    context: JobContext, step: ChainStep, steps: Sequence[ChainStep]
) -> Report:
    """Run a step after checking that each of its upstream steps has completed for its own period."""
    for upstream in steps:
        if (
            upstream.job_id in step.needs
            and context.ledger.completed_at(upstream.job_id, upstream.period) is None
        ):
            raise DependencyNotMet(
                f"{step.job_id} needs {upstream.job_id}, whose newest run has not completed"
            )
    return step.run()


def get_pending_steps(
    context: JobContext, chain_id: str, period: Period, steps: Sequence[ChainStep]
) -> list[ChainStep]:
    """Return the steps to run, skipping leading steps completed since an unfinished attempt at this period started."""
    started_at = context.ledger.unfinished_since(chain_id, period)

    def is_completed(step: ChainStep) -> bool:
        return (
            started_at is not None
            and (context.ledger.completed_at(step.job_id, step.period) or 0)
            >= started_at
        )

    return list(dropwhile(is_completed, steps))


def run_chain(
    context: JobContext, chain_id: str, period: Period, steps: Sequence[ChainStep]
) -> Report:
    """Run the jobs in order and return the report of each job that ran.

    An interrupted chain resumes at its first unfinished job; a completed chain reruns from the start.
    """
    pending_steps = get_pending_steps(context, chain_id, period, steps)
    with context.ledger.run(chain_id, period) as reports:
        for step in pending_steps:
            reports[step.job_id] = run_step(context, step, steps)
    deadlines = {
        step.job_id: step.deadline_hours for step in steps if step.deadline_hours
    }
    if deadlines:
        run_times_df = context.ledger.deadlines(deadlines)
        context.warehouse.upsert(RUN_TIMES, run_times_df)
        for run in run_times_df.collect():
            level = logging.WARNING if run.deadline_missed else logging.INFO
            log.log(
                level,
                "%s took %.0f s of its %s hours",
                run.job_id,
                run.run_seconds,
                run.deadline_hours,
            )
    return reports


def compute_daily_metrics(
    job_id: str,
    output_df: DataFrame,
    counters: Counters,
    calendar_df: DataFrame | None = None,
) -> DataFrame:
    """Compute a job's counters, with one row per `process_date` and metric.

    Calendar dates with no output get 0 for integer counters and null for means.
    """
    daily_df = output_df.groupBy("process_date").agg(*build_counter_columns(counters))
    metric_cols = daily_df.columns[1:]
    if calendar_df is not None:
        count_cols = [name for name, dtype in daily_df.dtypes if dtype == "bigint"]
        daily_df = calendar_df.join(daily_df, "process_date", "left").fillna(
            0, count_cols
        )
    return daily_df.unpivot(
        "process_date", metric_cols, "metric", "metric_value"
    ).select(F.lit(job_id).alias("job_id"), "*")
