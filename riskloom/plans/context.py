"""Input, output and checkpoint locations, and helpers shared by all jobs."""

from collections.abc import Callable, Mapping
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.concurrency import together
from riskloom.ml.registry import ModelRegistry
from riskloom.plans.ledger import RunLedger, Report
from riskloom.plans.period import Period
from riskloom.scratch import new_scratch_path
from riskloom.sinks.warehouse import Table, Warehouse
from riskloom.sources.tables import Source

# SQL aggregate expressions over a job's output, keyed by metric name.
Counters = Mapping[str, str]


def build_counter_columns(counters: Counters | None = None) -> list[Column]:
    """Build the aggregate expressions for `counters`, with `records_processed` first."""
    return [
        F.expr(sql).alias(name)
        for name, sql in {"records_processed": "count(*)", **(counters or {})}.items()
    ]


def compute_counters(rows: DataFrame, counters: Counters | None = None) -> Report:
    """Evaluate all counters of a run in one pass over its output."""
    return rows.agg(*build_counter_columns(counters)).collect()[0].asDict()


class JobContext:
    """The input, output and checkpoint locations of a deployment.

    Streaming queries process the available data and stop, unless `continuous` keeps them running on their triggers.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: Source | str,
        output_path: str,
        checkpoint_path: str | None = None,
        continuous: bool = False,
    ):
        self.spark = spark
        self.source = source if isinstance(source, Source) else Source(spark, source)
        self.warehouse = Warehouse(spark, output_path)
        self.ledger = RunLedger(spark, f"{self.warehouse.path}/job_ledger")
        self.models = ModelRegistry(spark, f"{self.warehouse.path}/models")
        self.checkpoint_path = checkpoint_path or f"{self.warehouse.path}/checkpoints"
        self.continuous = continuous

    @classmethod
    def temporary(cls, spark: SparkSession, source: Source | str) -> Self:
        """Create a context with an empty temporary output directory that lasts for the application's lifetime."""
        return cls(spark, source, new_scratch_path(spark, "warehouse"))

    def quarantine(
        self,
        name: str,
        invalid_df: DataFrame,
        period: Period | None = None,
        time_col: str | None = None,
    ) -> None:
        """Write invalid rows to a quarantine table idempotently, so reruns do not create duplicates.

        With a period, rows are partitioned by the date of `time_col`, falling back to the period's last day if they
        have no timestamp. Without one, they are published as a new table version.
        """
        if period is None:
            self.warehouse.publish(
                Table.like(f"quarantine/{name}", invalid_df), invalid_df
            )
            return
        in_period_df = (
            invalid_df.filter(period.holds_time(time_col) | F.isnull(time_col))
            if time_col
            else invalid_df
        )
        dated_df = in_period_df.withColumn(
            "process_date", period.day_of(time_col) if time_col else F.lit(period.last)
        )
        self.warehouse.replace_days(
            Table.like(f"quarantine/{name}", dated_df, "process_date"), dated_df, period
        )

    def history(
        self,
        table: Table,
        period: Period,
        build_summaries: Callable[[Period], DataFrame],
    ) -> DataFrame:
        """Update and return daily summaries through the end of the period, for jobs with an unbounded lookback.

        Summaries are persisted in a table, so only a first run or a run after a gap reads raw data for earlier days.
        """
        job_id = table.name.replace("/", "_")
        run_period = self.ledger.outstanding(job_id, period)
        with self.ledger.run(job_id, run_period):
            self.warehouse.replace_days(table, build_summaries(run_period), run_period)
        return self.warehouse.read(table, period.with_history())

    def together(self, *steps: Callable[[], object]) -> list:
        return together(self.spark, *steps)
