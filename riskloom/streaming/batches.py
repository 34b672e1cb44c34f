"""Exactly-once micro-batch operations.

Spark's stateful operators drop rows that arrive behind the watermark, but these jobs must process all late data.
State is therefore stored in date-partitioned tables, and each batch reads only the partitions it affects:

* a *journal* stores each row once, with the `batch_id` that first delivered it;
* a *revised table* is an append-only changelog, where the row with the highest `batch_id` is current for its key.

A batch replayed after a restart detects the rows it already wrote and appends only the missing ones.
Callers set `by_day` when their rows are already repartitioned by day, which skips the shuffle before the write.
"""

from collections import Counter
from collections.abc import Callable, Container, Mapping, Sequence
from dataclasses import dataclass, field, replace
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.concurrency import together
from riskloom.functions.dates import add_days_clamped
from riskloom.operators.merge import anti_join, union_by_name
from riskloom.operators.ranking import last_row_per_group
from riskloom.plans.period import ALL_DAYS
from riskloom.scratch import materialize
from riskloom.sinks.warehouse import Table, Warehouse, collect_distinct_dates
from riskloom.streaming.pruning import is_near, matching, time_ranges

_REVISED_MARKER = "_REVISED"

RowFilter = Callable[[DataFrame], DataFrame]


def expand_dates(days: set[date], before: int, after: int) -> set[date]:
    return {
        add_days_clamped(day, offset)
        for day in days
        for offset in range(-before, after + 1)
    }


def read_current_rows(
    warehouse: Warehouse,
    table: Table,
    days: Container[date] = ALL_DAYS,
    row_filter: RowFilter = lambda rows: rows,
) -> DataFrame:
    """Return the current row for each key of a streaming table, applying `row_filter` before deduplication."""
    df = row_filter(warehouse.read(table, days))
    if warehouse.files.exists(f"{warehouse.location(table)}/{_REVISED_MARKER}"):
        df = last_row_per_group(df, table.keys, ["batch_id"])
    return (
        df.filter(~F.col("retracted")).drop("retracted")
        if "retracted" in df.columns
        else df
    )


@dataclass(frozen=True)
class Admitted:
    """The rows that a batch appended to its journals, and their partition dates."""

    warehouse: Warehouse
    batch_id: int
    journals: tuple[Table, ...]
    days: set[date]
    rows: DataFrame

    @classmethod
    def combine(cls, parts: Sequence["Admitted"]) -> "Admitted":
        """Union the rows that one batch appended to several journals with the same schema."""
        journals = tuple(journal for part in parts for journal in part.journals)
        days = {day for part in parts for day in part.days}
        return replace(
            parts[0],
            journals=journals,
            days=days,
            rows=union_by_name(part.rows for part in parts),
        )

    def earlier(self, days: Container[date]) -> DataFrame:
        """Return the rows that previous batches appended to the given date partitions."""
        df = union_by_name(
            self.warehouse.read(journal, days if self.batch_id else ())
            for journal in self.journals
        )
        return df.filter(F.col("batch_id") < self.batch_id)


@dataclass
class MicroBatch:
    """One trigger's rows. `tally` counts rejected and late rows, and `written` tracks the dates written per table."""

    job_id: str
    batch_id: int
    rows: DataFrame
    watermark: datetime
    warehouse: Warehouse
    tally: Counter = field(default_factory=Counter)
    written: dict[Table, Container[date]] = field(default_factory=dict)

    def quarantine(self, rejected_df: DataFrame) -> None:
        """Quarantine rows with `dq_errors` and count them by reason."""
        batch_dir = (
            f"{self.warehouse.path}/quarantine/{self.job_id}/batch_id={self.batch_id}"
        )
        if not self.warehouse.files.is_complete(batch_dir):
            rejected_df.write.mode("overwrite").parquet(batch_dir)
        quarantined_df = self.warehouse.spark.read.schema(rejected_df.schema).parquet(
            batch_dir
        )
        reason_counts = (
            quarantined_df.select(F.explode("dq_errors").alias("reason"))
            .groupBy("reason")
            .count()
        )
        self.tally.update(
            {f"rejected {reason}": count for reason, count in reason_counts.collect()}
        )

    def publish_lines(self, name: str, lines: DataFrame) -> None:
        """Write a text column to this batch's directory, unless a previous attempt already completed the write."""
        batch_dir = f"{self.warehouse.path}/{name}/batch_id={self.batch_id}"
        if not self.warehouse.files.is_complete(batch_dir):
            lines.hint("rebalance").write.mode("overwrite").text(batch_dir)

    def admit(
        self, journal: Table, rows: DataFrame, time_col: str, by_day: bool = False
    ) -> Admitted:
        """Append the rows that are not in the journal yet. The input must have one row per key."""
        rows = self._stamped(journal, rows)
        if self.warehouse.stored_days(journal):
            rows = materialize(rows)
            days = collect_distinct_dates(rows, journal.day)
            existing_keys = materialize(
                self._possible_copies(journal, rows, time_col, days)
            )
            self.warehouse.append(journal, anti_join(rows, existing_keys, journal.keys))
        else:
            self.warehouse.append(journal, rows, by_day=by_day)
            days = self.warehouse.stored_days(journal)
        self.written[journal] = days
        appended_df = self.warehouse.read(journal, days).filter(
            F.col("batch_id") == self.batch_id
        )
        return Admitted(self.warehouse, self.batch_id, (journal,), days, appended_df)

    def take_in(
        self,
        journal: Table,
        rows: DataFrame,
        time_col: str,
        rejected_df: DataFrame,
        by_day: bool = False,
    ) -> Admitted:
        """Append valid rows to the journal and quarantine rejected rows concurrently."""
        steps = (lambda: self.admit(journal, rows, time_col, by_day)), (
            lambda: self.quarantine(rejected_df)
        )
        return together(self.warehouse.spark, *steps)[0]

    def append(
        self, table: Table, rows: DataFrame, days: Container[date], by_day: bool = False
    ) -> None:
        """Append rows idempotently. They must be unique to this batch and fall within `days`."""
        existing_df = self.warehouse.read(table, days).filter(
            F.col("batch_id") == self.batch_id
        )
        if existing_df.isEmpty():
            self.warehouse.append(table, self._stamped(table, rows), by_day=by_day)
        else:
            self.warehouse.append(
                table, anti_join(self._stamped(table, rows), existing_df, table.keys)
            )
        self.written[table] = days

    def revise(
        self,
        table: Table,
        rows: DataFrame,
        days: Container[date],
        replacing: DataFrame | None = None,
        by_day: bool = False,
    ) -> None:
        """Append new row versions. Keys in `replacing` that have no new row are marked as retracted."""
        marker = f"{self.warehouse.location(table)}/{_REVISED_MARKER}"
        if self.batch_id and not self.warehouse.files.exists(marker):
            self.warehouse.files.create_text(marker, "")
        changes = [rows.withColumn("retracted", F.lit(False))]
        if replacing is not None:
            changes.append(
                anti_join(replacing, rows, table.keys).withColumn(
                    "retracted", F.lit(True)
                )
            )
        self.append(table, union_by_name(changes), days, by_day)

    def state(
        self, table: Table, days: Container[date], key_filter: RowFilter
    ) -> DataFrame:
        """Read a revised table's state before this batch. `key_filter` must keep all of a key's rows or none."""
        is_earlier = F.col("batch_id") < self.batch_id
        return read_current_rows(
            self.warehouse,
            table,
            days,
            lambda rows: key_filter(rows.filter(is_earlier)),
        ).drop("batch_id")

    def with_earlier_totals(
        self,
        table: Table,
        totals: DataFrame,
        days: Container[date],
        aggs: Mapping[str, Callable[[str], Column]],
    ) -> DataFrame:
        """Merge this batch's per-key totals with those in a revised table, to avoid reaggregating earlier rows."""
        if not self.batch_id:
            return totals
        totals = materialize(totals)
        previous_totals = self.state(
            table, days, lambda df: matching(df, totals, table.keys)
        )
        combined_df = totals.unionByName(previous_totals.select(*totals.columns))
        return combined_df.groupBy(*totals.drop(*aggs).columns).agg(
            *(aggs[name](name).alias(name) for name in aggs)
        )

    def _stamped(self, table: Table, rows: DataFrame) -> DataFrame:
        return table.conform(rows.withColumn("batch_id", F.lit(self.batch_id)))

    def _possible_copies(
        self, journal: Table, rows: DataFrame, time_col: str, days: set[date]
    ) -> DataFrame:
        """Return the stored keys that `rows` may duplicate, without shuffling entire date partitions.

        On-time rows can only duplicate journal rows at or after the watermark. Late rows are looked up by time and key.
        """
        is_late = F.col(time_col) < self.watermark
        late_df = materialize(rows.filter(is_late).select(*journal.keys, time_col))
        self.tally[f"{journal.name} behind watermark"] += late_df.count()
        df = self.warehouse.read(journal, days)
        matched_df = df.filter(
            is_late & is_near(time_col, time_ranges(late_df, time_col))
        ).join(late_df, [*journal.keys], "semi")
        return df.filter(~is_late).unionByName(matched_df).select(*journal.keys)
