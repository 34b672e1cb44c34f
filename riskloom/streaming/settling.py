"""Compacted copies of streaming output, with one row per key in a few large files."""

from collections.abc import Sequence
from dataclasses import replace
from functools import partial

from riskloom.plans.context import JobContext
from riskloom.plans.ledger import Report
from riskloom.plans.period import Period
from riskloom.sinks.warehouse import Table
from riskloom.streaming.batches import read_current_rows


def compacted_table(table: Table) -> Table:
    return replace(table, name=f"settled/{table.name}")


def compact_stream_tables(
    context: JobContext, job_id: str, tables: Sequence[Table], period: Period
) -> Report:
    """Write a period's current rows to the compacted tables. Source files are unchanged, so streams can keep running."""
    warehouse = context.warehouse

    def compact(table: Table) -> int:
        return warehouse.replace_days(
            compacted_table(table), read_current_rows(warehouse, table, period), period
        ).count()

    with context.ledger.run(job_id, period) as report:
        counts = context.together(*(partial(compact, table) for table in tables))
        report.update(
            records_processed=sum(counts),
            **{table.name: count for table, count in zip(tables, counts)},
        )
    return report
