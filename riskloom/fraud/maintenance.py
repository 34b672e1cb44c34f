"""Maintenance of the four real-time result tables between runs."""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskloom.fraud import detection, velocity
from riskloom.fraud.chain import JOBS
from riskloom.fraud.landing import LANDED
from riskloom.operators.merge import union_by_name
from riskloom.plans.context import JobContext
from riskloom.plans.ledger import Report
from riskloom.sinks.landing import TARGET_FILE_BYTES, LandingTable
from riskloom.sinks.warehouse import Table, Warehouse
from riskloom.streaming.maintenance import maintain, partition_files

JOB_ID = "realtime_tables_maintenance"
TABLES = tuple(job.output for job in JOBS)
AMOUNT_COLUMNS = {
    detection.ALERTS: "transaction_amount",
    velocity.ANALYSIS: "total_amount",
}
RETENTION_HOURS = 168

EXPIRED = Table("expired_paths", "path string")


def stored_days(
    warehouse: Warehouse, target_file_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Return the stored row count, total amount, and partition and file counts per table and day."""

    def compute_table_stats(table: Table) -> DataFrame:
        total_amount = (
            F.sum(AMOUNT_COLUMNS.get(table, F.lit(None)))
            .cast("decimal(35,2)")
            .alias("total_amount")
        )
        grouped_by_day = warehouse.read(table).groupBy(
            F.lit(table.name).alias("table_name"), F.col(table.day).alias("day")
        )
        partitions_by_day = partition_files(
            warehouse, table, target_file_bytes
        ).groupBy("day")
        return grouped_by_day.agg(F.count("*").alias("row_count"), total_amount).join(
            partitions_by_day.agg(
                F.count("*").cast("int").alias("partition_count"),
                F.sum("files").cast("int").alias("file_count"),
                F.sum("small_files").cast("int").alias("small_files"),
            ),
            "day",
        )

    daily_stats = union_by_name(map(compute_table_stats, TABLES))
    return daily_stats.select(
        "table_name", F.col("day").alias("partition_date"), *daily_stats.columns[2:]
    )


def run_maintenance(
    context: JobContext,
    run_time: datetime,
    target_file_bytes: int = TARGET_FILE_BYTES,
    retention_hours: float = RETENTION_HOURS,
) -> Report:
    """Compact the four real-time result tables in place and list superseded paths past the retention period.

    Old versions and landing files are not deleted. They are listed in `expired_paths` for storage-level cleanup.
    """
    warehouse = context.warehouse
    retention_cutoff = run_time - timedelta(hours=retention_hours)
    with context.ledger.run(JOB_ID) as report:
        table_reports = context.together(
            *(
                partial(maintain, warehouse, table, target_file_bytes)
                for table in TABLES
            )
        )
        expired_paths = warehouse.superseded(retention_cutoff) + LandingTable(
            warehouse, LANDED
        ).superseded(retention_cutoff)
        warehouse.publish(
            EXPIRED, context.spark.createDataFrame(zip(expired_paths), EXPIRED.schema)
        )
        report.update(
            records_processed=sum(metrics["rows_after"] for metrics in table_reports),
            expired_paths=len(expired_paths),
        )
        report.update(zip((table.name for table in TABLES), table_reports))
    return report
