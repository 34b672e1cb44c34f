"""Parquet output tables with idempotent writes."""

import posixpath
import secrets
from collections import defaultdict
from collections.abc import Container, Iterable, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import cached_property
from typing import Self
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.files import Files
from riskloom.operators import merge
from riskloom.plans.period import ALL_DAYS, Period
from riskloom.scratch import materialize
from riskloom.sources.tables import empty_dataframe

COMPRESSION = "zstd"


@dataclass(frozen=True)
class Table:
    """An output table definition.

    A partitioned table has a date as its first partition column and is read and written by day. An unpartitioned
    table is stored as versioned snapshots, and readers see the latest complete one. Files within a partition are
    sorted by `sort_by`, so filters on those columns can skip most Parquet pages.
    """

    name: str
    columns: str
    keys: tuple[str, ...] = ()
    partition_by: tuple[str, ...] = ()
    sort_by: tuple[str, ...] = ()

    @classmethod
    def like(cls, name: str, rows: DataFrame, *partition_by: str) -> Self:
        """Create a table definition from a DataFrame's schema."""
        return cls(
            name,
            ", ".join(f"{column} {dtype}" for column, dtype in rows.dtypes),
            partition_by=partition_by,
        )

    @cached_property
    def schema(self) -> StructType:
        return StructType.fromDDL(self.columns)

    @property
    def day(self) -> str:
        return self.partition_by[0]

    def conform(self, rows: DataFrame) -> DataFrame:
        """Select the declared columns in schema order and cast them to their declared types."""
        return rows.selectExpr(
            *(
                f"CAST({f.name} AS {f.dataType.simpleString()}) AS {f.name}"
                for f in self.schema
            )
        )


def collect_distinct_dates(rows: DataFrame, column: Column | str) -> set[date]:
    """Collect the distinct values of a date column. Dates have low cardinality, so they fit on the driver."""
    return {row[0] for row in rows.select(column).distinct().collect()}


class Warehouse:
    """A directory of output tables. Assumes a single writer per table at a time."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")
        self.files = Files(spark)

    def location(self, table: Table) -> str:
        return f"{self.path}/{table.name}"

    def stored_days(self, table: Table) -> set[date]:
        return {
            date.fromisoformat(day) for day in self._folder_values(table, table.day)
        }

    def read(
        self, table: Table, days: Container[date] = ALL_DAYS, with_file: bool = False
    ) -> DataFrame:
        """Read a table, listing only the partitions for `days`. The result is empty if it was never written.

        For partitioned tables, `with_file` adds a `file_path` column with each row's source file.
        """
        if not table.partition_by:
            return self.read_version(table)
        if partition_dirs := self._day_folders(table, days):
            reader = self.spark.read.schema(table.schema).option(
                "basePath", self.location(table)
            )
            df = reader.parquet(*partition_dirs)
            file_path = F.col("_metadata.file_path")
        else:
            df = empty_dataframe(self.spark, table.schema)
            file_path = F.lit("")
        return df.select(
            *table.schema.names, *([file_path.alias("file_path")] if with_file else [])
        )

    def data_files(self, table: Table, days: Container[date] = ALL_DAYS) -> DataFrame:
        """List the `file_path` and `file_size` of a partitioned table's files without reading their contents."""
        if not (partition_dirs := self._day_folders(table, days)):
            return empty_dataframe(
                self.spark, StructType.fromDDL("file_path string, file_size bigint")
            )
        files_df = self.spark.read.load(
            partition_dirs, "binaryFile", recursiveFileLookup=True
        )
        return files_df.select("_metadata.file_path", "_metadata.file_size")

    def read_version(self, table: Table, before: int | None = None) -> DataFrame:
        """Read the latest complete version of an unpartitioned table, or the latest below `before` if given."""
        for version in sorted(self._versions(table), reverse=True):
            version_dir = f"{self.location(table)}/version={version}"
            if (before is None or version < before) and self.files.is_complete(
                version_dir
            ):
                return self.spark.read.schema(table.schema).parquet(version_dir)
        return empty_dataframe(self.spark, table.schema)

    def publish(
        self, table: Table, rows: DataFrame, version: int | None = None
    ) -> None:
        """Publish a new version atomically. Readers see the previous version until the write completes."""
        if version is None:
            version = max(self._versions(table), default=0) + 1
        version_dir = f"{self.location(table)}/version={version}"
        if not self.files.is_complete(version_dir):
            table.conform(rows).write.mode("overwrite").parquet(version_dir)

    def append(self, table: Table, rows: DataFrame, *, by_day: bool = False) -> None:
        """Append rows. Set `by_day` to skip the shuffle when they are already repartitioned by day."""
        rows = (
            self._in_order(table, table.conform(rows))
            if by_day
            else self._laid_out(table, rows)
        )
        # Writes share an attempt directory by default, so a commit would also publish files left by a killed write.
        writer = rows.write.option(
            "mapreduce.job.application.attempt.id", secrets.randbits(31)
        )
        writer.mode("append").partitionBy(*table.partition_by).parquet(
            self.location(table), compression=COMPRESSION
        )

    def append_new(self, table: Table, rows: DataFrame) -> None:
        """Append rows whose key is not in the table yet. A retry after a partial write adds only the missing rows."""
        self.finish_swaps(table)
        rows = table.conform(rows)
        if self.stored_days(table):
            rows = materialize(rows)
            days = (
                collect_distinct_dates(rows, table.day)
                if table.day in table.keys
                else ALL_DAYS
            )
            rows = merge.anti_join(rows, self.read(table, days), table.keys)
        self.append(table, rows)

    def replace_days(self, table: Table, rows: DataFrame, period: Period) -> DataFrame:
        """Overwrite all of the period's partitions with the rows in that period, and return the stored result."""
        rows = table.conform(rows).filter(period.holds_day(table.day))
        old_files = self.read(table, period).inputFiles()
        self._overwrite_partitions(
            table, self._laid_out(table, materialize(rows) if old_files else rows)
        )
        self._empty_unwritten(table, old_files)
        return self.read(table, period)

    def rewrite_partitions(
        self,
        table: Table,
        rows: DataFrame,
        file_group: Column,
        old_files: Sequence[str],
    ) -> None:
        """Replace the partitions containing `old_files` with `rows`, one file per partition and `file_group`."""
        with self.files.working_folder(self._swaps(table)) as staging_dir:
            self.files.create_text(f"{staging_dir}/old_files", "\n".join(old_files))
            staged_df = rows.select(*table.schema.names, file_group.alias("bundle"))
            staged_df.write.parquet(f"{staging_dir}/rows", compression=COMPRESSION)
            self.finish_swaps(table)

    def upsert(self, table: Table, rows: DataFrame) -> None:
        """Upsert rows by key, rewriting only the affected date partitions. Duplicate input keys raise an error."""
        self.finish_swaps(table)
        rows = table.conform(rows)
        if not table.partition_by:
            rows = materialize(rows) if self._versions(table) else rows
            self.publish(table, merge.upsert(self.read(table), rows, table.keys))
        elif self.stored_days(table):
            rows = materialize(rows)
            existing_df = self.read(table, collect_distinct_dates(rows, table.day))
            with self.files.working_folder(self._swaps(table)) as staging_dir:
                merge.upsert(existing_df, rows, table.keys).write.parquet(
                    f"{staging_dir}/rows"
                )
                self.finish_swaps(table)
        else:
            self.append(table, merge.require_unique(rows, table.keys))

    def superseded(self, cutoff: datetime) -> list[str]:
        """List the version paths, across all tables, that had at least two newer versions as of `cutoff`.

        The version just before the latest is excluded because a replayed batch still needs it.
        """
        versions = defaultdict(list)
        for table_glob in "*", "*/*":
            for version_dir in self.files.completed_by(
                f"{self.path}/{table_glob}/version=*", cutoff
            ):
                table, _, version = version_dir.rpartition("/version=")
                versions[table].append(int(version))
        return [
            f"{table}/version={version}"
            for table in sorted(versions)
            for version in sorted(versions[table])[:-2]
        ]

    def finish_swaps(self, table: Table) -> None:
        """Apply pending partition swaps.

        Swaps are not atomic, so the new data is staged first and any later writer can finish an interrupted swap.
        """
        for name in self.files.children(self._swaps(table)):
            staging_dir = f"{self._swaps(table)}/{name}"
            if not self.files.is_complete(f"{staging_dir}/rows") or self.files.exists(
                f"{staging_dir}/applied"
            ):
                continue
            staged_df = self.spark.read.schema(
                f"{table.columns}, bundle bigint"
            ).parquet(f"{staging_dir}/rows")
            if self.files.exists(f"{staging_dir}/old_files"):
                self._overwrite_partitions(
                    table,
                    table.conform(staged_df.repartition(*table.partition_by, "bundle")),
                )
                self._empty_unwritten(
                    table, self.files.read_text(f"{staging_dir}/old_files").splitlines()
                )
            else:
                self._overwrite_partitions(table, self._laid_out(table, staged_df))
            self.files.create_text(f"{staging_dir}/applied", "")

    def _folder_values(self, table: Table, column: str) -> list[str]:
        prefix = f"{column}="
        names = self.files.children(self.location(table))
        return [name.removeprefix(prefix) for name in names if name.startswith(prefix)]

    def _versions(self, table: Table) -> list[int]:
        return [int(version) for version in self._folder_values(table, "version")]

    def _swaps(self, table: Table) -> str:
        return f"{self.path}/swaps/{table.name}"

    def _day_folders(self, table: Table, days: Container[date]) -> list[str]:
        return [
            f"{self.location(table)}/{table.day}={day}"
            for day in sorted(self.stored_days(table))
            if day in days
        ]

    def _overwrite_partitions(self, table: Table, rows: DataFrame) -> None:
        writer = rows.write.partitionBy(*table.partition_by).option(
            "partitionOverwriteMode", "dynamic"
        )
        writer.mode("overwrite").parquet(self.location(table), compression=COMPRESSION)

    def _empty_unwritten(self, table: Table, old_files: Iterable[str]) -> None:
        """Truncate partitions that still contain an old file, since dynamic overwrite skips those with no new rows."""
        empty_df = empty_dataframe(self.spark, table.schema).drop(*table.partition_by)
        for partition_dir, path in {
            posixpath.dirname(path): path for path in map(unquote, old_files)
        }.items():
            if self.files.exists(path):
                empty_df.write.mode("overwrite").parquet(partition_dir)

    def _laid_out(self, table: Table, rows: DataFrame) -> DataFrame:
        """Rebalance and sort rows for writing. Small partitions get one file and large ones are split across tasks."""
        return self._in_order(
            table, table.conform(rows).hint("rebalance", *table.partition_by)
        )

    @staticmethod
    def _in_order(table: Table, rows: DataFrame) -> DataFrame:
        return rows.sortWithinPartitions(*table.partition_by, *table.sort_by)
