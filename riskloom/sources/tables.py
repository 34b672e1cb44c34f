"""Batch and streaming readers for the input tables."""

import logging
import re
from collections.abc import Mapping
from typing import NamedTuple

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from riskloom.files import Files
from riskloom.sources.connections import Connection
from riskloom.sources.schemas import schema_of

_FAILED_FILE_PATTERN = re.compile(
    r"\[(?P<reason>FAILED_READ_FILE[\w.]*)\] .*? file (?P<path>\S+)\. "
)

log = logging.getLogger(__name__)


class PartialReadResult(NamedTuple):
    """The rows from a table's readable files, and the failure reason for each unreadable file."""

    rows: DataFrame
    faults: dict[str, str]


def _normalize_file_uri(path: str) -> str:
    """Convert a hostless URI from the form in error messages (`file:///a`) to that in file metadata (`file:/a`)."""
    return path.replace(":///", ":/", 1)


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has a different type."""


def empty_dataframe(spark: SparkSession, schema: StructType) -> DataFrame:
    """Create an empty DataFrame that the optimizer recognizes as empty and can prune from joins and unions."""
    return (
        spark.range(1)
        .select(
            *(F.lit(None).cast(field.dataType).alias(field.name) for field in schema)
        )
        .limit(0)
    )


class Source:
    """A directory of input tables, each stored as a file or directory named `<table>.<format>`.

    Tables listed in `connections` are read from their connection instead.

    Creating a source sets the session time zone to UTC, because all jobs compute dates and hours in UTC.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        file_format: str = "parquet",
        files_per_batch: int = 0,
        connections: Mapping[str, Connection] | None = None,
    ):
        spark.conf.set("spark.sql.session.timeZone", "UTC")
        self.spark = spark
        self.path = str(path).rstrip("/")
        self.file_format = file_format
        self.files_per_batch = files_per_batch
        self.connections = connections or {}

    def location(self, table: str) -> str:
        return f"{self.path}/{table}.{self.file_format}"

    def read(self, table: str) -> DataFrame:
        if table in self.connections:
            return self.connections[table].load(self.spark.read, schema_of(table))
        return self.spark.read.load(
            self.location(table), self.file_format, schema_of(table)
        )

    def read_optional(
        self, table: str, predicate: Column | str = "true"
    ) -> PartialReadResult:
        """Read the rows matching `predicate` from an optional table, skipping unreadable files.

        The rows are scanned eagerly to detect read errors. A file that fails is excluded entirely, logged and
        reported in the result.
        """
        if table in self.connections:
            return PartialReadResult(self.read(table).filter(predicate), {})
        if not Files(self.spark).exists(self.location(table)):
            return PartialReadResult(empty_dataframe(self.spark, schema_of(table)), {})
        source_df, failed_files = self.read(table), {}
        while True:
            df = source_df.filter(
                ~F.col("_metadata.file_path").isin(list(failed_files))
            ).filter(predicate)
            try:
                df.agg(F.max(F.xxhash64(*df.columns))).collect()
                return PartialReadResult(df, failed_files)
            except (PySparkException, Py4JJavaError) as error:
                error_match = _FAILED_FILE_PATTERN.search(str(error))
                if (
                    not error_match
                    or (path := _normalize_file_uri(error_match["path"]))
                    in failed_files
                ):
                    raise
                failed_files[path] = error_match["reason"]
                log.warning("%s: going on without the unreadable file %s", table, path)

    def stream(self, table: str) -> DataFrame:
        """Read a table as a stream, limited to `files_per_batch` files per trigger if set."""
        if table in self.connections:
            return self.connections[table].load(self.spark.readStream, schema_of(table))
        location = self.location(table)
        reader = self.spark.readStream.format(self.file_format).schema(schema_of(table))
        if self.files_per_batch:
            reader = reader.option("maxFilesPerTrigger", self.files_per_batch)
        # The file source requires a directory or glob, so pass a single file as a glob that matches only that file.
        return reader.load(
            f"{location[:-1]}[{location[-1]}]"
            if Files(self.spark).is_file(location)
            else location
        )

    def verify_types(self, table: str) -> None:
        """Raise `SchemaMismatch` if a declared column is missing from the files or has a different type.

        Skipped for connections and for JSON files, which store no type information.
        """
        if self.file_format == "json" or table in self.connections:
            return
        actual_types = dict(
            self.spark.read.load(self.location(table), self.file_format).dtypes
        )
        mismatches = [
            f"{field.name} is {actual_types.get(field.name, 'missing')}, not {field.dataType.simpleString()}"
            for field in schema_of(table)
            if actual_types.get(field.name) != field.dataType.simpleString()
        ]
        if mismatches:
            raise SchemaMismatch(f"{table}: {'; '.join(mismatches)}")
