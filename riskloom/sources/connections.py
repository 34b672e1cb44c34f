"""Connections to external input tables in a database, message topic or table format."""

from collections.abc import Mapping
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, DataFrameReader
from pyspark.sql import functions as F
from pyspark.sql.avro.functions import from_avro
from pyspark.sql.streaming import DataStreamReader
from pyspark.sql.types import StructType


@dataclass(frozen=True)
class Connection:
    """A Spark data source such as `jdbc`, `kafka` or `delta`, with its options. The connector must be installed.

    For sources with serialized messages in a `value` column, set `encoding` to `json` or `avro`. Avro messages are
    decoded with `avro_schema` after skipping `header_bytes`, such as a five-byte schema registry header.
    """

    format: str
    options: Mapping[str, str] = field(default_factory=dict)
    encoding: str | None = None
    avro_schema: str | None = None
    header_bytes: int = 0

    def __post_init__(self):
        if self.encoding not in (None, "json", "avro"):
            raise ValueError(f"unknown message encoding {self.encoding}")
        if self.encoding == "avro" and not self.avro_schema:
            raise ValueError("Avro messages need an avro_schema")

    def load(
        self, reader: DataFrameReader | DataStreamReader, schema: StructType
    ) -> DataFrame:
        """Load the source and cast it to `schema`. Messages that cannot be decoded become all-null rows."""
        df = reader.format(self.format).options(**self.options).load()
        if self.encoding:
            message = F.substr(
                F.col("value").cast("binary"), F.lit(self.header_bytes + 1)
            )
            if self.encoding == "avro":
                record = from_avro(message, self.avro_schema, {"mode": "PERMISSIVE"})
            else:
                record = F.from_json(message.cast("string"), schema)
            df = df.select(record.alias("record")).select("record.*")
        return df.select(
            *(F.col(column.name).cast(column.dataType) for column in schema)
        )
