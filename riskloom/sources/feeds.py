"""Parsers for the JSON payloads from external services stored in `landed_feeds`."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.grading import first_matching_label
from riskloom.scratch import materialize

# Sort keys that put entries in delivery order.
DELIVERY_ORDER = ("received_at", "payload_id", "position")

_STRICT_JSON_OPTIONS = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_DATE_PATTERN = r"\d{4}-\d{2}-\d{2}"
_TIME_WITH_ZONE_PATTERN = r"T\d{2}:\d{2}:\d{2}(\.\d+)?(Z|[+-]\d{2}(:?\d{2})?)"


def parse_strict_date(text: Column) -> Column:
    """Parse a yyyy-MM-dd date, returning null if it is invalid."""
    return F.when(text.rlike(rf"\A{_DATE_PATTERN}\z"), text.try_cast("date"))


def parse_strict_timestamp(text: Column) -> Column:
    """Parse an ISO 8601 timestamp with Z or a UTC offset, returning null if it is invalid."""
    with_seconds = F.regexp_replace(text, r"(T\d{2}:\d{2})(?=[Z+-])", "$1:00")
    return F.when(
        with_seconds.rlike(rf"\A{_DATE_PATTERN}{_TIME_WITH_ZONE_PATTERN}\z"),
        with_seconds.try_cast("timestamp"),
    )


@dataclass(frozen=True)
class Feed:
    """The payload schema for one service.

    `fields` is the schema of each entry in the payload's `array`. Entries are parsed individually, with scalars as
    strings, so a malformed value does not affect the others. `convert` then turns each entry into a typed struct.
    A missing array is treated as empty unless `needs_array` is set.
    """

    name: str
    array: str
    fields: str
    convert: Callable[[Column], Column]
    needs_array: bool = False

    def entries(self, body: Column) -> Column:
        raw_entries = F.from_json(
            body, f"{self.array} array<string>", _STRICT_JSON_OPTIONS
        )[self.array]
        if not self.needs_array:
            is_missing = F.from_json(
                body, f"{self.array} string", _STRICT_JSON_OPTIONS
            )[self.array].isNull()
            raw_entries = F.coalesce(
                raw_entries, F.when(is_missing, F.array().cast("array<string>"))
            )
        return F.transform(
            F.transform(raw_entries, lambda entry: F.from_json(entry, self.fields)),
            self.convert,
        )


@dataclass(frozen=True)
class ParsedFeeds:
    """Parsed payloads. Valid ones have `entries`, and invalid ones have a `fault` code and the raw `body`."""

    payloads: DataFrame

    @property
    def entries(self) -> DataFrame:
        """Valid payloads, exploded to one row per entry."""
        valid_df = self.payloads.filter(F.isnull("fault"))
        return valid_df.select(
            "*", F.posexplode("entries").alias("position", "entry")
        ).select("feed", *DELIVERY_ORDER, "entry.*")

    @property
    def skipped(self) -> DataFrame:
        """Invalid payloads, with the rejection reason in `dq_errors`."""
        invalid_df = self.payloads.filter(F.isnotnull("fault"))
        return invalid_df.withColumn("dq_errors", F.array("fault")).drop(
            "entries", "fault"
        )

    def materialized(self) -> "ParsedFeeds":
        """Materialize the payloads so that reading both `entries` and `skipped` parses them only once."""
        return ParsedFeeds(materialize(self.payloads))


def parse_feeds(
    payloads: DataFrame, feeds: Sequence[Feed], required: Sequence[str] = ()
) -> ParsedFeeds:
    """Parse feeds that convert to the same struct type into a single table of entries.

    The entire payload is skipped if it is invalid JSON, its array is unreadable, or an entry lacks a `required` field.
    """
    body, entries = F.col("body"), F.col("entries")
    # Spark's parser ignores text after the first value, so wrap the body in brackets to validate all of it.
    is_json = F.json_array_length(F.concat(F.lit("["), body, F.lit("]"))).eqNullSafe(1)
    typed_entries = F.coalesce(
        *(F.when(F.col("feed") == feed.name, feed.entries(body)) for feed in feeds)
    )
    result = F.struct(is_json.alias("is_json"), typed_entries.alias("entries"))
    # The generator blocks predicate pushdown, so each body is parsed once regardless of how many filters use it.
    df = payloads.filter(F.col("feed").isin([feed.name for feed in feeds])).select(
        "*", F.inline(F.array(result))
    )

    error_conditions = {
        "INVALID_JSON": ~F.col("is_json"),
        "NO_READABLE_ARRAY": entries.isNull(),
    }
    error_conditions |= {
        f"BAD_{name.upper()}": F.exists(entries[name], F.isnull) for name in required
    }
    validated_df = df.withColumn(
        "fault", first_matching_label(error_conditions, None)
    ).drop("is_json")
    return ParsedFeeds(
        validated_df.withColumn("body", F.when(F.isnotnull("fault"), body))
    )
