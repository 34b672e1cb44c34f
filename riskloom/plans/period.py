"""The date range that a run processes."""

from dataclasses import dataclass
from datetime import date, timedelta
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.dates import add_days_clamped, utc_midnight


@dataclass(frozen=True)
class Period:
    """An inclusive range of UTC dates from `first` to `last`. Omitting either leaves that end unbounded."""

    first: date = date.min
    last: date = date.max

    def __post_init__(self):
        if self.first > self.last:
            raise ValueError(
                f"the period ends on {self.last}, before it starts on {self.first}"
            )

    @classmethod
    def of_day(cls, day: date) -> Self:
        return cls(day, day)

    def __contains__(self, day: date) -> bool:
        return self.first <= day <= self.last

    def with_history(self, lookback_days: int | None = None) -> "Period":
        """Return this period extended back by `lookback_days`, or with no lower bound if None."""
        return Period(
            (
                date.min
                if lookback_days is None
                else add_days_clamped(self.first, -lookback_days)
            ),
            self.last,
        )

    def earlier(self) -> "Period | None":
        """Return the period of all earlier days, or None if this period has no lower bound."""
        return (
            None if self.first == date.min else Period(last=self.first - timedelta(1))
        )

    def holds_day(self, column: str) -> Column:
        """Return a predicate for whether a date column is within the period."""
        start_filter = (
            F.lit(True) if self.first == date.min else F.col(column) >= self.first
        )
        return (
            start_filter
            if self.last == date.max
            else start_filter & (F.col(column) <= self.last)
        )

    def holds_time(self, column: str) -> Column:
        """Return a predicate for whether a timestamp column is within the period, as a plain range for pushdown."""
        start_filter = (
            F.isnotnull(column)
            if self.first == date.min
            else F.col(column) >= utc_midnight(self.first)
        )
        if self.last == date.max:
            return start_filter
        return start_filter & (F.col(column) < utc_midnight(self.last + timedelta(1)))

    def day_of(self, column: str) -> Column:
        """Return the date of a timestamp column, defaulting to the period's last day for nulls."""
        return F.coalesce(F.to_date(column), F.lit(self.last))

    def calendar(self, spark: SparkSession, column: str) -> DataFrame:
        """Return a date spine with one row per day in the period."""
        if self.first == date.min or self.last == date.max:
            raise ValueError(
                "an open period has no calendar; give its first and last day"
            )
        offsets_df = spark.range((self.last - self.first).days + 1, numPartitions=1)
        return offsets_df.select(
            F.date_add(F.lit(self.first), F.col("id").cast("int")).alias(column)
        )


ALL_DAYS = Period()
