"""Declarative data quality checks, and helpers that split a DataFrame into valid and invalid rows."""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskloom.functions.grading import all_matching_labels


@dataclass(frozen=True)
class Check:
    """A SQL predicate on a column. A row fails only if it is false, so nulls pass every check except NOT_NULL."""

    column: str
    kind: str
    condition: str
    name: str = ""

    @property
    def reason(self) -> str:
        """The failure reason recorded in `dq_errors`."""
        return self.name or f"{self.kind}:{self.column}"

    @property
    def passes(self) -> Column:
        return F.coalesce(F.expr(self.condition), F.lit(True))


def not_null(*columns: str) -> tuple[Check, ...]:
    return tuple(
        Check(column, "NOT_NULL", f"{column} IS NOT NULL") for column in columns
    )


def in_range(column: str, min_value: float, max_value: float, name: str = "") -> Check:
    return Check(column, "RANGE", f"{column} BETWEEN {min_value} AND {max_value}", name)


def length_in_range(column: str, min_length: int, max_length: int) -> Check:
    return Check(
        column, "LENGTH", f"length({column}) BETWEEN {min_length} AND {max_length}"
    )


def one_of(column: str, values: Iterable[str]) -> Check:
    return Check(column, "ENUM", f"{column} IN ({', '.join(map(repr, values))})")


def plausible_date(column: str, max_date: date) -> Check:
    """Require a date from 2000-01-01 through `max_date`. Earlier values indicate a clock reset or a typo."""
    return Check(
        column,
        "DATE",
        f"to_date({column}) BETWEEN DATE '2000-01-01' AND DATE '{max_date}'",
    )


def check_date_order(column: str, earlier_col: str) -> Check:
    return Check(column, "DATE_ORDER", f"{column} >= {earlier_col}")


def passes_all_checks(checks: Sequence[Check]) -> Column:
    return reduce(and_, (check.passes for check in checks), F.lit(True))


def get_failure_reasons(checks: Sequence[Check]) -> Column:
    """Return an array of each row's failure reasons, sorted in ascending order."""
    return all_matching_labels({check.reason: ~check.passes for check in checks})


def split(rows: DataFrame, condition: Column) -> tuple[DataFrame, DataFrame]:
    """Split rows into matching and non-matching. A null condition counts as non-matching, so no rows are lost."""
    predicate = F.coalesce(condition, F.lit(False))
    return rows.filter(predicate), rows.filter(~predicate)


def filter_valid_rows(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    return rows.filter(passes_all_checks(checks))


def filter_invalid_rows(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return the rows that `filter_valid_rows` drops, with all columns and their failure reasons in `dq_errors`."""
    return rows.filter(~passes_all_checks(checks)).withColumn(
        "dq_errors", get_failure_reasons(checks)
    )


def deduplicate_by_id(
    rows: DataFrame, id_col: str, *columns: Column | str
) -> DataFrame:
    """Return one row per ID with the given columns, assuming redelivered rows are exact duplicates.

    A hash aggregation over the projected columns needs no sort and collapses duplicates before the shuffle.
    """
    return rows.select(id_col, *columns).distinct()


def compute_check_pass_rates(rows: DataFrame, checks: Sequence[Check]) -> DataFrame:
    """Return one row per check with pass and fail counts, its pass rate and the mean pass rate, in a single scan."""
    counts_df = rows.agg(
        F.count("*").alias("total"),
        F.array(*(F.count_if(check.passes) for check in checks)).alias("passes"),
    )
    total = F.col("total")
    pass_counts = [F.col("passes")[index] for index in range(len(checks))]
    results = [
        F.struct(
            F.lit(check.column).alias("column_name"),
            F.lit(check.kind).alias("check_type"),
            count.alias("passed"),
        )
        for check, count in zip(checks, pass_counts)
    ]
    return counts_df.select("*", F.inline(F.array(*results))).select(
        "column_name",
        "check_type",
        "passed",
        (total - F.col("passed")).alias("failed"),
        F.try_divide("passed", total).alias("pass_rate"),
        F.try_divide(sum(pass_counts), total * len(checks)).alias("table_score"),
    )
