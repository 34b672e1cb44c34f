"""Shared test helpers for building small input tables and comparing results."""

import math
from collections.abc import Iterable, Mapping
from datetime import UTC, datetime
from decimal import Decimal
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from riskloom import plain_sql
from riskloom.sources.schemas import SCHEMAS, schema_of


class SimulatedStop(RuntimeError):
    """Raised by a test to simulate a failure partway through a job."""


def utc_datetime(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def make_transaction(
    transaction_id: str, time: str, amount: str = "10.00", **columns
) -> dict:
    """Build a valid purchase with no ingestion delay. Values in `columns` override the defaults."""
    return {
        "transaction_id": transaction_id,
        "customer_id": "ann",
        "account_id": "account",
        "transaction_amount": Decimal(amount),
        "transaction_timestamp": utc_datetime(time),
        "transaction_type": "PURCHASE",
        "channel": "WEB",
        "currency": "AUD",
        "created_timestamp": utc_datetime(time),
        "process_flag": "PENDING",
        **columns,
    }


def write_tables(folder: Path, **tables: list[dict]) -> str:
    """Append a Parquet file to each named table. Omitted columns are null; other tables are created empty if missing."""
    for table in SCHEMAS:
        table_dir = folder / f"{table}.parquet"
        if table in tables or not table_dir.exists():
            table_dir.mkdir(parents=True, exist_ok=True)
            rows = pa.Table.from_pylist(
                tables.get(table, []), to_arrow_schema(schema_of(table).toNullable())
            )
            file_path = (
                table_dir / f"delivery-{len(list(table_dir.iterdir())):03d}.parquet"
            )
            pq.write_table(rows, table_dir / ".arriving")
            (table_dir / ".arriving").rename(file_path)
    return str(folder)


def connect_duckdb(folder: str | Path) -> duckdb.DuckDBPyConnection:
    """Open an in-memory DuckDB connection with a view for each input table in the folder."""
    connection = duckdb.connect()
    for table in SCHEMAS:
        path = Path(folder) / f"{table}.parquet"
        if path.exists():
            connection.read_parquet(
                str(path / "*.parquet" if path.is_dir() else path)
            ).create_view(table)
    return connection


def run_reference_sql(name: str, folder: str | Path) -> pa.Table:
    """Run the named reference query in DuckDB against the input tables in the folder."""
    with connect_duckdb(folder) as connection:
        return connection.sql(plain_sql.build_statement(name)).to_arrow_table()


def roc_auc(scores_and_labels: Iterable[tuple[float, bool]]) -> float:
    """Compute ROC AUC as the fraction of positive-negative pairs ranked correctly, counting ties as half."""
    scores_and_labels = list(scores_and_labels)
    positives = [score for score, label in scores_and_labels if label]
    negatives = [score for score, label in scores_and_labels if not label]
    concordant_pairs = sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    )
    return concordant_pairs / (len(positives) * len(negatives))


def inject_failure_once(
    monkeypatch, target: object, name: str, when=lambda *args: True, after: bool = False
) -> None:
    """Patch a function so its first matching call raises `SimulatedStop`, running the original first if `after` is set."""
    original, triggered = getattr(target, name), []

    def fail_once(*args, **kwargs):
        if triggered or not when(*args):
            return original(*args, **kwargs)
        triggered.append(True)
        if after:
            original(*args, **kwargs)
        raise SimulatedStop(name)

    monkeypatch.setattr(target, name, fail_once)


def values(rows: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with timestamps converted to naive UTC."""
    return _sorted_rows(to_records(rows.select(*columns or "*")))


def _normalize_value(value: object) -> object:
    if isinstance(value, datetime):
        return value.astimezone(UTC).replace(tzinfo=None) if value.tzinfo else value
    if isinstance(value, Mapping):
        return tuple(
            sorted((key, _normalize_value(item)) for key, item in value.items())
        )
    return (
        tuple(map(_normalize_value, value))
        if isinstance(value, list | tuple)
        else value
    )


def _sort_key(value: object) -> str:
    if isinstance(value, tuple):
        return "|".join(
            _sort_key(item)
            for item in sorted(value, key=lambda item: isinstance(item, float))
        )
    return f"{value:.6f}" if isinstance(value, float) else str(value)


def _values_match(left: object, right: object) -> bool:
    if isinstance(left, tuple) and isinstance(right, tuple):
        return len(left) == len(right) and all(map(_values_match, left, right))
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-9) or (
            math.isnan(left) and math.isnan(right)
        )
    return type(left) is type(right) and left == right


def to_records(rows: DataFrame | pa.Table) -> list[dict]:
    return (rows.toArrow() if isinstance(rows, DataFrame) else rows).to_pylist(
        maps_as_pydicts="strict"
    )


def _sorted_rows(rows: Iterable[dict]) -> list[tuple]:
    return sorted((_normalize_value(list(row.values())) for row in rows), key=_sort_key)


def assert_same_rows(
    actual: DataFrame | pa.Table, expected: DataFrame | pa.Table
) -> None:
    """Assert that column names and rows match, ignoring row order. Only floats are compared with a tolerance."""
    assert (
        actual.schema.names == expected.schema.names
    ), f"{actual.schema.names} != {expected.schema.names}"
    left = _sorted_rows(to_records(actual))
    right = _sorted_rows(to_records(expected))
    mismatches = [
        (left_row, right_row)
        for left_row, right_row in zip(left, right)
        if not _values_match(left_row, right_row)
    ]
    assert (
        not mismatches
    ), f"{len(mismatches)} of {len(left)} and {len(right)} rows differ, such as {mismatches[0]}"
    assert len(left) == len(right), f"{len(left)} rows instead of {len(right)}"
