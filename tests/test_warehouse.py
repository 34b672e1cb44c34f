"""Test the warehouse write modes and their idempotency."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from riskloom.operators import merge
from riskloom.plans.period import Period
from riskloom.sinks.warehouse import Table, Warehouse
from tests.support import SimulatedStop, values

TABLE_SCHEMA = "day date, name string, score int"
PARTITIONED_TABLE = Table(
    "daily", TABLE_SCHEMA, keys=("day", "name"), partition_by=("day",)
)
UNPARTITIONED_TABLE = Table("whole", TABLE_SCHEMA, keys=("day", "name"))
MONDAY, TUESDAY, WEDNESDAY = (date(2024, 1, day) for day in (1, 2, 3))


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path))


@pytest.fixture
def rows(spark):
    return lambda *data: spark.createDataFrame(data, TABLE_SCHEMA)


@pytest.mark.parametrize(
    "table", [PARTITIONED_TABLE, UNPARTITIONED_TABLE], ids=["by day", "in versions"]
)
def test_read_missing_table_returns_empty_dataframe_with_schema(warehouse, table):
    assert warehouse.read(table).dtypes == [
        ("day", "date"),
        ("name", "string"),
        ("score", "int"),
    ]
    assert warehouse.read(table).isEmpty()


def test_replace_days_overwrites_only_period_partitions_including_empty_days(
    warehouse, rows
):
    warehouse.replace_days(
        PARTITIONED_TABLE,
        rows((MONDAY, "a", 1), (TUESDAY, "a", 2), (WEDNESDAY, "a", 3)),
        Period(),
    )
    written_df = warehouse.replace_days(
        PARTITIONED_TABLE,
        rows((MONDAY, "x", 0), (TUESDAY, "b", 9)),
        Period(TUESDAY, WEDNESDAY),
    )
    assert values(written_df) == [(TUESDAY, "b", 9)]
    assert values(warehouse.read(PARTITIONED_TABLE)) == [
        (MONDAY, "a", 1),
        (TUESDAY, "b", 9),
    ]


def test_replace_days_overwrites_all_subpartitions_of_day(warehouse, rows):
    table = Table("by level", TABLE_SCHEMA, partition_by=("day", "name"))
    warehouse.replace_days(
        table,
        rows((MONDAY, "a/b%", 1), (MONDAY, None, 2), (TUESDAY, "low", 3)),
        Period(),
    )
    warehouse.replace_days(table, rows((MONDAY, "high", 1)), Period.of_day(MONDAY))
    assert values(warehouse.read(table)) == [(MONDAY, "high", 1), (TUESDAY, "low", 3)]


def test_append_new_inserts_only_new_keys_and_preserves_existing_rows(warehouse, rows):
    warehouse.append_new(PARTITIONED_TABLE, rows((MONDAY, "a", 1), (MONDAY, None, 1)))
    warehouse.append_new(
        PARTITIONED_TABLE, rows((MONDAY, "a", 2), (MONDAY, None, 2), (TUESDAY, "a", 2))
    )
    assert values(warehouse.read(PARTITIONED_TABLE)) == [
        (MONDAY, None, 1),
        (MONDAY, "a", 1),
        (TUESDAY, "a", 2),
    ]


@pytest.mark.parametrize(
    "table", [PARTITIONED_TABLE, UNPARTITIONED_TABLE], ids=["by day", "in versions"]
)
def test_upsert_preserves_unmatched_rows_and_rejects_duplicate_keys(
    warehouse, rows, table
):
    duplicate_keys_df = rows((MONDAY, "a", 5), (MONDAY, "a", 6))
    with pytest.raises(PySparkException, match="more than one update"):
        warehouse.upsert(table, duplicate_keys_df)
    warehouse.upsert(table, rows((MONDAY, "a", 1), (MONDAY, "b", 1), (TUESDAY, "a", 1)))
    for _ in range(2):
        warehouse.upsert(table, rows((MONDAY, "a", None), (WEDNESDAY, "c", 2)))
    with pytest.raises(PySparkException, match="more than one update"):
        warehouse.upsert(table, duplicate_keys_df)
    expected = [
        (MONDAY, "a", None),
        (MONDAY, "b", 1),
        (TUESDAY, "a", 1),
        (WEDNESDAY, "c", 2),
    ]
    assert values(warehouse.read(table)) == expected


def test_uncommitted_files_from_killed_write_are_not_published(warehouse, rows):
    task_output_dir = f"{warehouse.location(PARTITIONED_TABLE)}/_temporary/0/task_202401010000_0001_m_000000"
    rows((MONDAY, "a", 1)).drop("day").write.parquet(f"{task_output_dir}/day={MONDAY}")
    warehouse.append_new(PARTITIONED_TABLE, rows((MONDAY, "a", 1)))
    assert values(warehouse.read(PARTITIONED_TABLE)) == [(MONDAY, "a", 1)]


def test_upsert_recovers_from_interrupted_partition_overwrite_without_data_loss(
    warehouse, rows, monkeypatch
):
    def clear_partition_and_fail(self, table, _df):
        rows().drop("day").write.mode("overwrite").parquet(
            f"{self.location(table)}/day={MONDAY}"
        )
        raise SimulatedStop

    warehouse.upsert(PARTITIONED_TABLE, rows((MONDAY, "a", 1), (MONDAY, "b", 1)))
    with monkeypatch.context() as patch, pytest.raises(SimulatedStop):
        patch.setattr(Warehouse, "_overwrite_partitions", clear_partition_and_fail)
        warehouse.upsert(PARTITIONED_TABLE, rows((MONDAY, "a", 2)))
    for score in 3, 4:
        warehouse.upsert(PARTITIONED_TABLE, rows((MONDAY, f"c{score}", score)))
    assert values(warehouse.read(PARTITIONED_TABLE), "name", "score") == [
        ("a", 2),
        ("b", 1),
        ("c3", 3),
        ("c4", 4),
    ]


def test_read_ignores_uncommitted_version(warehouse, rows):
    warehouse.publish(UNPARTITIONED_TABLE, rows((MONDAY, "old", 1)))
    warehouse.files.create_text(
        f"{warehouse.location(UNPARTITIONED_TABLE)}/version=2/part-0.parquet", "cut off"
    )
    assert values(warehouse.read(UNPARTITIONED_TABLE), "name") == [("old",)]
    warehouse.publish(UNPARTITIONED_TABLE, rows((MONDAY, "new", 1)))
    assert values(warehouse.read(UNPARTITIONED_TABLE), "name") == [("new",)]


def test_update_from_applies_nulls_and_ignores_unmatched_keys(spark, rows):
    updates_df = spark.createDataFrame(
        [("a", None), ("unknown", 7)], "name string, score int"
    )
    updated_df = merge.update_from(
        rows((MONDAY, "a", 1), (MONDAY, "b", 2)), updates_df, ["name"]
    )
    assert values(updated_df) == [(MONDAY, "a", None), (MONDAY, "b", 2)]
