"""Test that fraud jobs avoid extra shuffles and keep task sizes bounded as the input grows."""

from datetime import date

import pytest
from pyspark.sql import functions as F

from riskloom.fraud import late_data, prediction_monitor
from riskloom.operators import skew
from riskloom.sinks.warehouse import Warehouse
from tests.support import make_transaction, values


@pytest.mark.parametrize(
    ("run", "rows"),
    [
        (late_data.run_late_correction, 12),
    ],
)
def test_streaming_write_avoids_extra_shuffle(context_of, monkeypatch, run, rows):
    shuffled_tables = []
    original_layout = Warehouse._laid_out

    def layout_spy(warehouse, table, df):
        shuffled_tables.append(table.name)
        return original_layout(warehouse, table, df)

    monkeypatch.setattr(Warehouse, "_laid_out", layout_spy)
    transactions = [
        make_transaction("a", "2024-01-01 12:00"),
        make_transaction("b", "2024-01-02 12:00"),
    ]
    assert (
        run(context_of(transaction_events=transactions * 2))["records_processed"]
        == rows
    )
    assert shuffled_tables == []


@pytest.fixture
def busy_source(spark, context_of, monkeypatch):
    """Lower the rows-per-task target and yield a source with enough customers to need several tasks per core."""
    monkeypatch.setattr(skew, "ROWS_PER_TASK", 50)
    num_customers = 200 * spark.sparkContext.defaultParallelism
    transactions = [
        make_transaction(str(i), "2024-01-10 09:00", customer_id=str(i))
        for i in range(num_customers)
    ]
    spark.conf.set(skew.HOT_KEY_ROWS_SETTING, "100")
    yield context_of(transaction_events=transactions).source
    spark.conf.unset(skew.HOT_KEY_ROWS_SETTING)


def max_customers_per_task(rows) -> int:
    customer_partitions_df = rows.select(
        "customer_id", F.spark_partition_id().alias("task")
    ).distinct()
    return customer_partitions_df.groupBy("task").count().agg(F.max("count")).first()[0]


def read_transactions(source):
    return source.read("transaction_events")


@pytest.fixture
def without_broadcasts(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_prediction_label_join_keeps_task_sizes_bounded(
    busy_source, without_broadcasts
):
    prediction_date = F.to_date("transaction_timestamp").alias("prediction_date")
    predictions_df = read_transactions(busy_source).select(
        "customer_id", prediction_date
    )
    labels_df = predictions_df.filter("customer_id != '0'").withColumn(
        "label", F.col("customer_id") == "1"
    )
    labelled_df = prediction_monitor.with_labels(predictions_df, labels_df)

    assert dict(values(labelled_df.groupBy("label").count())) == {
        True: 1,
        False: predictions_df.count() - 1,
    }
    assert max_customers_per_task(labelled_df.filter("NOT label")) < 100
