"""Physical plan checks for performance regressions that small test datasets would not reveal."""

import re
from datetime import date

import pytest
from riskloom.operators.fuzzy import fuzzy_join
from riskloom.operators.skew import find_hot_keys, salted_join
from riskloom.scratch import materialize

BROADCAST_THRESHOLD_SETTING = "spark.sql.autoBroadcastJoinThreshold"


@pytest.fixture
def plan_of(capsys):
    def explain(df) -> str:
        df.explain("formatted")
        return capsys.readouterr().out

    return explain


def test_salted_join_broadcasts_small_lookup_and_salts_large_lookup(spark, plan_of):
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD_SETTING, "10k")
    facts_df = session.range(300_000).selectExpr("id", "if(id % 3 = 0, 0, id) AS key")
    hot_keys = find_hot_keys(facts_df, "key")
    small_join_df, large_join_df = (
        salted_join(facts_df, session.range(size).toDF("key"), ["key"], hot_keys, "id")
        for size in (10, 100_000)
    )
    assert "BroadcastHashJoin" in plan_of(small_join_df)
    assert re.search(r"hashpartitioning\(key#\d+L, _salt", plan_of(large_join_df))


def test_fuzzy_join_does_not_broadcast_probe_side(spark, plan_of):
    session = spark.newSession()
    session.conf.set(BROADCAST_THRESHOLD_SETTING, "50k")
    small_df = materialize(
        session.range(1, numPartitions=1).selectExpr("md5(string(id)) AS few")
    )
    large_df = session.range(5000).selectExpr("md5(string(id)) AS many")
    assert "SortMergeJoin Inner" in plan_of(fuzzy_join(small_df, large_df, 85))
