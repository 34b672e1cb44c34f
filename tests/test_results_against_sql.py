"""Compare query results with reference SQL, where available, on sample, edge-case and empty tables."""

import inspect
from concurrent.futures import ThreadPoolExecutor

import pytest

from riskloom import plain_sql
from riskloom.compliance import queries as compliance
from riskloom.experience import queries as experience
from riskloom.fraud import queries as fraud
from riskloom.monitoring import queries as monitoring
from riskloom.operators.skew import HOT_KEY_ROWS_SETTING
from riskloom.security import queries as security
from tests.support import assert_same_rows, run_reference_sql

QUERIES = {
    name: function
    for module in (fraud, security, compliance, experience, monitoring)
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
QUERIES_WITH_SQL = [name for name in QUERIES if name in plain_sql.names()]

# Simulate cluster scale by splitting hot keys and disabling automatic broadcast joins.
# Results must also be independent of the session time zone.
LARGE_SCALE_SETTINGS = {
    HOT_KEY_ROWS_SETTING: "12",
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.session.timeZone": "Australia/Sydney",
}
SETUPS = {
    "sample": (
        "sample_folder",
        {
            "spark.sql.codegen.wholeStage": "true",
            "spark.sql.codegen.factoryMode": "FALLBACK",
        },
    ),
    "awkward": ("awkward_folder", {}),
    "awkward at scale": ("awkward_folder", LARGE_SCALE_SETTINGS),
    "empty": ("empty_folder", {}),
}


@pytest.fixture(scope="module")
def results(spark, request):
    """Yield a future for each selected test case. Cases run concurrently because small Spark jobs mostly wait."""

    def run_query(name: str, folder: str, settings: dict[str, str]):
        session = spark.newSession()
        for key, value in settings.items():
            session.conf.set(key, value)
        return QUERIES[name](session, folder).toArrow()

    cases = [
        item.callspec.params
        for item in request.session.items
        if "results" in item.fixturenames
    ]
    folders = {
        setup: request.getfixturevalue(fixture)
        for setup, (fixture, _) in SETUPS.items()
    }
    pool = ThreadPoolExecutor(4)
    yield {
        (case["name"], case["setup"]): pool.submit(
            run_query, case["name"], folders[case["setup"]], SETUPS[case["setup"]][1]
        )
        for case in cases
    }
    pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize(
    "name", [name for name in QUERIES if name not in QUERIES_WITH_SQL]
)
@pytest.mark.parametrize("setup", ["empty"])
def test_queries_without_reference_sql_handle_empty_input(results, name, setup):
    rows = results[name, setup].result().to_pylist()
    if name == "rule_change_impact":
        assert [list(row.values())[1:] for row in rows] == [[0, 0, 0, 0]] * 5
    else:
        assert not rows


# Queries with no SQL equivalent, mapped to (SQL statement returning the expected keys, number of leading key columns).
ROW_COUNT_REFERENCES = {
    "sar_regulator_filings": ("sar_packages", 1),
}


@pytest.mark.parametrize("name", ROW_COUNT_REFERENCES)
@pytest.mark.parametrize("setup", ["awkward at scale"])
def test_queries_without_reference_sql_preserve_edge_case_rows(
    results, awkward_folder, name, setup
):
    statement_name, num_key_columns = ROW_COUNT_REFERENCES[name]
    expected = run_reference_sql(statement_name, awkward_folder).select(
        range(num_key_columns)
    )
    actual = results[name, setup].result().select(range(num_key_columns))
    assert expected.num_rows > 0
    assert_same_rows(actual.rename_columns(expected.schema.names), expected)
