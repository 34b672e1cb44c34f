"""Tests that compare the core operators with brute-force reference implementations."""

import random
from collections import Counter
from datetime import timedelta
from decimal import ROUND_HALF_UP, Decimal
from string import ascii_uppercase

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from riskloom.experience import lexicon
from riskloom.functions.arithmetic import rounded_ratio
from riskloom.functions.dates import SECOND
from riskloom.functions.text import normalize_name, words
from riskloom.operators import markov, merge, spans
from riskloom.operators.fuzzy import generate_candidates, fuzzy_join
from riskloom.operators.graph import connected_components
from riskloom.operators.ordered import (
    max_aggregate,
    with_running_aggregates,
    sum_aggregate,
    with_lag_and_lead,
)
from riskloom.operators.skew import BLOCK_COLUMN, find_hot_keys, assign_range_blocks
from riskloom.operators.temporal import (
    with_lagged_totals,
    flag_recent_event,
    with_trailing_window_stats,
)
from riskloom.scratch import materialize
from riskloom.sources.feeds import parse_strict_date, parse_strict_timestamp
from riskloom.sources.tables import Source
from tests.support import assert_same_rows, utc_datetime, to_records, values

START = utc_datetime("1969-12-31 23:58")
KEYS_WITH_NULLS = [*"hhhhhhhhhabc", None, None, None]
few_examples = settings(max_examples=6, deadline=None, derandomize=True, database=None)


def make_events(tied: int = 0, keys=(*"hhhhhhhhhhhhabc",)) -> list[tuple]:
    """Generate skewed (id, key, second, value) rows, plus `tied` hot-key rows that share a timestamp."""
    rng = random.Random(3)
    rows = [
        (rng.choice(keys), rng.randrange(300), rng.choice([None, -4, 1, 7]))
        for _ in range(150)
    ]
    return [
        (event_id, *row) for event_id, row in enumerate(rows + [("h", 100, 2)] * tied)
    ]


def make_events_df(spark, events):
    rows = [(*event, START + timedelta(seconds=event[2])) for event in events]
    return (
        spark.createDataFrame(
            rows, "id int, key string, second int, value int, time timestamp"
        )
        .coalesce(2)
        .cache()
    )


def test_hot_key_splits_into_balanced_blocks_despite_tied_timestamps(eager_spark):
    df = make_events_df(eager_spark, make_events(tied=3000))
    hot_keys = find_hot_keys(df, "key")
    block_sizes = Counter(
        block
        for (block,) in values(
            assign_range_blocks(df, hot_keys, ["time", "id"]).filter("key = 'h'"),
            BLOCK_COLUMN,
        )
    )
    assert len(block_sizes) >= hot_keys.blocks - 1
    assert max(block_sizes.values()) < 2 * block_sizes.total() / len(block_sizes)


def test_running_aggregates_with_lag_and_lead(either_spark):
    events = make_events(tied=20, keys=KEYS_WITH_NULLS)
    df = make_events_df(either_spark, events)
    order_by = ["second", "id"]
    hot_keys = find_hot_keys(df, "key")
    totals_df = with_running_aggregates(
        df,
        hot_keys,
        order_by,
        {"sum": sum_aggregate(F.col("value")), "max": max_aggregate(F.col("value"))},
    )
    actual = values(
        with_lag_and_lead(totals_df, hot_keys, order_by, F.col("id")),
        "id",
        "sum",
        "max",
        "previous",
        "following",
    )

    expected = set()
    for key in set(KEYS_WITH_NULLS):
        key_events = sorted(
            (event for event in events if event[1] == key),
            key=lambda event: (event[2], event[0]),
        )
        ids = [None, *(event[0] for event in key_events), None]
        for position in range(1, len(key_events) + 1):
            window_values = [
                event[3] for event in key_events[:position] if event[3] is not None
            ]
            totals = (
                (sum(window_values), max(window_values))
                if window_values
                else (None, None)
            )
            expected.add((ids[position], *totals, ids[position - 1], ids[position + 1]))
    assert len(actual) == len(events) and set(actual) == expected


@pytest.mark.parametrize("tied", [0, 40])
def test_lagged_totals(either_spark, tied):
    events = make_events(tied, KEYS_WITH_NULLS)
    lags = [0, 1, 30, 1000]
    df = make_events_df(either_spark, events)
    aggregates_by_lag = {
        lag * SECOND: {f"lag{lag}": sum_aggregate(F.col("id"))} for lag in lags
    }
    totals_df = with_lagged_totals(
        df, find_hot_keys(df, "key"), "time", aggregates_by_lag
    )
    actual = values(totals_df, "id", *(f"lag{lag}" for lag in lags))

    def compute_total(key: str, cutoff: int) -> int | None:
        event_ids = [
            event[0] for event in events if event[1] == key and event[2] <= cutoff
        ]
        return sum(event_ids) if event_ids else None

    assert sorted(actual) == [
        (event_id, *(compute_total(key, second - lag) for lag in lags))
        for event_id, key, second, _ in events
    ]


def test_trailing_window_stats_and_recent_event_flag(either_spark):
    all_events = make_events()
    probes, events = all_events[::2], all_events[1::2]
    probes_df = make_events_df(either_spark, probes)
    events_df = make_events_df(either_spark, events)
    hot_keys = find_hot_keys(events_df, "key")
    sums = {"total": F.col("value")}
    windows = to_records(
        with_trailing_window_stats(
            probes_df, "time", events_df, "time", hot_keys, 5 * SECOND, sums
        )
    )
    actual = {
        w["id"]: (w["window_count"], w["total"], w["window_first"], w["window_last"])
        for w in windows
    }
    has_recent_event = dict(
        values(
            flag_recent_event(
                probes_df, "time", events_df, "time", hot_keys, 5 * SECOND, "flag"
            ),
            "id",
            "flag",
        )
    )

    for probe_id, key, second, _ in probes:
        window_events = [
            event
            for event in events
            if event[1] == key and second - 5 < event[2] <= second
        ]
        timestamps = [START + timedelta(seconds=event[2]) for event in window_events]
        expected = (
            (
                len(window_events),
                sum(event[3] or 0 for event in window_events),
                min(timestamps),
                max(timestamps),
            )
            if window_events
            else None
        )
        assert actual.get(probe_id) == expected
        assert has_recent_event[probe_id] == any(
            event[1] == key and second - 5 <= event[2] <= second for event in events
        )


def test_span_starts_are_exact_with_small_chunk_size(either_spark, monkeypatch):
    monkeypatch.setattr(spans, "INSTANTS_PER_LAP", 2)
    events = make_events(tied=5)
    df = make_events_df(either_spark, events)
    spans_df = spans.with_span_start(
        df, find_hot_keys(df, "key"), "time", 20 * SECOND, "opened"
    )

    span_starts, expected = {}, {}
    for event_id, key, second, _ in sorted(events, key=lambda event: event[2]):
        if second >= span_starts.get(key, -20) + 20:
            span_starts[key] = second
        expected[event_id] = START + timedelta(seconds=span_starts[key])
    assert {row["id"]: row["opened"] for row in to_records(spans_df)} == expected


def test_connected_components_of_path_star_and_cycle_graphs(either_spark):
    path = random.Random(5).sample(range(200), 200)
    edges = [
        *zip(path, path[1:]),
        *((399, leaf) for leaf in range(300, 399)),
        (500, 501),
        (501, 502),
        (502, 500),
    ]
    edges_df = either_spark.createDataFrame(
        edges + edges[:5] + [(501, 500)], "a int, b int"
    )
    components = range(200), range(300, 400), range(500, 503)
    assert sorted(values(connected_components(edges_df, "a", "b"))) == [
        (node, c[0]) for c in components for node in c
    ]


def edit_distance(left: str, right: str) -> int:
    previous = list(range(len(right) + 1))
    for i, left_char in enumerate(left, 1):
        current = [i]
        for j, right_char in enumerate(right, 1):
            current.append(
                min(
                    previous[j] + 1,
                    current[-1] + 1,
                    previous[j - 1] + (left_char != right_char),
                )
            )
        previous = current
    return previous[-1]


@pytest.mark.parametrize("min_score", [60, 85, 100])
def test_fuzzy_join_finds_all_matching_pairs(spark, min_score):
    rng = random.Random(min_score)
    alphabet = "ab cA!é𝔘"

    def apply_random_edits(text: str) -> str:
        for _ in range(rng.randint(0, 1 + len(text) // 4)):
            position = rng.randint(0, len(text))
            text = (
                text[:position]
                + rng.choice([*alphabet, "", "", ""])
                + text[position + rng.randint(0, 1) :]
            )
        return text

    right = [
        "".join(rng.choices(alphabet, k=length))
        for length in [*range(28), 33, 34, 40, 60]
    ]
    left = [apply_random_edits(text) for text in right * 6]
    dfs = spark.createDataFrame(zip([*left, None]), "l string"), spark.createDataFrame(
        zip(right), "r string"
    )

    def compute_similarity(a: str, b: str) -> int:
        max_length = max(len(a), len(b))
        return 100 * (max_length - edit_distance(a, b)) // max_length

    all_pairs = {
        (a, b, compute_similarity(a, b)) for a in left for b in right if a and b
    }
    expected = sorted(pair for pair in all_pairs if pair[2] >= min_score)
    assert sorted(values(fuzzy_join(*dfs, min_score))) == expected


@pytest.mark.parametrize(("letters", "share"), [(9, 0.06), (18, 0.02)])
def test_candidate_generation_stays_selective_with_common_words(spark, letters, share):
    rng, count = random.Random(letters), 500
    names = [
        f"HOLDINGS INTERNATIONAL {''.join(rng.choices(ascii_uppercase, k=letters))}"
        for _ in range(2 * count)
    ]
    dfs = spark.createDataFrame(zip(names[::2]), "l string"), spark.createDataFrame(
        zip(names[1::2]), "r string"
    )
    assert generate_candidates(*dfs, 85).count() < share * count**2


def test_large_markov_chain_with_self_loops_and_cycles_is_solved_in_few_passes(
    spark, monkeypatch
):
    transitions = [
        ("slow", f"s{n}", f"s{target}", count, 0)
        for n in range(6)
        for target, count in ((n, 999), (n + 1, 1))
    ]
    transitions += [("slow", "s6", "s4", 9_990, 0), ("slow", "s6", None, 10, 3)]
    df = spark.createDataFrame(
        transitions,
        "chain string, state string, target string, count long, goal_count long",
    )
    expected_df = markov.solve_absorbing_chains(df)
    passes = []
    monkeypatch.setattr(markov, "MAX_STATES_PER_TASK", 2)
    monkeypatch.setattr(
        markov,
        "materialize",
        lambda intermediate_df: passes.append(1) or materialize(intermediate_df),
    )
    assert_same_rows(markov.solve_absorbing_chains(df), expected_df)
    assert len(passes) < 30


@pytest.mark.parametrize(
    ("states_per_task", "growth"),
    [(10, 0), (2, 64), (2, 0)],
    ids=["solved", "substituted", "iterated"],
)
def test_absorbing_chains(spark, monkeypatch, states_per_task, growth):
    monkeypatch.setattr(markov, "MAX_STATES_PER_TASK", states_per_task)
    monkeypatch.setattr(markov, "SUBSTITUTION_GROWTH", growth)
    transitions = [
        ("big", "start", "form", 3, 0),
        ("big", "start", "lost", 1, 0),
        ("big", "form", "form", 1, 0),
        ("big", "form", None, 99, 66),
        ("big", "lost", None, 1, 0),
        ("small", "start", None, 2, 2),
    ]
    df = spark.createDataFrame(
        transitions,
        "chain string, state string, target string, count long, goal_count long",
    )
    actual = {row[:2]: row[2:] for row in values(markov.solve_absorbing_chains(df))}
    assert actual == {
        ("big", "start"): pytest.approx((4, 0.5, 1 + 0.75 / 0.99 + 0.25), rel=1e-10),
        ("big", "form"): pytest.approx((100, 2 / 3, 1 / 0.99), rel=1e-10),
        ("big", "lost"): (1, 0.0, 1.0),
        ("small", "start"): (2, 1.0, 1.0),
    }


def test_joined_lexicon_matches_inlined_lexicon(spark, awkward_folder, monkeypatch):
    source = Source(spark, awkward_folder)
    texts_df = source.read("feedback_responses").select("response_id", "response_text")
    tokenized_df = texts_df.select("response_id", words("response_text").alias("w"))
    reference_df = source.read("reference_data")

    def apply_lexicon() -> list:
        filtered_df = lexicon.remove_stop_words(tokenized_df, "w", reference_df)
        return [
            lexicon.with_lexicon_hits(texts_df, "response_text", reference_df),
            filtered_df.withColumn("w", F.sort_array("w")),
        ]

    inlined_dfs = apply_lexicon()
    monkeypatch.setattr(lexicon, "MAX_INLINE_ENTRIES", 1)
    for joined_df, expected_df in zip(apply_lexicon(), inlined_dfs):
        assert_same_rows(joined_df, expected_df)


keyed_rows = st.dictionaries(
    st.none() | st.integers(0, 6), st.none() | st.integers(0, 3)
)


@few_examples
@example({None: 1, 2: 2, 3: 3}, {None: None, 3: 0, 4: 0})
@given(keyed_rows, keyed_rows)
def test_upsert_and_insert_missing_match_dict_merge(spark, existing, incoming):
    dfs = [
        spark.createDataFrame(list(rows.items()), "key int, value int")
        for rows in (existing, incoming)
    ]
    assert Counter(values(merge.upsert(*dfs, ["key"]))) == Counter(
        (existing | incoming).items()
    )
    assert Counter(values(merge.insert_missing(*dfs, ["key"]))) == Counter(
        (incoming | existing).items()
    )


@few_examples
@example([(5, 1), (-5, 1), (4999999999, 10**9), (1005, 1), (15, -3), (7, 0)])
@given(
    st.lists(
        st.tuples(st.integers(-(10**17), 10**17), st.integers(-(10**12), 10**12)),
        min_size=20,
        max_size=40,
    )
)
def test_ratios_are_rounded_once_and_half_away_from_zero(spark, pairs):
    rows = [
        (Decimal(thousandths) / 1000, denominator) for thousandths, denominator in pairs
    ]
    df = spark.createDataFrame(rows, "n decimal(25,3), d long")
    for n, d, ratio in df.select("*", rounded_ratio(df.n, df.d, 2)).collect():
        assert ratio == (
            (n / d).quantize(Decimal("0.01"), ROUND_HALF_UP) if d else None
        )


def test_normalize_name_ignores_case_accents_punctuation_and_token_order(spark):
    # These names are fictional.
    expected = {
        "Zoë  d'Ámbra": "AMBRA D ZOE",
        "ÁMBRA, zoë (d)": "AMBRA D ZOE",
        "Йорн 7 b": "7 B ИОРН",
        " - ": "",
        None: "",
    }
    names_df = spark.createDataFrame(zip(expected), "name string")
    assert dict(names_df.select("name", normalize_name("name")).collect()) == expected


def test_strict_parsers_accept_only_valid_dates_and_timezone_aware_timestamps(spark):
    timestamps = [
        "2024-02-29T10:00:00Z",
        "2024-02-29T21:00+11:00",
        "2024-02-29T05:00:00.000-0500",
    ]
    invalid = [
        "2023-02-29",
        "2024-2-9",
        "2024-02-29 ",
        "2024-02-30T10:00:00Z",
        "2024-02-29T10:00:00",
        "now",
        "",
    ]
    df = spark.createDataFrame(
        zip(["2024-02-29", *timestamps, *invalid]), "text string"
    )
    parsed = to_records(
        df.select(
            parse_strict_date(df.text).alias("day"),
            parse_strict_timestamp(df.text).alias("time"),
        )
    )
    expected = (
        [(utc_datetime("2024-02-29").date(), None)]
        + [(None, utc_datetime("2024-02-29 10:00"))] * 3
        + [(None, None)] * len(invalid)
    )
    assert [(row["day"], row["time"]) for row in parsed] == expected
