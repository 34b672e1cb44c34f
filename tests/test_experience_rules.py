"""Boundary tests for interaction, session and journey rules, with hand-computed results. Customers are fictional."""

from datetime import date
from decimal import Decimal

import pytest

from riskloom.experience import queries
from tests.support import utc_datetime, values

PROCESS_DATE = date(2024, 1, 10)


@pytest.fixture
def folder_of(context_of):
    """Return a factory that writes events with sequential IDs to an input directory, duplicating the first event."""

    def write_events(events: list[dict], **tables) -> str:
        rows = [
            {"event_id": event_id, **event} for event_id, event in enumerate(events)
        ]
        return context_of(
            interaction_events=[*rows[::-1], rows[0]], **tables
        ).source.path

    return write_events


def make_interaction(
    event_time: str, customer: str | None = "ann", channel: str = "WEB", **columns
) -> dict:
    return {
        "event_timestamp": utc_datetime(f"2024-{event_time}"),
        "customer_id": customer,
        "channel": channel,
        **columns,
    }


def make_journey(
    session_id: str, day: str, touchpoints: str, outcome: str | None = None
) -> list[dict]:
    """Build one event per character of `touchpoints`, a minute apart, with `outcome` set on the last event."""
    steps = [
        make_interaction(
            f"{day} 10:{position:02}",
            session_id=session_id,
            sequence_number=position,
            touchpoint_type=touchpoint,
        )
        for position, touchpoint in enumerate(touchpoints, 1)
    ]
    steps[-1]["outcome"] = outcome
    return [{**step, "touchpoint_id": "page"} for step in steps]


def test_satisfaction_trend_compares_against_previous_seven_days(spark, folder_of):
    scores = {
        "up": {"01-02": 10, "01-03": 4, "01-10": 5},
        "down": {"01-09": 6, "01-10": 5},
        "level": {"01-08": 1, "01-09": 9, "01-10": 5},
        "too long ago": {"01-02": 1, "01-10": 5},
        "rejected before": {"01-09": 11, "01-10": 5},
        "silent": {"01-09": 9, "01-10": None},
    }
    events = [
        make_interaction(day, customer, satisfaction_score=score)
        for customer in scores
        for day, score in scores[customer].items()
    ]
    daily_df = queries.customer_interactions_daily(spark, folder_of(events))
    trends = dict(
        values(
            daily_df.filter(daily_df.process_date == PROCESS_DATE),
            "customer_id",
            "satisfaction_trend",
        )
    )
    assert trends == dict.fromkeys(scores, "STABLE") | {
        "up": "IMPROVING",
        "down": "DECLINING",
    }


def test_channel_cost_uses_exact_code_match_and_valid_interactions(spark, folder_of):
    events = [
        make_interaction("01-10", resolution_status="RESOLVED", satisfaction_score=10),
        make_interaction(
            "01-10", "bob", resolution_status="ESCALATED", satisfaction_score=1
        ),
        make_interaction("01-10", channel="web"),
        make_interaction("01-10", resolution_status="resolved"),
        make_interaction("01-10", satisfaction_score=0),
        make_interaction("01-10", None),
    ]
    web_channel = {
        "kind": "CHANNEL",
        "code": "WEB",
        "category": "DIGITAL",
        "cost_per_interaction": Decimal("0.35"),
    }
    assert values(
        queries.channel_performance(
            spark, folder_of(events, reference_data=[web_channel])
        )
    ) == [
        (PROCESS_DATE, "WEB", 2, 2, 0.5, 5.5, "DIGITAL", None, Decimal("0.70")),
        (PROCESS_DATE, "web", 1, 1, 0.0, None, None, None, None),
    ]


def test_valid_session_requires_consecutive_sequence_from_one_regardless_of_timestamps(
    spark, folder_of
):
    sequences_in_time_order = {
        "backwards": [3, 2, 1],
        "gaps": [2, 5],
        "negative": [-1, 0],
        "repeats": [1, 1, 3],
        "unnumbered": [1, None],
        None: [1],
    }
    events = [
        make_interaction(
            f"01-10 10:0{minute}",
            session_id=session_id,
            sequence_number=sequence_number,
        )
        for session_id, sequence in sequences_in_time_order.items()
        for minute, sequence_number in enumerate(sequence)
    ]
    assert values(queries.session_sequence_check(spark, folder_of(events))) == [
        ("backwards", 3, 0, 0, 0, 2, True),
        ("gaps", 2, 0, 0, 3, 0, False),
        ("negative", 2, 0, 0, 0, 0, False),
        ("repeats", 3, 0, 1, 1, 0, False),
        ("unnumbered", 2, 1, 0, 0, 0, False),
    ]


def test_next_best_step_excludes_self_loops_and_funnel_counts_distinct_journeys(
    spark, folder_of
):
    journeys = [("AAAC", "GOAL"), ("AD", "GOAL"), ("AB", None), ("ABAB", None)]
    input_dir = folder_of(
        [
            step
            for i, journey in enumerate(journeys)
            for step in make_journey(f"s{i}", "01-10", *journey)
        ]
    )
    assert values(queries.journey_transitions(spark, input_dir)) == [
        ("A", "A", "A", 2, 2, 2 / 7, False),
        ("A", "A", "B", 3, 0, 3 / 7, False),
        ("A", "A", "C", 1, 1, 1 / 7, True),
        ("A", "A", "D", 1, 1, 1 / 7, False),
        ("A", "B", "A", 1, 0, 1.0, False),
    ]
    assert values(queries.journey_funnel_dropoff(spark, input_dir)) == [
        (PROCESS_DATE, "A", "A", 4, 1.0, 0, 0.0),
        (PROCESS_DATE, "A", "B", 2, 0.5, 2, 1.0),
        (PROCESS_DATE, "A", "C", 1, 0.25, 0, 0.0),
        (PROCESS_DATE, "A", "D", 1, 0.25, 0, 0.0),
    ]


def test_top_paths_use_thirty_day_rolling_window(spark, folder_of):
    journeys = [
        ("01-01", "AC", "GOAL"),
        ("01-01", "AC"),
        ("01-30", "AD"),
        ("01-31", "AB", "GOAL"),
    ]
    input_dir = folder_of(
        [
            step
            for i, journey in enumerate(journeys)
            for step in make_journey(f"s{i}", *journey)
        ]
    )
    assert values(queries.journey_top_paths(spark, input_dir)) == [
        (date(2024, 1, 1), "A", 1, "A > C", 2, 0.5),
        (date(2024, 1, 30), "A", 1, "A > C", 2, 0.5),
        (date(2024, 1, 30), "A", 2, "A > D", 1, 0.0),
        (date(2024, 1, 31), "A", 1, "A > B", 1, 1.0),
        (date(2024, 1, 31), "A", 2, "A > D", 1, 0.0),
    ]


def test_friction_starts_at_effort_five_and_success_probability_uses_prior_days(
    spark, folder_of
):
    overrides = [
        {"effort_score": 4},
        {"effort_score": 5},
        {"effort_score": 8},
        {"outcome": "FAILED"},
        {"effort_score": 7},
    ]
    high_effort_events = [
        step | override
        for step, override in zip(make_journey("laboured", "01-10", "ABXCB"), overrides)
    ]
    prior_events = [
        *make_journey("done", "01-09", "ABC", "GOAL"),
        *make_journey("elsewhere", "01-09", "AD"),
    ]
    journeys_df = queries.journey_mapping_daily(
        spark, folder_of(prior_events + high_effort_events)
    )
    columns = (
        "session_id",
        "journey_duration",
        "completion_status",
        "friction_points",
        "success_probability",
    )
    assert values(journeys_df, *columns) == [
        ("done", 120, "COMPLETED", None, 0.5),
        ("elsewhere", 60, "ABANDONED", None, 0.5),
        ("laboured", 240, "ABANDONED", "B, C, B", 2 / 3),
    ]
