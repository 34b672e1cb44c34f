"""Test that subsequent runs pick up updated source rows and repaired feed files."""

import json
from datetime import date, timedelta
from pathlib import Path

import pytest

from riskloom.compliance import profiles, sanctions_list, screening
from riskloom.experience import social
from riskloom.plans.context import JobContext
from riskloom.plans.defaults import AS_OF
from riskloom.plans.intake import unreadable_files
from riskloom.plans.period import Period
from riskloom.security import threat_feed
from riskloom.sources.feeds import parse_feeds
from tests.support import utc_datetime, values, write_tables


def make_payload(payload_id: int, feed: str, day: str, body: object) -> dict:
    return {
        "payload_id": payload_id,
        "feed": feed,
        "received_at": utc_datetime(day),
        "body": json.dumps(body),
    }


def make_feed_payloads(day: str, batch_index: int) -> list[dict]:
    """Build one synthetic payload per feed type."""
    return [
        make_payload(
            3 * batch_index,
            "UN",
            day,
            {"results": [{"name": "Made Up", "listed_on": day}]},
        ),
        make_payload(
            3 * batch_index + 1,
            "FACEBOOK",
            day,
            {"data": [{"created_time": f"{day}T10:00Z"}]},
        ),
        make_payload(
            3 * batch_index + 2,
            "THREAT",
            day,
            {"indicators": [{"indicator_id": day, "first_seen": f"{day}T10:00Z"}]},
        ),
    ]


def test_next_screening_run_picks_up_new_alias_and_profile_updates(spark, tmp_path):
    def run_screening(day: date, aliases: str | None, segment: str) -> JobContext:
        folder = write_tables(
            tmp_path / str(day),
            sanctions_lists=[
                {
                    "list_id": 1,
                    "entity_name": "Listed Name",
                    "list_source": "UN",
                    "aliases": aliases,
                }
            ],
            customer_profiles=[
                {
                    "customer_id": "ann",
                    "customer_name": "Made Up",
                    "customer_segment": segment,
                }
            ],
        )
        context = JobContext(spark, folder, str(tmp_path / "output"))
        screening.run_sanctions_screening(context, day)
        return context

    run_screening(AS_OF, None, "RETAIL")
    read_table = run_screening(
        AS_OF + timedelta(1), "Other;Up, Made", "PRIVATE"
    ).warehouse.read
    assert [
        matches
        for _, matches in values(
            read_table(screening.SCREENING), "process_date", "total_matches"
        )
    ] == [0, 1]
    assert values(
        read_table(profiles.PROFILES), "customer_segment", "sanction_status"
    ) == [("PRIVATE", "HIGH_RISK")]


@pytest.mark.parametrize(
    ("job_id", "run"),
    [
        (sanctions_list.JOB_ID, sanctions_list.run_list_merge),
        (social.INGEST_JOB_ID, social.run_social_ingest),
        (threat_feed.JOB_ID, threat_feed.run_threat_feed_ingest),
    ],
    ids=["sanctions", "social", "threat"],
)
def test_unreadable_file_is_reported_then_ingested_after_repair(
    spark, tmp_path, job_id, run
):
    folder = write_tables(
        tmp_path / "with space", landed_feeds=make_feed_payloads("2024-01-01", 0)
    )
    context = JobContext(spark, folder, str(tmp_path / "output"))
    read_table, (feed_file,) = context.warehouse.read, Path(folder).glob(
        "landed_feeds.parquet/*"
    )
    original_bytes = feed_file.read_bytes()
    # Truncate the file to simulate corruption.
    feed_file.write_bytes(original_bytes[:-20])
    write_tables(Path(folder), landed_feeds=make_feed_payloads("2024-01-02", 1))

    for day in 2, 3:
        assert run(context, Period.of_day(date(2024, 1, day)))["unreadable_files"] == 1
    assert [
        path.rpartition("/")[2]
        for (path,) in values(read_table(unreadable_files(job_id)), "file_path")
    ] == [feed_file.name]

    feed_file.write_bytes(original_bytes)
    assert run(context, Period.of_day(date(2024, 1, 4)))["unreadable_files"] == 0
    assert read_table(unreadable_files(job_id)).isEmpty()
    if run is sanctions_list.run_list_merge:
        assert values(
            read_table(sanctions_list.LISTING_HISTORY), "first.payload_id"
        ) == [(0,)]
        assert values(read_table(sanctions_list.SANCTIONS_LIST), "effective_date") == [
            (date(2024, 1, 2),)
        ]
    else:
        assert (
            read_table(social.MENTIONS).count()
            + read_table(threat_feed.INDICATORS).count()
            == 2
        )


def test_only_threat_feed_requires_records_array(context_of):
    feeds = [*sanctions_list.FEEDS, *social.FEEDS, threat_feed.FEED]
    payloads = [
        make_payload(payload_id, feed.name, "2024-01-01", {})
        for payload_id, feed in enumerate(feeds)
    ]
    source = context_of(
        landed_feeds=[
            *payloads,
            make_payload(9, "OFAC", "2024-01-01", {"entities": "none"}),
        ]
    ).source
    skipped = [
        values(parse_feeds(source.read("landed_feeds"), [feed]).skipped, "payload_id")
        for feed in feeds
    ]
    assert skipped == [[(9,)], [], [], [], [(4,)]]
