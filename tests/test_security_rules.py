"""Boundary tests for the security rules, with hand-computed expected results. Users and incidents are synthetic."""

from datetime import date

from riskloom.security import queries
from tests.support import utc_datetime, values


def make_activity(
    number: int, kind: str, timestamp: str, user: str = "ann", **columns
) -> dict:
    return {
        "activity_id": number,
        "user_id": user,
        "activity_type": kind,
        "event_timestamp": utc_datetime(timestamp),
        **columns,
    }


def test_auth_analytics_deduplicates_logins_and_flags_three_distinct_networks(
    spark, context_of
):
    fields = "user", "auth_result", "risk_score", "ip_address", "device_fingerprint"
    attempts = [
        ("ann", "SUCCESS", 0.0, "10.1.0.1", "a"),
        ("ann", "FAILURE", 100.0, "10.1.9.9", "a"),
        ("ann", "success", None, "10.2.0.1", "A"),
        ("ann", "SUCCESS", 100.5, "10.3.0.1", "b"),
        *(
            ("bob", None, None, address, None)
            for address in ("10.1.0.1", "10.2.0.1", "10")
        ),
    ]
    logins = [
        make_activity(i, "LOGIN", "2024-01-10 12:00", **dict(zip(fields, row)))
        for i, row in enumerate(attempts)
    ]
    folder = context_of(user_activities=[*logins, logins[0]]).source.path
    assert values(queries.auth_analytics_daily(spark, folder)) == [
        (date(2024, 1, 10), "ann", 3, 1, 1, 50.0, 2, False),
        (date(2024, 1, 10), "bob", 3, 0, 0, None, 0, True),
    ]


def test_access_patterns_use_business_hours_30_day_lookback_and_granted_privileges(
    spark, context_of
):
    fields = "resource_id", "session_duration", "access_granted", "privilege_level"
    rows_by_timestamp = {
        "2024-01-01 06:59:59": ("share", 10, True, 1),
        "2024-01-01 07:00:00": ("share", 20, True, 1),
        "2024-01-01 18:59:59": ("share", None, True, 1),
        "2024-01-01 19:00:00": ("share", None, True, 1),
        "2024-01-06 12:00:00": ("vault", None, False, 5),
        "2024-01-31 12:00:00": ("share", None, True, 1),
        "2024-02-06 12:00:00": ("vault", None, True, 2),
        "2024-02-13 12:00:00": ("vault", None, True, 3),
    }
    accesses = [
        make_activity(i, "ACCESS", ts, **dict(zip(fields, rows_by_timestamp[ts])))
        for i, ts in enumerate(rows_by_timestamp)
    ]
    lookups = [{"kind": "RESOURCE", "code": "share", "category": "FILES"}]
    folder = context_of(user_activities=accesses, reference_data=lookups).source.path
    assert sorted(values(queries.access_patterns_daily(spark, folder))) == [
        (date(2024, 1, 1), "ann", "FILES", 4, 15.0, 2, False, False),
        (date(2024, 1, 6), "ann", "OTHER", 1, None, 1, True, False),
        (date(2024, 1, 31), "ann", "FILES", 1, None, 0, False, False),
        (date(2024, 2, 6), "ann", "OTHER", 1, None, 0, True, True),
    ]


def test_threat_intelligence_uses_7_day_lookback_and_counts_new_vectors_once(
    spark, context_of
):
    fields = "incident_id", "severity_level", "threat_vector", "mitigation_status"
    reports = [
        *[("01", "a", "LOW", "mail", "MITIGATED")] * 2,
        ("08", "b", "HIGH", "mail", "MITIGATED"),
        ("08", "b", "CRITICAL", "usb", None),
        ("15", "c", "high", "web", None),
        ("16", "d", "MEDIUM", "web", "OPEN"),
    ]
    incidents = [
        {
            "incident_type": "worm",
            "event_timestamp": utc_datetime(f"2024-01-{day} 12:00"),
            **dict(zip(fields, row)),
        }
        for day, *row in reports
    ]
    lookups = [{"kind": "THREAT", "code": "worm", "category": "MALWARE"}]
    folder = context_of(
        security_incidents=incidents, reference_data=lookups
    ).source.path
    assert sorted(values(queries.threat_intelligence_daily(spark, folder))) == [
        (date(2024, 1, 1), "MALWARE", 1, 2.0, 0, 1, 1.0, None),
        (date(2024, 1, 8), "MALWARE", 2, 9.0, 0, 1, 0.5, 14.0),
        (date(2024, 1, 16), "MALWARE", 1, 5.0, 0, 1, 0.0, None),
    ]


def test_consecutive_failures_reset_at_midnight_and_on_non_failure(
    either_spark, context_of
):
    attempts = [
        *(("10 09:00", "FAILURE", "a") for _ in range(13)),
        ("10 09:00", None, None),
        *(("10 23:59:59", "FAILURE", "b") for _ in range(2)),
        *(("11 00:00", "FAILURE", device) for device in "aAA"),
        ("11 00:01", "failure", "b"),
    ]
    logins = [
        make_activity(
            i,
            "LOGIN",
            f"2024-01-{day_time}",
            auth_result=outcome,
            device_fingerprint=device,
        )
        for i, (day_time, outcome, device) in enumerate(attempts)
    ]
    assert values(
        queries.auth_risk_indicators(
            either_spark, context_of(user_activities=logins[::-1]).source.path
        )
    ) == [
        (date(2024, 1, 10), "ann", 15 / 16, 13, 2),
        (date(2024, 1, 11), "ann", 3 / 4, 3, 1),
    ]


def test_login_volume_is_anomalous_at_three_stddevs_above_active_day_mean(
    spark, context_of
):
    volumes = {
        "at the limit": (1, 2, 3, 5),
        "below": (1, 2, 3, 4),
        "steady before": (2, 2, 2, 9),
    }
    days = "01", "05", "06", "20"
    attempts = [
        (day, user)
        for user in volumes
        for day, count in zip(days, volumes[user])
        for _ in range(count)
    ]
    logins = [
        make_activity(i, "LOGIN", f"2024-01-{day}", user)
        for i, (day, user) in enumerate(attempts)
    ]
    anomalies_df = queries.auth_volume_anomalies(
        spark, context_of(user_activities=logins).source.path
    )
    assert values(
        anomalies_df.filter("process_date = '2024-01-20'").drop("process_date")
    ) == [
        ("at the limit", 5, 3, 2.0, 3.0, True),
        ("below", 4, 3, 2.0, 2.0, False),
        ("steady before", 9, 3, 2.0, None, False),
    ]


def test_behavior_profiles_apply_deviation_thresholds_at_50_60_and_80(
    spark, context_of
):
    anomaly_counts_by_user = {
        "a": (5, 4),
        "b": (5, 5),
        "c": (6, 5),
        "d": (6, 6),
        "e": (5, 10),
        "f": (10, 6),
    }
    attempts = [("01 09:00", user, "home") for user in anomaly_counts_by_user] + [
        (
            "08 03:00" if i < unusual_hour_count else "08 09:59",
            user,
            "away" if i < unusual_location_count else "home",
        )
        for user, (
            unusual_hour_count,
            unusual_location_count,
        ) in anomaly_counts_by_user.items()
        for i in range(10)
    ]
    logins = [
        make_activity(i, "LOGIN", f"2024-01-{day_time}", user, location=location)
        for i, (day_time, user, location) in enumerate(attempts)
    ]
    profiles_df = queries.behavior_profiles_daily(
        spark, context_of(user_activities=logins).source.path
    )
    columns = (
        "user_id",
        "deviation_score",
        "risk_category",
        "behavior_change_flag",
        "anomaly_indicators",
    )
    assert values(profiles_df.filter("baseline_date = '2024-01-08'"), *columns) == [
        ("a", 45, "LOW", False, ()),
        ("b", 50, "MEDIUM", False, ()),
        ("c", 55, "MEDIUM", False, ("UNUSUAL_HOURS",)),
        ("d", 60, "MEDIUM", True, ("UNUSUAL_HOURS", "UNUSUAL_LOCATION")),
        ("e", 75, "MEDIUM", True, ("UNUSUAL_LOCATION",)),
        ("f", 80, "HIGH", True, ("UNUSUAL_HOURS", "UNUSUAL_LOCATION")),
    ]
