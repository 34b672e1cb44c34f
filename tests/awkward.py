"""Small synthetic input tables in which nearly every value is an edge case.

Values are sampled from short lists of boundary values, and timestamps from a coarse grid with up to one microsecond
of jitter, so ties, nulls, duplicates and exact window boundaries occur frequently.
"""

import json
import random
from collections.abc import Callable
from datetime import date, datetime, timedelta
from decimal import Decimal

from tests.support import utc_datetime

DAYS = [
    "01-01",
    "01-07",
    "01-08",
    "01-09",
    "01-11",
    "01-14",
    "01-15",
    "01-22",
    "01-23",
    "01-28",
    "01-29",
    "02-07",
]
TIMES = ["00:00", "00:05", "00:30", "05:00", "07:00", "18:30", "19:00", "23:55"]
CUSTOMERS = ["busy"] * 8 + [
    "ann",
    "ann",
    "bob",
    "bob",
    "Bob",
    "çem",
    "dee",
    "eli",
    "fay",
    "unlisted",
    "",
    None,
]
COUNTRIES = ["XA", "XA", "XB", "XR", "xa", None]
ADDRESSES = ["10.1.1.1"] * 3 + [
    "10.1.2.2",
    "10.2.1.1",
    "11.1.1.1",
    "10.1",
    "localhost",
    None,
]
NAMES = [
    *[
        "Korvan Teldrimus",
        "TELDRIMUS, Kórvan",
        "Korvan Teldrimas",
        "Korvon Teldrimas",
        "Korvon Taldrimas",
    ],
    *[
        "Mirabel Ostrowick Ltd",
        "Mirabel Ostrovick Ltd",
        "Mirabél  Ostrowick-Ltd.",
        "Mirabel Ostrowickson Ltd",
    ],
    *[
        "Борвин Талескоев",
        "Борвин Талескаев",
        "Jo Li 7",
        "Jo Lu 7",
        "Quenby Harfold",
        " - ",
        "",
    ],
]
WORDS = [
    "good",
    "GOOD!",
    "bad",
    "not",
    "never,",
    "the",
    "fee",
    "card",
    "café",
    "Café",
    "lovely",
    "цена",
    "42",
    "🙂",
    "",
]


class _RandomDataGenerator(random.Random):
    def time(self) -> datetime:
        day = self.choice(
            [f"2024-{day}" for day in DAYS] * 5
            + ["1969-12-31", "2024-02-11", "2024-02-13"]
        )
        return utc_datetime(f"{day} {self.choice(TIMES)}") + timedelta(
            microseconds=self.choice([0, 0, 0, 1, -1])
        )

    def day(self) -> date | None:
        offset = self.choice(
            [
                None,
                -366,
                -365,
                -61,
                -60,
                -53,
                -52,
                -45,
                -44,
                -39,
                -38,
                -32,
                -31,
                -30,
                -7,
                0,
                30,
                31,
            ]
        )
        return None if offset is None else date(2024, 2, 12) + timedelta(offset)

    def text(self) -> str | None:
        edge_cases = [
            None,
            None,
            None,
            "",
            "bad " * 500,
            "é" * 2001,
            "good " * 1000,
            "x" * 5001,
        ]
        return (
            self.choice(edge_cases)
            if self.random() < 0.15
            else " ".join(self.choices(WORDS, k=self.randint(1, 9)))
        )

    def row(self, **columns: list | Callable) -> dict:
        return {
            name: pool() if callable(pool) else self.choice(pool)
            for name, pool in columns.items()
        }

    def table(
        self, key_column: str, key_values, **columns: list | Callable
    ) -> list[dict]:
        return [
            {key_column: key_value, **self.row(**columns)} for key_value in key_values
        ]

    def redelivered(self, rows: list[dict]) -> list[dict]:
        """Simulate at-least-once delivery: duplicate 10% of the rows, repeat the first one many times, and shuffle."""
        delivered = rows + self.sample(rows, len(rows) // 10) + rows[:1] * 30
        return self.sample(delivered, len(delivered))


def _generate_transactions(rng: _RandomDataGenerator) -> list[dict]:
    amounts = "0 -5.25 12.34 999.99 1000 3000 4999.99 5000 7500.01 9999.99 10000 999999999 999999999.01"
    rows = rng.table(
        "transaction_id",
        (f"t{i}" for i in range(900)),
        customer_id=CUSTOMERS,
        account_id=["account"],
        transaction_amount=[Decimal(amount) for amount in amounts.split()],
        transaction_timestamp=rng.time,
        merchant_id=["m1", "m1", "m2", "m3", "m4", "m5", "M1", None, None],
        merchant_category=["CASINO", "GROCER", "XR", None],
        transaction_type=[
            "TRANSFER_IN",
            "TRANSFER_IN",
            "TRANSFER_OUT",
            "TRANSFER_OUT",
            "PURCHASE",
            "transfer_in",
        ],
        channel=["WEB", "POS", "a/b=c", "007", ""],
        location_country=COUNTRIES,
        currency=["AUD"] * 8 + ["aud", None],
        counterparty_id=[*"abcdefg", None],
        counterparty_name=[*NAMES, None, None],
        process_flag=["PENDING", "PROCESSED", "pending"],
        processed_timestamp=[None, utc_datetime("2024-01-02")],
        is_fraud=[True] + [False] * 12 + [None] * 3,
    )
    for i, row in enumerate(rows[1:101]):
        row["customer_id"] = f"rare{i % 21}"
        if i < 62:
            # Groups sharing a merchant and timestamp: two of 21 customers reach the crowd threshold, one of 20 doesn't.
            row.update(
                merchant_id=f"hall{i // 21}",
                transaction_timestamp=utc_datetime("2024-01-08 12:00"),
            )
        elif i < 66:
            row.update(
                merchant_id="kiosk",
                transaction_timestamp=utc_datetime("2024-01-08 13:00"),
            )
    for row in rows:
        delay = rng.choice([0, 0, 0, 0, -2, 45, 45.000001, 300, 300.000001, 90_000])
        row["created_timestamp"] = row["transaction_timestamp"] + timedelta(
            seconds=delay
        )
    return rng.redelivered(rows)


def _generate_activities(rng: _RandomDataGenerator) -> list[dict]:
    return rng.table(
        "activity_id",
        range(700),
        user_id=CUSTOMERS + ["seldom"],
        activity_type=["LOGIN"] * 4 + ["ACCESS"] * 3 + ["PAYMENT", "login", None],
        event_timestamp=rng.time,
        ip_address=ADDRESSES,
        device_fingerprint=["d1", "d2", "D1", "d3", None],
        location=[*"pqrstuv", "É", None],
        auth_result=["FAILURE"] * 4 + ["SUCCESS", "LOCKED", None],
        risk_score=[0.0, 12.5, 12.5, 50.0, 100.0, None, None, 100.5, float("nan")],
        resource_id=["r1", "r2", "r3", "r4", None],
        session_duration=[0, 7, 2**31 - 1, None],
        access_granted=[True, True, False, None],
        privilege_level=[*range(-1, 12), None],
    )


def _generate_interactions(rng: _RandomDataGenerator) -> list[dict]:
    rows = rng.table(
        "event_id",
        range(800),
        customer_id=CUSTOMERS,
        session_id=["long"] * 30 + [f"s{i}" for i in range(70)] + [None],
        sequence_number=[1, 1, 1, 2, 2, 3, 4, 5, 6, 7, 8, 9, 0, -3, 2**31 - 1, None],
        event_timestamp=rng.time,
        channel=["WEB", "WEB", "PHONE", "PHONE", "web", "UNKNOWN", None],
        touchpoint_id=["tp"] * 12 + [None],
        touchpoint_type=[
            "START",
            "START",
            "FORM",
            "FORM",
            "PAY",
            "A, B",
            "A > B",
            "",
            None,
        ],
        outcome=["CONTINUE", "FAILED", "GOAL", "GOAL", "GOAL", None],
        effort_score=[1, 1, 2, 4, 4, 5, 7, None, None, 8],
        duration=[0, 30, 2**31 - 1, None],
        resolution_status=[
            "RESOLVED",
            "RESOLVED",
            "PENDING",
            "ESCALATED",
            None,
            None,
            "resolved",
        ],
        satisfaction_score=[1, 5, 5, 10, None, None, 11],
        message_content=rng.text,
    )
    return rng.redelivered(rows)


def _generate_payloads(rng: _RandomDataGenerator) -> list[dict]:
    times = [
        "2024-01-08T00:00:00Z",
        "2024-01-08T11:00:00+11:00",
        "2024-01-14T23:30:00-05:00",
        "2024-01-22T07:00:00Z",
    ]
    times = times * 6 + ["2024-02-31T00:00:00Z", None]
    dates = ["2024-02-04", "2024-02-05", "2023-12-31"] * 8 + [
        "2024-2-5",
        "2024-02-30",
        None,
    ]
    names = NAMES[::3] + ["Newly Listed"]
    texts = ["good fee", "not good", "bad bad card", "", "x" * 5001]
    feed_specs = {
        "OFAC": (
            "entities",
            {
                "name": names,
                "type": ["ENTITY", "VESSEL"],
                "date": dates,
                "sanction_type": [*"AB"],
            },
        ),
        "UN": ("results", {"name": names * 3 + [None], "listed_on": dates}),
        "TWITTER": (
            "data",
            {
                "text": texts * 4 + [None],
                "created_at": times,
                "username": ["kim", "unknown", None],
                "public_metrics": [
                    {"like_count": 3, "reply_count": 1},
                    {"reply_count": 2},
                    None,
                ],
            },
        ),
        "FACEBOOK": (
            "data",
            {
                "message": [*texts, None],
                "created_time": times,
                "likes": [{"summary": {"total_count": 9}}, {}, None],
            },
        ),
        "THREAT": (
            "indicators",
            {
                "indicator_id": [f"i{i}" for i in range(25)] + [None],
                "ip_address": ADDRESSES,
                "threat_category": ["MALWARE", "OTHER", None],
                "confidence_score": [0, 79.5, 80, 80, 100, 101, None],
                "first_seen": times,
            },
        ),
    }
    rows = rng.table("payload_id", range(150), feed=[*feed_specs], received_at=rng.time)
    for row in rows:
        array_key, fields = feed_specs[row["feed"]]
        entries = [rng.row(**fields) for _ in range(rng.randint(0, 4))]
        entries += rng.choice([[]] * 20 + [[None], [7]])
        body = json.dumps({array_key: entries}, indent=rng.choice([None, 1]))
        malformed_bodies = [
            body[:-1],
            body + " junk",
            body.replace('"', "'"),
            f"[{body}]",
            "{}",
            "<html>",
            "",
            None,
        ]
        row["body"] = rng.choice(malformed_bodies) if rng.random() < 0.25 else body
    return rows


def _generate_lookups() -> list[dict]:
    def make_lookups(kind: str, *codes: str, **columns) -> list[dict]:
        return [{"kind": kind, "code": code, **columns} for code in codes]

    def make_survey(
        code: str,
        category: str | None,
        start: date | None,
        end: date | None,
        target: int | None,
    ) -> list[dict]:
        period = {"active_period_start": start, "active_period_end": end}
        return make_lookups(
            "SURVEY", code, category=category, response_target=target, **period
        )

    return [
        *make_lookups("WORD", "good", "lovely", polarity=1, emotion="JOY"),
        *make_lookups("WORD", "bad", polarity=-1, emotion="ANGER"),
        *make_lookups("WORD", "never", polarity=-2),
        *make_lookups("WORD", "fee", "цена", category="FEES"),
        *make_lookups("WORD", "card", category="CARDS", polarity=0),
        *make_lookups("WORD", "café", category="BRANCH", emotion="CALM"),
        *make_lookups("NEGATOR", "not", "never"),
        *make_lookups("STOPWORD", "the", "not"),
        *make_lookups("CURRENCY", "AUD"),
        *make_lookups("RISK_COUNTRY", "XR"),
        *make_lookups("RISK_MERCHANT", "CASINO"),
        *make_lookups("RESOURCE", "r1", category="PAYMENTS"),
        *make_lookups("RESOURCE", "r2", category="ADMIN"),
        *make_lookups("RESOURCE", "r3"),
        *make_lookups("THREAT", "VIRUS", category="MALWARE"),
        *make_lookups(
            "CHANNEL",
            "WEB",
            category="DIGITAL",
            cost_per_interaction=Decimal("0.15"),
            effectiveness_rating=4.5,
        ),
        *make_survey("sv1", "NPS", date(2023, 6, 1), date(2024, 1, 14), 70),
        *make_survey("sv2", "CSAT", date(2024, 1, 14), date(9999, 12, 31), 0),
        *make_survey("sv3", None, date(2024, 1, 29), date(2024, 1, 29), 3),
        *make_survey("sv4", "NPS", date(2025, 1, 1), date(2023, 1, 1), 5),
        *make_survey("sv5", "NPS", None, None, None),
    ]


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict]]:
    rng = _RandomDataGenerator(seed)
    verified_values = [True, True, True, False, None]
    customer_ids = sorted({*CUSTOMERS} - {None, "unlisted"}) + [
        f"rare{i}" for i in range(40)
    ]

    def make_flag() -> dict | None:
        statuses = ["UNDER_REVIEW", "FALSE_POSITIVE", "CLOSED", None]
        columns = {
            "investigation_status": statuses,
            "escalation_level": [2, 3, 5, None],
            "flag_date": rng.day,
        }
        return rng.choice(
            [
                None,
                *[rng.row(transaction_id=["t0", "t1", "t2", "gone", None], **columns)]
                * 9,
            ]
        )

    insights = rng.table(
        "insight_id",
        (f"i{i}" for i in range(250)),
        customer_id=[customer for customer in CUSTOMERS if customer is not None]
        + ["rare1", "nobody"],
        insight_timestamp=rng.time,
        pattern_detected=["BURST"] * 30 + ["JUMP"] * 10 + [f"ODD{i}" for i in range(4)],
        fraud_probability=[
            0.0,
            0.1,
            0.25,
            0.5,
            0.5,
            0.799,
            0.8,
            1.0,
            -0.1,
            1.1,
            float("nan"),
        ],
        recommended_action=["ALLOW"],
    )
    incidents = rng.table(
        "incident_id",
        [f"n{i % 90}" for i in range(100)] + [None],
        incident_type=["VIRUS", "VIRUS", "SPAM", None],
        severity_level=[
            "LOW",
            "MEDIUM",
            "HIGH",
            "HIGH",
            "CRITICAL",
            "CRITICAL",
            "high",
            None,
        ],
        event_timestamp=rng.time,
        affected_systems=[[], ["a"], [None], None],
        threat_vector=[*"abcdefghijkl", None],
        mitigation_status=["MITIGATED", "OPEN", None],
        source_ip=ADDRESSES,
    )
    incidents += [
        {**incident, "affected_systems": ["other"]} for incident in incidents[:5]
    ]
    return {
        "transaction_events": _generate_transactions(rng),
        "pattern_insights": rng.redelivered(insights),
        "user_activities": rng.redelivered(_generate_activities(rng)),
        "security_incidents": rng.redelivered(incidents),
        "interaction_events": _generate_interactions(rng),
        "landed_feeds": _generate_payloads(rng),
        "reference_data": _generate_lookups(),
        "customer_profiles": rng.table(
            "customer_id",
            customer_ids,
            customer_name=NAMES + NAMES[3:4] * 8 + [None],
            home_country=COUNTRIES,
            customer_segment=["RETAIL", "RETAIL", "UNKNOWN", None],
            customer_since=rng.day,
            last_kyc_update=rng.day,
            risk_rating=["LOW", "LOW", "HIGH", "high", None],
            sanction_status=["HIGH_RISK", None],
            identity_score=[-5, 20, 21, 40, 41, 95, 100, 130, None],
            address_verified=verified_values,
            income_verified=verified_values,
            source_of_funds_verified=verified_values,
            pep_check_status=["CLEAR", "PENDING", "HIT", None],
        ),
        "customer_documents": rng.table(
            "document_id",
            range(90),
            customer_id=customer_ids + CUSTOMERS,
            document_type=["PASSPORT"] * 9 + [None],
            verification_status=["VERIFIED"] * 6
            + ["PENDING", "PENDING", "REJECTED", "EXPIRED", "verified", None],
            expiry_date=[
                None,
                date(2024, 3, 13),
                date(2024, 3, 14),
                date(2030, 1, 1),
                date(2023, 12, 14),
            ],
            verification_date=rng.day,
        ),
        "sanctions_lists": [
            {
                "list_id": list_id,
                "entity_name": name,
                "list_source": source,
                **rng.row(
                    aliases=[None, "", " Jo Li 7 ;", f"{NAMES[2]};;{NAMES[6]}"],
                    jurisdiction=COUNTRIES,
                ),
                "effective_date": rng.day(),
            }
            for list_id, (name, source) in enumerate(
                (NAMES[i], feed) for i in (0, 5, 9, 14) for feed in ("OFAC", "UN")
            )
        ],
        "case_management": rng.table(
            "case_id",
            range(2**62, 2**62 + 80),
            customer_id=CUSTOMERS + customer_ids[-8:],
            case_type=["AML", "AML", "SANCTIONS", "FRAUD", "KYC", "ALL", None],
            case_status=[
                "OPEN",
                "UNDER_REVIEW",
                "UNDER_REVIEW",
                "ESCALATED",
                "CLOSED",
                "open",
                None,
            ],
            priority_level=["HIGH", "HIGH", "LOW", None],
            created_date=rng.day,
            last_activity_date=rng.day,
            flags=lambda: rng.choice(
                [None, [], [make_flag()], [make_flag() for _ in range(6)]]
            ),
        ),
        "verification_verdicts": rng.table(
            "verdict_id",
            range(1500),
            service=["DOCUMENT", "DOCUMENT", "IDENTITY", "PEP", "pep"],
            customer_id=CUSTOMERS + customer_ids,
            document_id=[*range(120), None],
            received_at=[
                utc_datetime("2024-02-01"),
                utc_datetime("2024-02-11 23:59:59"),
                utc_datetime("2024-02-12"),
            ],
            outcome=[
                "VERIFIED",
                "REJECTED",
                "CHECKED",
                "CLEAR",
                "HIT",
                "ERROR",
                "TIMEOUT",
                "hit",
                " CLEAR",
                None,
            ],
            verification_date=rng.day,
            expiry_date=rng.day,
            identity_score=[0, 100, 101, None],
        ),
        "feedback_responses": rng.table(
            "response_id",
            range(600),
            customer_id=CUSTOMERS,
            survey_id=["sv1"] * 6 + ["sv2", "sv3", "gone", None],
            response_value=[1, 6, 7, 8, 9, 9, 10, 10, None, 0, 11],
            response_text=rng.text,
            submission_date=rng.time,
            channel_source=["WEB", None],
        ),
    }
