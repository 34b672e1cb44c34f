"""Explicit schemas for the input tables. Schema inference is not used."""

from functools import cache

from pyspark.sql.types import StructType

SCHEMAS = {
    "transaction_events": """
        transaction_id string NOT NULL, customer_id string, account_id string NOT NULL,
        transaction_amount decimal(15,2) NOT NULL, transaction_timestamp timestamp NOT NULL,
        merchant_id string, merchant_category string, transaction_type string NOT NULL, channel string NOT NULL,
        location_country string, location_city string, currency string,
        counterparty_id string, counterparty_name string, risk_indicators array<string>,
        created_timestamp timestamp NOT NULL, process_flag string NOT NULL, processed_timestamp timestamp,
        is_fraud boolean""",
    "pattern_insights": """
        insight_id string NOT NULL, customer_id string NOT NULL, insight_timestamp timestamp NOT NULL,
        pattern_detected string NOT NULL, fraud_probability double NOT NULL, recommended_action string NOT NULL""",
    "customer_profiles": """
        customer_id string NOT NULL, customer_name string, entity_type string, home_country string,
        customer_segment string, customer_since date, last_kyc_update date, risk_rating string,
        sanction_status string, identity_score int, address_verified boolean, income_verified boolean,
        source_of_funds_verified boolean, pep_check_status string""",
    "customer_documents": """
        document_id bigint NOT NULL, customer_id string, document_type string, verification_status string,
        expiry_date date, verification_date date, verification_method string, risk_flags array<string>""",
    "sanctions_lists": """
        list_id bigint NOT NULL, entity_name string NOT NULL, entity_type string, aliases string,
        jurisdiction string, sanction_type string, effective_date date, list_source string NOT NULL,
        confidence_score double""",
    "case_management": """
        case_id bigint NOT NULL, customer_id string, case_type string, case_status string, assigned_analyst string,
        priority_level string, created_date date, last_activity_date date,
        flags array<struct<flag_id: string, transaction_id: string, suspicious_indicator: string, flag_date: date,
                           investigation_status: string, analyst_notes: string, escalation_level: int>>""",
    "user_activities": """
        activity_id bigint NOT NULL, user_id string, session_id string, activity_type string,
        event_timestamp timestamp NOT NULL, ip_address string, device_fingerprint string, location string,
        application_used string, auth_method string, auth_result string, risk_score double, resource_id string,
        access_type string, session_duration int, access_granted boolean, privilege_level int,
        transaction_amount decimal(15,2)""",
    "security_incidents": """
        incident_id string, incident_type string, severity_level string, event_timestamp timestamp NOT NULL,
        affected_systems array<string>, threat_vector string, mitigation_status string, impact_score double,
        source_ip string""",
    "interaction_events": """
        event_id bigint NOT NULL, customer_id string, session_id string, sequence_number int,
        event_timestamp timestamp NOT NULL, channel string, interaction_type string, touchpoint_id string,
        touchpoint_type string, outcome string, effort_score int, duration int, resolution_status string,
        satisfaction_score int, agent_id string, message_content string""",
    "feedback_responses": """
        response_id bigint NOT NULL, customer_id string, survey_id string, question_id string, response_value int,
        response_text string, submission_date timestamp NOT NULL, channel_source string""",
    "landed_feeds": "payload_id bigint NOT NULL, feed string NOT NULL, received_at timestamp NOT NULL, body string",
    "verification_verdicts": """
        verdict_id bigint NOT NULL, service string NOT NULL, customer_id string, document_id bigint,
        received_at timestamp NOT NULL, outcome string, verification_date date, expiry_date date, identity_score int,
        address_verified boolean, income_verified boolean, source_of_funds_verified boolean""",
    "reference_data": """
        code string NOT NULL, kind string NOT NULL, category string, polarity int, emotion string,
        cost_per_interaction decimal(15,2), effectiveness_rating double, active_period_start date,
        active_period_end date, response_target int""",
}


@cache
def schema_of(table: str) -> StructType:
    return StructType.fromDDL(SCHEMAS[table])


def required_columns(table: str) -> list[str]:
    """Return the NOT NULL columns. File readers do not enforce nullability, so jobs validate it."""
    return [field.name for field in schema_of(table) if not field.nullable]
