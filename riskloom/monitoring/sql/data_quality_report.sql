WITH failures AS (
    SELECT 'transaction_events' AS table_name, count(*) AS total, MAP {
        'customer_id NOT_NULL': count(*) - count(customer_id),
        'transaction_amount RANGE': count(*) FILTER (transaction_amount NOT BETWEEN 0 AND 999999999)
    } AS checks FROM transaction_events
    UNION ALL SELECT 'user_activities', count(*), MAP {
        'user_id NOT_NULL': count(*) - count(user_id),
        'activity_type NOT_NULL': count(*) - count(activity_type),
        'risk_score RANGE': count(*) FILTER (risk_score NOT BETWEEN 0 AND 100)
    } FROM user_activities
    UNION ALL SELECT 'security_incidents', count(*), MAP {
        'incident_id NOT_NULL': count(*) - count(incident_id),
        'severity_level ENUM': count(*) FILTER (severity_level NOT IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL'))
    } FROM security_incidents
    UNION ALL SELECT 'customer_documents', count(*), MAP {
        'customer_id NOT_NULL': count(*) - count(customer_id),
        'document_type NOT_NULL': count(*) - count(document_type),
        'verification_status ENUM':
            count(*) FILTER (verification_status NOT IN ('VERIFIED', 'PENDING', 'REJECTED', 'EXPIRED'))
    } FROM customer_documents
    UNION ALL SELECT 'case_management', count(*), MAP {
        'customer_id NOT_NULL': count(*) - count(customer_id),
        'case_status ENUM': count(*) FILTER (case_status NOT IN ('OPEN', 'UNDER_REVIEW', 'CLOSED', 'ESCALATED'))
    } FROM case_management
    UNION ALL SELECT 'interaction_events', count(*), MAP {
        'customer_id NOT_NULL': count(*) - count(customer_id),
        'channel NOT_NULL': count(*) - count(channel),
        'touchpoint_id NOT_NULL': count(*) - count(touchpoint_id),
        'satisfaction_score RANGE': count(*) FILTER (satisfaction_score NOT BETWEEN 1 AND 10),
        'effort_score RANGE': count(*) FILTER (effort_score NOT BETWEEN 1 AND 7),
        'message_content LENGTH': count(*) FILTER (length(message_content) NOT BETWEEN 1 AND 5000),
        'resolution_status ENUM': count(*) FILTER (resolution_status NOT IN ('RESOLVED', 'PENDING', 'ESCALATED'))
    } FROM interaction_events
    UNION ALL SELECT 'feedback_responses', count(*), MAP {
        'customer_id NOT_NULL': count(*) - count(customer_id),
        'survey_id NOT_NULL': count(*) - count(survey_id),
        'response_value RANGE': count(*) FILTER (response_value NOT BETWEEN 1 AND 10),
        'response_text LENGTH': count(*) FILTER (length(response_text) > 2000)
    } FROM feedback_responses
)
SELECT table_name, split_part(entry.key, ' ', 1) AS column_name, split_part(entry.key, ' ', 2) AS check_type,
       total - entry.value AS passed, entry.value AS failed, passed / nullif(total, 0) AS pass_rate,
       avg(pass_rate) OVER (PARTITION BY table_name) AS table_score
FROM (SELECT table_name, total, unnest(map_entries(checks)) AS entry FROM failures)
