WITH times AS (
    SELECT 'transaction_events' AS source_name, transaction_timestamp AS instant FROM transaction_events
    UNION ALL SELECT 'pattern_insights', insight_timestamp FROM pattern_insights
    UNION ALL SELECT 'user_activities', event_timestamp FROM user_activities
    UNION ALL SELECT 'security_incidents', event_timestamp FROM security_incidents
    UNION ALL SELECT 'interaction_events', event_timestamp FROM interaction_events
    UNION ALL SELECT 'feedback_responses', submission_date FROM feedback_responses
    UNION ALL SELECT 'landed_feeds', received_at FROM landed_feeds
), limits(source_name, seconds) AS (
    VALUES ('transaction_events', 300), ('pattern_insights', 300), ('user_activities', 86400),
           ('security_incidents', 86400), ('interaction_events', 86400), ('feedback_responses', 86400),
           ('landed_feeds', 86400)
)
SELECT source_name, count(utc) AS row_count, count(*) FILTER (utc::DATE = '2024-02-11') AS last_day_rows,
       max(utc) FILTER (utc <= '2024-02-12') AS newest_event,
       (epoch_us(TIMESTAMP '2024-02-12') - epoch_us(newest_event)) // 1000000 AS lag_seconds,
       lag_seconds IS NULL OR lag_seconds > seconds AS is_stale
FROM limits LEFT JOIN (SELECT source_name, timezone('UTC', instant) AS utc FROM times) USING (source_name)
GROUP BY source_name, seconds
