-- uses: distinct_contacts, social_mentions_ingest, customer_interactions_daily
WITH items(source_name, source_id, item_index, customer_id, channel, event_timestamp, score, feedback_text) AS (
    SELECT 'SURVEY', response_id, 0, customer_id, channel_source, timezone('UTC', submission_date), response_value,
           response_text
    FROM feedback_responses
    UNION ALL SELECT 'CONTACT', event_id, 0, customer_id, channel, event_timestamp, satisfaction_score, message_content
    FROM distinct_contacts WHERE message_content IS NOT NULL
    UNION ALL SELECT 'SOCIAL', payload_id, post_index, NULL, platform, post_timestamp, NULL, content
    FROM social_mentions_ingest
)
SELECT items.*, total_interactions, preferred_channel
FROM items LEFT JOIN customer_interactions_daily d
  ON d.customer_id = items.customer_id AND process_date = event_timestamp::DATE
