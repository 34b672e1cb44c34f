SELECT DISTINCT * REPLACE (timezone('UTC', event_timestamp) AS event_timestamp),
       timezone('UTC', event_timestamp)::DATE AS process_date
FROM interaction_events
