-- uses: session_contacts
SELECT customer_id, min(event_timestamp) AS session_start, max(event_timestamp) AS session_end,
       count(*) AS event_count, count(DISTINCT channel) AS channel_count,
       first(channel ORDER BY event_timestamp, event_id) AS first_channel,
       last(channel ORDER BY event_timestamp, event_id) AS last_channel
FROM session_contacts GROUP BY customer_id, session
