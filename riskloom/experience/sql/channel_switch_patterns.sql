-- uses: session_contacts
SELECT process_date, channel AS from_channel, to_channel, count(*) AS move_count,
       count(*) / sum(count(*)) OVER (PARTITION BY process_date, channel) AS share, avg(gap) / 1e6 AS avg_gap_seconds
FROM (
    SELECT *, lead(channel) OVER w AS to_channel,
           epoch_us(lead(event_timestamp) OVER w) - epoch_us(event_timestamp) AS gap
    FROM session_contacts WINDOW w AS (PARTITION BY customer_id, session ORDER BY event_timestamp, event_id)
)
WHERE to_channel IS NOT NULL GROUP BY 1, 2, 3
