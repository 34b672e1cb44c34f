-- uses: distinct_contacts
SELECT *, count(*) FILTER (opens) OVER (PARTITION BY customer_id ORDER BY event_timestamp, event_id) AS session
FROM (
    SELECT *, event_timestamp > INTERVAL 1800 SECOND
              + lag(event_timestamp) OVER (PARTITION BY customer_id ORDER BY event_timestamp, event_id) AS opens
    FROM distinct_contacts WHERE customer_id IS NOT NULL AND channel IS NOT NULL
)
