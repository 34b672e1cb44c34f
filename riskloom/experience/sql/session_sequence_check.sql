-- uses: distinct_contacts
SELECT session_id, count(*) AS event_count, count(*) - count(number) AS null_numbers,
       count(number) - count(DISTINCT number) AS repeated_numbers,
       greatest(max(number), 0) - count(DISTINCT number) FILTER (number > 0) AS missing_numbers,
       count(number) FILTER (event_timestamp < preceding_time) AS time_reversals,
       list(coalesce(number, 0) ORDER BY number) = range(1, count(*) + 1) AS is_valid
FROM (
    SELECT *, sequence_number AS number, lag(event_timestamp) OVER (
        PARTITION BY session_id ORDER BY sequence_number NULLS LAST, event_timestamp) AS preceding_time
    FROM distinct_contacts WHERE session_id IS NOT NULL
)
GROUP BY 1
