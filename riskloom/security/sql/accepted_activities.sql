-- uses: distinct_activities
SELECT user_id, process_date, hour(event_timestamp)::INT AS hour, location
FROM distinct_activities WHERE user_id IS NOT NULL AND activity_type IS NOT NULL
