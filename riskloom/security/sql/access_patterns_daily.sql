-- uses: distinct_activities
WITH daily AS (
    SELECT process_date, user_id, coalesce(category, 'OTHER') AS resource_category, count(*) AS access_frequency,
           avg(session_duration) AS avg_session_duration,
           count(*) FILTER (hour(event_timestamp) NOT BETWEEN 7 AND 18 OR isodow(process_date) >= 6)
               AS off_hours_access_count,
           max(privilege_level) FILTER (access_granted) AS level
    FROM distinct_activities LEFT JOIN reference_data ON kind = 'RESOURCE' AND code = resource_id
    WHERE activity_type = 'ACCESS' AND user_id IS NOT NULL AND resource_id IS NOT NULL
      AND process_date BETWEEN '2000-01-01' AND '2024-02-12'
    GROUP BY 1, 2, 3
)
SELECT d.* EXCLUDE (level),
       coalesce(bool_and(e.resource_category <> d.resource_category) FILTER (e.process_date >= d.process_date - 30),
                false) AS unusual_access_flag,
       coalesce(max(d.level) > max(e.level), false) AS privilege_escalation_flag
FROM daily d LEFT JOIN daily e ON e.user_id = d.user_id AND e.process_date < d.process_date
GROUP BY ALL
