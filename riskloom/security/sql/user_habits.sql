-- Typical hours and locations over the 28 days before each baseline date, and over each single active day.
-- uses: accepted_activities
WITH spans AS (
    SELECT user_id, date_trunc('week', process_date)::DATE + 7 AS baseline_date, 28 AS days FROM accepted_activities
    UNION SELECT user_id, process_date + 1, 1 FROM accepted_activities
), covered AS (
    SELECT *, count(*) OVER (PARTITION BY user_id, baseline_date, days, hour) AS in_hour,
           count(location) OVER (PARTITION BY user_id, baseline_date, days, location) AS at_location
    FROM spans JOIN accepted_activities USING (user_id)
    WHERE process_date BETWEEN baseline_date - days AND baseline_date - 1
), ranked AS (
    SELECT *, dense_rank() OVER (span ORDER BY in_hour DESC, hour) AS hour_rank,
           dense_rank() OVER (span ORDER BY at_location DESC, location) AS location_rank
    FROM covered WINDOW span AS (PARTITION BY user_id, baseline_date, days)
)
SELECT days, user_id, baseline_date, count(*) AS activity_count, count(DISTINCT process_date)::INT AS active_days,
       list_sort(list_distinct(list(if(hour_rank <= 3, hour, NULL)))) AS typical_hours,
       list_sort(list_distinct(list(if(location_rank <= 3, location, NULL)))) AS typical_locations
FROM ranked GROUP BY ALL
