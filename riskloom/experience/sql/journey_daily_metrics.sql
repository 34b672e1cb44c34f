-- uses: distinct_contacts, journey_mapping_daily
WITH traffic AS (
    SELECT process_date, count(*) AS touchpoint_events, count(DISTINCT session_id) AS active_sessions,
           count(DISTINCT customer_id) AS unique_customers
    FROM distinct_contacts GROUP BY 1
), outcomes AS (
    SELECT process_date, count(*) AS journey_count,
           count(*) FILTER (completion_status = 'COMPLETED') AS completed_journeys,
           journey_count - completed_journeys AS abandoned_journeys,
           count(*) FILTER (friction_count >= 3) AS high_friction_journeys,
           (round(10000 * completed_journeys / journey_count) / 100)::DECIMAL(5, 2) AS completion_rate,
           (round(100 * sum(journey_duration) FILTER (completion_status = 'COMPLETED') / completed_journeys)
            / 100)::DECIMAL(18, 2) AS avg_duration
    FROM journey_mapping_daily GROUP BY 1
), points AS (
    SELECT process_date, point, count(*) AS n
    FROM journey_mapping_daily, unnest(string_split(friction_points, ', ')) items(point) GROUP BY ALL
)
FROM traffic JOIN outcomes USING (process_date) LEFT JOIN (
    SELECT process_date, array_to_string(list(point ORDER BY n DESC, point)[:5], ', ') AS top_friction_points
    FROM points GROUP BY 1
) USING (process_date)
