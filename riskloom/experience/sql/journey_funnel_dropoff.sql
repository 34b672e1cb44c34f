-- uses: journey_steps
SELECT process_date, journey_type, touchpoint_type, count(*) AS reached, reached / max(journeys) AS reach_rate,
       count(*) FILTER (NOT completed AND journey_stage = touchpoint_type) AS dropped, dropped / reached AS dropoff_rate
FROM (
    SELECT DISTINCT customer_id, session_id, process_date, journey_type, journey_stage, completed, touchpoint_type,
           count(*) FILTER (step = 1) OVER (PARTITION BY process_date, journey_type) AS journeys
    FROM journey_steps
)
GROUP BY 1, 2, 3
