-- uses: journey_mapping_daily
SELECT customer_id, session_id, journey_type,
       CASE WHEN abandoned AND success_probability >= 0.8 THEN 'HIGH_PROBABILITY_ABANDONMENT'
            WHEN friction_count >= 4 THEN 'EXCESSIVE_FRICTION'
            WHEN journey_duration > 2 * usual_duration THEN 'PROLONGED_JOURNEY'
            ELSE 'OPTIMIZATION_OPPORTUNITY' END AS alert_type,
       if(alert_type IN ('HIGH_PROBABILITY_ABANDONMENT', 'EXCESSIVE_FRICTION'), 'HIGH', 'MEDIUM') AS severity,
       process_date + 1 AS alert_date, friction_points AS friction_details, next_best_action AS recommended_action
FROM (SELECT *, completion_status = 'ABANDONED' AS abandoned,
             avg(journey_duration) OVER (PARTITION BY journey_type, process_date) AS usual_duration
      FROM journey_mapping_daily)
WHERE abandoned OR friction_count >= 3 OR success_probability <= 0.6
