-- uses: journey_mapping_daily
SELECT customer_id, process_date AS profile_date,
       (SELECT e.journey_type FROM journey_mapping_daily e
        WHERE e.customer_id = j.customer_id AND e.process_date <= j.process_date AND e.completion_status = 'COMPLETED'
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS preferred_journey_type,
       (round(100 * count(*) FILTER (completion_status = 'COMPLETED') / count(*)) / 100)::DECIMAL(3, 2)
           AS avg_completion_rate,
       (round(100 * sum(friction_count) / nullif(count(*) FILTER (friction_count > 0), 0)) / 100)::DECIMAL(12, 2)
           AS friction_tolerance,
       ['LOW', 'LOW', 'MEDIUM', 'MEDIUM', 'HIGH'][least(count(*), 5)] AS engagement_level
FROM journey_mapping_daily j GROUP BY 1, 2
