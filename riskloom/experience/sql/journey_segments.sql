-- uses: journey_mapping_daily
SELECT customer_id, journey_type, completion_status,
       CASE WHEN friction_count = 0 THEN 'NONE' WHEN friction_count <= 2 THEN 'LOW' ELSE 'HIGH' END AS friction_band,
       count(*) AS journey_count, max(process_date) AS last_date,
       count(*) OVER (PARTITION BY journey_type, completion_status, friction_band) AS segment_customers
FROM journey_mapping_daily GROUP BY 1, 2, 3, 4
