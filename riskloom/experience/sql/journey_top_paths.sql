-- uses: journey_steps
WITH paths AS (
    SELECT process_date AS day, journey_type, completed, string_agg(touchpoint_type, ' > ' ORDER BY step) AS path
    FROM journey_steps GROUP BY customer_id, session_id, 1, 2, 3
)
SELECT process_date, journey_type,
       row_number() OVER (PARTITION BY process_date, journey_type ORDER BY count(*) DESC, path)::INT AS path_rank,
       path, count(*) AS journey_count, avg(completed::INT) AS completion_rate
FROM (SELECT DISTINCT day AS process_date FROM paths) JOIN paths ON day BETWEEN process_date - 29 AND process_date
GROUP BY process_date, journey_type, path QUALIFY path_rank <= 10
