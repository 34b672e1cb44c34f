-- uses: journey_steps
SELECT customer_id, session_id, process_date,
       (epoch_us(max(event_timestamp)) - epoch_us(min(event_timestamp))) // 1000000 AS journey_duration,
       journey_type, journey_stage, if(completed, 'COMPLETED', 'ABANDONED') AS completion_status,
       string_agg(touchpoint_type, ', ' ORDER BY step) FILTER (friction) AS friction_points,
       count(*) FILTER (friction) AS friction_count,
       (SELECT (count(DISTINCT (e.customer_id, e.session_id)) FILTER (e.completed) + 1)
               / (count(DISTINCT (e.customer_id, e.session_id)) FILTER (e.step > 0) + 2)
        FROM journey_steps e WHERE e.journey_type = s.journey_type AND e.touchpoint_type = s.journey_stage
         AND e.process_date < s.process_date) AS success_probability,
       (SELECT e.next_touchpoint FROM journey_steps e
        WHERE e.journey_type = s.journey_type AND e.touchpoint_type = s.journey_stage AND e.completed
          AND e.process_date < s.process_date AND e.next_touchpoint <> e.touchpoint_type AND NOT s.completed
        GROUP BY 1 ORDER BY count(*) DESC, 1 LIMIT 1) AS next_best_action
FROM journey_steps s GROUP BY customer_id, session_id, process_date, journey_type, journey_stage, completed
