-- uses: distinct_contacts
SELECT event_id, customer_id, session_id, event_timestamp, touchpoint_type,
       effort_score >= 5 OR outcome = 'FAILED' AS friction,
       row_number() OVER w AS step, lead(touchpoint_type) OVER w AS next_touchpoint,
       min(process_date) OVER w AS process_date, first(touchpoint_type) OVER w AS journey_type,
       last(touchpoint_type) OVER w AS journey_stage, (last(outcome) OVER w = 'GOAL') IS TRUE AS completed
FROM distinct_contacts
WHERE customer_id || session_id || touchpoint_id || touchpoint_type IS NOT NULL
  AND coalesce(effort_score, 1) BETWEEN 1 AND 7
WINDOW w AS (PARTITION BY customer_id, session_id ORDER BY sequence_number NULLS LAST, event_timestamp, event_id
             ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)
