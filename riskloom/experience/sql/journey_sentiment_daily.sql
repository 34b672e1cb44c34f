-- uses: journey_steps, message_sentiment_scores
WITH steps AS (
    SELECT *, sentiment_score <= -0.3
              AND lag(sentiment_score IGNORE NULLS) OVER (PARTITION BY customer_id, session_id ORDER BY step) > -0.3
              AS is_drop
    FROM journey_steps LEFT JOIN message_sentiment_scores USING (event_id, customer_id)
)
SELECT customer_id, session_id, process_date, journey_type, if(completed, 'COMPLETED', 'ABANDONED') AS completion_status,
       count(positive_hits) AS message_count,
       sum(positive_hits - negative_hits) / greatest(sum(positive_hits + negative_hits), 1) AS sentiment_score,
       arg_min(event_id, step) FILTER (is_drop) AS drop_event_id,
       arg_min(touchpoint_type, step) FILTER (is_drop) AS drop_stage
FROM steps GROUP BY 1, 2, 3, 4, 5
