-- uses: fraud_detection_stream, velocity_check_stream, distinct_insights
SELECT customer_id, coalesce(fraud_score, 0) AS fraud_score, alert_timestamp AS fraud_timestamp,
       coalesce(baseline_deviation, 0) AS velocity_deviation, analysis_timestamp AS velocity_timestamp,
       coalesce(fraud_probability, 0) AS pattern_probability, insight_timestamp AS pattern_timestamp
FROM (SELECT DISTINCT ON (customer_id) * FROM fraud_detection_stream ORDER BY alert_timestamp DESC, transaction_id DESC)
FULL JOIN (SELECT DISTINCT ON (customer_id) * FROM velocity_check_stream WHERE time_window_minutes = 60
           ORDER BY analysis_timestamp DESC) USING (customer_id)
FULL JOIN (SELECT DISTINCT ON (customer_id) * FROM distinct_insights WHERE fraud_probability BETWEEN 0 AND 1
           ORDER BY insight_timestamp DESC, insight_id DESC) USING (customer_id)
