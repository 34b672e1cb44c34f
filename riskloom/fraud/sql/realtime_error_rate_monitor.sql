-- uses: distinct_transactions, distinct_insights
WITH records(job_id, window_start, is_error) AS (
    SELECT 'velocity_check_stream', time_bucket(INTERVAL 3 MINUTE, created_timestamp),
           customer_id IS NULL OR delay_seconds > 300
    FROM distinct_transactions
    UNION ALL
    SELECT 'risk_scoring_stream', time_bucket(INTERVAL 5 MINUTE, insight_timestamp),
           fraud_probability NOT BETWEEN 0 AND 1
    FROM distinct_insights
)
SELECT job_id, window_start, count(*) AS record_count, count(*) FILTER (is_error) AS error_count,
       error_count / record_count AS error_rate, 100 * error_count > record_count AS error_breach
FROM records GROUP BY 1, 2
