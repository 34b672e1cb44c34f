-- uses: distinct_transactions
SELECT date_trunc('hour', created_timestamp) AS hour_start, job_id, limit_seconds,
       count(*) FILTER (delay_seconds > limit_seconds) AS over_limit, count(*) AS transaction_count,
       max(delay_seconds) AS max_delay_seconds
FROM distinct_transactions, (
    VALUES ('fraud_detection_stream', 300), ('velocity_check_stream', 180), ('pattern_analysis_stream', 240),
           ('risk_scoring_stream', 300)
) limits(job_id, limit_seconds)
GROUP BY 1, 2, 3
