-- uses: distinct_transactions, fraud_detection_stream
SELECT time_bucket(INTERVAL 2 MINUTE, created_timestamp) AS window_start,
       count(*) AS transaction_count,
       count(*) FILTER (t.customer_id IS NULL) AS error_count,
       count(*) FILTER (fraud_score >= 0.8) AS fraud_count,
       fraud_count / transaction_count AS fraud_rate, error_count / transaction_count AS error_rate,
       max(delay_seconds) AS max_delay_seconds,
       fraud_rate > 0.05 AS fraud_breach, error_rate > 0.01 AS error_breach, max_delay_seconds > 300 AS delay_breach
FROM distinct_transactions t LEFT JOIN fraud_detection_stream USING (transaction_id)
GROUP BY 1
