-- uses: distinct_transactions
WITH RECURSIVE kept AS (
    FROM distinct_transactions WHERE customer_id IS NOT NULL AND delay_seconds <= 300
), opened AS (
    SELECT customer_id, min(transaction_timestamp) AS opened_at FROM kept GROUP BY 1
    UNION ALL
    SELECT customer_id, min(transaction_timestamp) FROM opened JOIN kept USING (customer_id)
    WHERE transaction_timestamp >= opened_at + INTERVAL 24 HOUR GROUP BY 1
)
SELECT customer_id, opened_at, opened_at + INTERVAL 24 HOUR AS expires_at, max(transaction_timestamp) AS last_seen,
       count(*) AS transaction_count, sum(transaction_amount)::DECIMAL(25, 2) AS total_amount
FROM opened JOIN kept USING (customer_id)
WHERE transaction_timestamp >= opened_at AND transaction_timestamp < opened_at + INTERVAL 24 HOUR
GROUP BY 1, 2
