-- uses: distinct_transactions
WITH pairs AS (
    SELECT t.transaction_id, t.customer_id, w.transaction_amount, w.merchant_id,
           epoch_us(t.transaction_timestamp) - epoch_us(w.transaction_timestamp) AS age
    FROM distinct_transactions t JOIN distinct_transactions w USING (customer_id)
    WHERE w.transaction_timestamp BETWEEN t.transaction_timestamp - INTERVAL 1 DAY AND t.transaction_timestamp
)
SELECT transaction_id, minutes AS time_window_minutes, customer_id, count(*) AS transaction_count,
       sum(transaction_amount)::DECIMAL(25, 2) AS total_amount, count(DISTINCT merchant_id) AS unique_merchants
FROM pairs, unnest([5, 15, 30, 60, 120, 1440]) lengths(minutes)
WHERE age < minutes * 60000000::BIGINT
GROUP BY ALL
