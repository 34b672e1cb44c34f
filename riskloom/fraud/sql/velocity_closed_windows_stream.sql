-- uses: distinct_transactions
WITH kept AS (FROM distinct_transactions WHERE customer_id IS NOT NULL AND delay_seconds BETWEEN -300 AND 300)
SELECT customer_id, date_trunc('hour', transaction_timestamp) AS window_start,
       window_start + INTERVAL 1 HOUR AS window_end, count(*) AS transaction_count,
       sum(transaction_amount)::DECIMAL(25, 2) AS total_amount, count(DISTINCT merchant_id) AS unique_merchants,
       window_end < (SELECT max(created_timestamp) - INTERVAL 5 MINUTE FROM kept) AS is_closed
FROM kept GROUP BY 1, 2
