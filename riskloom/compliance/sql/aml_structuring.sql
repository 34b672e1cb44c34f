-- uses: valid_transactions
WITH near AS (FROM valid_transactions WHERE transaction_amount >= 5000 AND transaction_amount < 10000)
SELECT t.transaction_id, customer_id, t.transaction_timestamp, t.transaction_amount, count(*) AS window_count,
       sum(w.transaction_amount)::DECIMAL(25, 2) AS window_amount, min(w.transaction_timestamp) AS window_first
FROM near t JOIN near w USING (customer_id)
WHERE w.transaction_timestamp > t.transaction_timestamp - INTERVAL 72 HOUR
  AND w.transaction_timestamp <= t.transaction_timestamp
GROUP BY 1, 2, 3, 4 HAVING count(*) >= 3
