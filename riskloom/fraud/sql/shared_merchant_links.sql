-- uses: distinct_transactions
WITH present AS (
    SELECT customer_id, merchant_id, time_bucket(INTERVAL 10 MINUTE, transaction_timestamp) AS start
    FROM distinct_transactions WHERE customer_id IS NOT NULL AND merchant_id IS NOT NULL
    GROUP BY 1, 2, 3 QUALIFY count(*) OVER (PARTITION BY merchant_id, start) <= 20
)
SELECT a.customer_id AS customer_a, b.customer_id AS customer_b, count(*) AS shared_meetings,
       count(DISTINCT merchant_id) AS shared_merchants, min(start) AS first_window
FROM present a JOIN present b USING (merchant_id, start)
WHERE a.customer_id < b.customer_id
GROUP BY 1, 2 HAVING shared_merchants >= 2
