-- uses: distinct_transactions
SELECT customer_id, minutes AS time_window_minutes,
       time_bucket(to_minutes(minutes), transaction_timestamp) AS window_start,
       count(*) FILTER (delay_seconds <= 45) AS on_time_count,
       count(*) FILTER (delay_seconds > 45 AND delay_seconds <= 300) AS late_count,
       count(*) FILTER (delay_seconds > 300) AS dropped_count,
       sum(if(delay_seconds <= 45, transaction_amount, 0))::DECIMAL(25, 2) AS on_time_amount,
       sum(if(delay_seconds <= 300, transaction_amount, 0))::DECIMAL(25, 2) AS corrected_amount
FROM distinct_transactions, unnest([5, 15, 30, 60, 120, 1440]) lengths(minutes)
WHERE customer_id IS NOT NULL
GROUP BY 1, 2, 3 HAVING max(delay_seconds) > 45
