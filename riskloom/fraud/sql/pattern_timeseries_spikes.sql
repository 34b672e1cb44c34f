-- uses: distinct_transactions
WITH counts AS (
    SELECT customer_id, minutes, time_bucket(to_minutes(minutes), transaction_timestamp) AS start, count(*) AS n
    FROM distinct_transactions, unnest([10, 30, 60, 240]) lengths(minutes)
    WHERE customer_id IS NOT NULL GROUP BY ALL
), looks AS (
    SELECT *, start - to_minutes(minutes * back) AS earlier FROM counts, range(1, 8) steps(back)
)
SELECT w.customer_id, w.minutes AS time_window_minutes, w.start AS window_start, w.n AS transaction_count,
       avg(coalesce(p.n, 0)) AS previous_mean,
       (w.n - previous_mean) / greatest(1, stddev_samp(coalesce(p.n, 0))) AS z_score
FROM looks w LEFT JOIN counts p ON p.customer_id = w.customer_id AND p.minutes = w.minutes AND p.start = w.earlier
GROUP BY 1, 2, 3, 4 HAVING round(z_score, 6) >= 3
