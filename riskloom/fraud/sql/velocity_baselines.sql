-- Baselines over all transactions, and over those before the training cut-off.
-- uses: distinct_transactions
WITH scoped AS (
    SELECT *, transaction_timestamp::DATE AS day,
           count(*) OVER (PARTITION BY scope, customer_id, date_trunc('hour', transaction_timestamp)) AS in_hour
    FROM distinct_transactions, (VALUES ('ALL'), ('PAST')) scopes(scope)
    WHERE customer_id IS NOT NULL AND (scope = 'ALL' OR transaction_timestamp < '2024-01-29')
), days AS (
    SELECT scope, customer_id, day, count(*) AS n, sum(transaction_amount) AS amount, max(in_hour) AS in_hour,
           count(DISTINCT merchant_id) AS merchants, max(transaction_timestamp) AS latest
    FROM scoped GROUP BY ALL
)
SELECT scope, customer_id, round(sum(n) / count(*))::INT AS avg_daily_transactions,
       (round((sum(amount) * 100)::HUGEINT / count(*)) / 100)::DECIMAL(15, 2) AS avg_daily_amount,
       max(in_hour)::INT AS max_hourly_transactions, round(sum(merchants) / count(*))::INT AS typical_merchant_count,
       1 - avg(n) / max(n) AS velocity_score_baseline, max(latest) AS last_updated
FROM days GROUP BY ALL
