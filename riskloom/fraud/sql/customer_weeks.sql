-- The weekly features with their training label.
-- uses: distinct_transactions
WITH kept AS (
    SELECT *, transaction_timestamp::DATE AS day,
           merchant_category IN (SELECT code FROM reference_data WHERE kind = 'RISK_MERCHANT') AS risky
    FROM distinct_transactions WHERE customer_id IS NOT NULL AND transaction_amount BETWEEN 0 AND 999999999
)
SELECT customer_id, feature_date,
       (100 * sum(transaction_amount))::BIGINT / (100 * count(*)) AS avg_transaction_amount_7d,
       count(*) / 7 AS transaction_frequency_7d,
       count(DISTINCT merchant_id)::INT AS unique_merchants_7d,
       count(*) FILTER (isodow(day) >= 6) / count(*) AS weekend_activity_ratio,
       count(*) FILTER (risky) / count(*) AS high_risk_merchant_ratio,
       count(*) FILTER (location_country <> home_country) / count(*) AS cross_border_transaction_ratio,
       greatest(0, feature_date - min(customer_since))::INT AS customer_tenure_days,
       count(*) FILTER (is_fraud) > 0 AS label
FROM (SELECT DISTINCT customer_id, day AS feature_date FROM kept)
JOIN kept USING (customer_id) LEFT JOIN customer_profiles USING (customer_id)
WHERE day BETWEEN feature_date - 6 AND feature_date
GROUP BY 1, 2
