-- uses: distinct_insights, distinct_transactions
SELECT *, EXISTS (
    FROM distinct_transactions t
    WHERE t.customer_id = i.customer_id AND is_fraud
      AND transaction_timestamp BETWEEN insight_timestamp - INTERVAL 24 HOUR AND insight_timestamp
) AS label
FROM distinct_insights i WHERE fraud_probability BETWEEN 0 AND 1
