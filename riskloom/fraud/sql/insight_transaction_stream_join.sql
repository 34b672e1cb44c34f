-- uses: distinct_insights, distinct_transactions
SELECT insight_id, transaction_id, customer_id, insight_timestamp, transaction_timestamp, fraud_probability,
       transaction_amount
FROM distinct_insights JOIN distinct_transactions USING (customer_id)
WHERE delay_seconds <= 300
  AND transaction_timestamp BETWEEN insight_timestamp - INTERVAL 5 MINUTE AND insight_timestamp
