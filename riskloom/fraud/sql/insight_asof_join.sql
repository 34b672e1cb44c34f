-- uses: distinct_insights, distinct_transactions
SELECT DISTINCT ON (insight_id)
       insight_id, i.customer_id, insight_timestamp, transaction_id, transaction_timestamp, transaction_amount,
       (epoch_us(insight_timestamp) - epoch_us(transaction_timestamp)) / 1e6 AS gap_seconds
FROM distinct_insights i
LEFT JOIN distinct_transactions t ON t.customer_id = i.customer_id AND transaction_timestamp <= insight_timestamp
ORDER BY transaction_timestamp DESC, transaction_id DESC
