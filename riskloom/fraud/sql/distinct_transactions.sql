SELECT DISTINCT * REPLACE (
    timezone('UTC', transaction_timestamp) AS transaction_timestamp,
    timezone('UTC', created_timestamp) AS created_timestamp,
    timezone('UTC', processed_timestamp) AS processed_timestamp
), (epoch_us(created_timestamp) - epoch_us(transaction_timestamp)) / 1e6 AS delay_seconds
FROM transaction_events
