-- uses: valid_transactions
WITH shown AS (
    SELECT *, replace(transaction_type, 'TRANSFER', 'FAN') AS transaction_pattern
    FROM valid_transactions WHERE transaction_type IN ('TRANSFER_IN', 'TRANSFER_OUT')
    QUALIFY count(DISTINCT counterparty_id) OVER (PARTITION BY customer_id, process_date, transaction_type) >= 5
    UNION ALL
    SELECT *, 'RAPID_MOVEMENT' FROM valid_transactions o
    WHERE transaction_type = 'TRANSFER_OUT' AND transaction_amount >= 1000 AND EXISTS (
        FROM valid_transactions i
        WHERE i.customer_id = o.customer_id AND i.transaction_type = 'TRANSFER_IN' AND i.transaction_amount >= 1000
          AND i.transaction_timestamp BETWEEN o.transaction_timestamp - INTERVAL 24 HOUR AND o.transaction_timestamp)
    UNION ALL
    SELECT *, 'ROUND_AMOUNT' FROM valid_transactions WHERE transaction_amount > 0 AND transaction_amount % 1000 = 0
)
SELECT transaction_id, transaction_pattern, customer_id, process_date, transaction_amount FROM shown
