-- uses: valid_transactions
SELECT process_date, customer_id, 'TTR' AS report_type, max(transaction_amount) AS transaction_amount,
       process_date + 1 AS report_date, process_date + 11 AS due_date, 'PENDING' AS status
FROM valid_transactions WHERE transaction_amount >= 10000 GROUP BY 1, 2
