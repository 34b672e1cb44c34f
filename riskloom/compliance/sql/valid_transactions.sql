-- uses: distinct_transactions, transaction_validation
SELECT t.*, transaction_timestamp::DATE AS process_date
FROM distinct_transactions t JOIN transaction_validation USING (transaction_id) WHERE is_valid
