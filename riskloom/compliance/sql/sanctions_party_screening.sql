-- uses: name_scores, distinct_transactions
SELECT transaction_id, list_id, customer_id, counterparty_name, transaction_amount, match_score
FROM name_scores JOIN sanctions_lists USING (entity_name, list_source)
JOIN distinct_transactions ON counterparty_name = spelling
