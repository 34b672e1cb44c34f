SELECT transaction_id, count(*) AS deliveries,
       if(transaction_amount BETWEEN 0 AND 999999999, [], ['AMOUNT_RANGE'])
       || if(code IS NULL, ['CURRENCY'], []) || if(customer_id IS NULL, ['NULL_CUSTOMER'], []) AS dq_errors,
       len(dq_errors) = 0 AS is_valid
FROM transaction_events LEFT JOIN reference_data ON kind = 'CURRENCY' AND code = currency
GROUP BY transaction_id, transaction_amount, code, customer_id
