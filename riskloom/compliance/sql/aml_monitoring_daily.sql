-- uses: valid_transactions, aml_structuring, aml_transaction_patterns
WITH raised AS (
    SELECT transaction_id, 'PATTERN' AS alert_type, transaction_pattern AS pattern, 15 AS points
    FROM aml_transaction_patterns
    UNION ALL SELECT transaction_id, 'THRESHOLD', NULL, 25 FROM valid_transactions WHERE transaction_amount >= 10000
    UNION ALL SELECT transaction_id, 'STRUCTURING', NULL, 35 FROM aml_structuring
)
SELECT process_date, customer_id, alert_type, count(DISTINCT transaction_id) AS transaction_count,
       max(transaction_amount) AS transaction_amount,
       string_agg(DISTINCT pattern, ', ' ORDER BY pattern) AS transaction_pattern,
       if(bool_or(risk_rating = 'HIGH' OR code IS NOT NULL), 'HIGH', 'MEDIUM') AS alert_severity,
       alert_type = 'THRESHOLD' OR alert_severity = 'HIGH' AS regulatory_reportable, process_date + 1 AS alert_date,
       (least(45, max(points) + 2 * transaction_count) + if(alert_severity = 'HIGH', 50, 0))::INT AS risk_score,
       'OPEN' AS investigation_status
FROM raised JOIN valid_transactions USING (transaction_id) LEFT JOIN customer_profiles USING (customer_id)
LEFT JOIN reference_data ON kind = 'RISK_COUNTRY' AND code = location_country
GROUP BY 1, 2, 3
