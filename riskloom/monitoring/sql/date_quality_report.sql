WITH failures(table_name, column_name, check_type, total, failed) AS (
    SELECT 'user_activities', 'event_timestamp', 'DATE', count(*),
           count(*) FILTER (timezone('UTC', event_timestamp)::DATE NOT BETWEEN '2000-01-01' AND '2024-02-12')
    FROM user_activities
    UNION ALL SELECT 'sanctions_lists', 'effective_date', 'DATE', count(*),
           count(*) FILTER (effective_date NOT BETWEEN '2000-01-01' AND '2024-02-12') FROM sanctions_lists
    UNION ALL SELECT 'customer_documents', 'verification_date', 'DATE', count(*),
           count(*) FILTER (verification_date NOT BETWEEN '2000-01-01' AND '2024-02-12') FROM customer_documents
    UNION ALL SELECT 'customer_documents', 'expiry_date', 'DATE_ORDER', count(*),
           count(*) FILTER (expiry_date < verification_date) FROM customer_documents
    UNION ALL SELECT 'case_management', 'created_date', 'DATE', count(*),
           count(*) FILTER (created_date NOT BETWEEN '2000-01-01' AND '2024-02-12') FROM case_management
    UNION ALL SELECT 'case_management', 'last_activity_date', 'DATE_ORDER', count(*),
           count(*) FILTER (last_activity_date < created_date) FROM case_management
)
SELECT table_name, column_name, check_type, total - failed AS passed, failed, passed / nullif(total, 0) AS pass_rate,
       avg(pass_rate) OVER (PARTITION BY table_name) AS table_score
FROM failures
