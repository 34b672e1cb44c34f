SELECT document_id, customer_id, document_type,
       CASE WHEN verification_status = 'EXPIRED' OR expiry_date < '2024-02-12' THEN 'EXPIRED'
            WHEN verification_status = 'PENDING' THEN 'PENDING'
            WHEN expiry_date <= '2024-03-13' THEN 'EXPIRING' END AS due_reason,
       (expiry_date - DATE '2024-02-12')::INT AS days_left
FROM customer_documents WHERE due_reason IS NOT NULL
