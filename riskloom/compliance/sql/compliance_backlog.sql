SELECT DATE '2024-02-12' AS as_of,
       (SELECT count(*) FROM customer_documents
        WHERE verification_status IN ('PENDING', 'EXPIRED') OR expiry_date <= '2024-03-13') AS documents_due,
       (SELECT count(*) FROM customer_profiles WHERE pep_check_status = 'PENDING') AS pending_pep_checks,
       (SELECT count(*) FROM customer_profiles WHERE last_kyc_update >= '2024-01-12') AS active_customers,
       (SELECT count(*) FROM (SELECT unnest(flags) AS flag FROM case_management)
        WHERE flag.investigation_status = 'UNDER_REVIEW' AND flag.escalation_level >= 3) AS escalated_flags,
       count(*) FILTER (case_status = 'UNDER_REVIEW' AND priority_level = 'HIGH') AS open_high_cases,
       count(*) FILTER (case_status <> 'CLOSED' AND created_date <= '2023-12-29') AS ageing_cases
FROM case_management
