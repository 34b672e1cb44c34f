WITH documents AS (
    FROM customer_documents
    WHERE customer_id IS NOT NULL AND document_type IS NOT NULL AND (verification_date > expiry_date) IS NOT TRUE
      AND verification_status IN ('VERIFIED', 'PENDING', 'REJECTED', 'EXPIRED')
)
SELECT customer_id, DATE '2024-02-12' AS process_date,
       count(*) FILTER (verification_status = 'PENDING') AS documents_pending,
       if(bool_or(verification_status = 'VERIFIED'), 25, 0) + if(bool_or(address_verified), 25, 0)
       + if(bool_or(income_verified), 25, 0) + if(bool_or(source_of_funds_verified), 25, 0) AS completeness_score,
       CASE WHEN completeness_score = 100 AND documents_pending = 0 THEN 'COMPLETE'
            WHEN completeness_score < 50 THEN 'INCOMPLETE' ELSE 'PARTIAL' END AS kyc_status,
       count(*) FILTER (verification_status = 'EXPIRED' OR expiry_date <= '2024-03-13') > 0 AS refresh_required,
       greatest(0, least(100, 100 - coalesce(max(identity_score), 0) + if(max(pep_check_status) = 'HIT', 20, 0)))
           AS risk_assessment_score,
       coalesce(max(verification_date) + 365, DATE '2024-02-12') AS next_review_date,
       CASE WHEN completeness_score = 100 THEN 'ENHANCED' WHEN completeness_score >= 50 THEN 'STANDARD'
            ELSE 'BASIC' END AS verification_level
FROM documents FULL JOIN customer_profiles USING (customer_id)
WHERE document_id IS NOT NULL OR identity_score IS NOT NULL
GROUP BY 1
