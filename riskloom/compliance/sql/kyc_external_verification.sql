WITH checks(service, customer_id, document_id, answers) AS (
    SELECT 'DOCUMENT', customer_id, document_id, ['VERIFIED', 'REJECTED', 'EXPIRED'] FROM customer_documents
    WHERE verification_status = 'PENDING' AND customer_id IS NOT NULL AND document_type IS NOT NULL
      AND (verification_date > expiry_date) IS NOT TRUE
    UNION ALL SELECT 'IDENTITY', customer_id, NULL, ['CHECKED'] FROM customer_profiles WHERE identity_score IS NULL
    UNION ALL SELECT 'PEP', customer_id, NULL, ['CLEAR', 'HIT'] FROM customer_profiles WHERE pep_check_status = 'PENDING'
)
SELECT c.service, c.customer_id, c.document_id,
       CASE WHEN outcome IS NULL THEN 'WAITING' WHEN outcome IN answers THEN 'ANSWERED' ELSE 'FAILED' END
           AS check_status,
       verdict_id, outcome, received_at
FROM checks c LEFT JOIN verification_verdicts v
  ON v.service = c.service AND if(c.service = 'DOCUMENT', v.document_id = c.document_id, v.customer_id = c.customer_id)
 AND timezone('UTC', received_at) < '2024-02-12' AND list_contains(answers || ['ERROR', 'TIMEOUT'], outcome)
 AND (outcome <> 'CHECKED' OR identity_score BETWEEN 0 AND 100) AND (verification_date > expiry_date) IS NOT TRUE
QUALIFY row_number() OVER (
    PARTITION BY c.service, c.customer_id, c.document_id ORDER BY check_status, received_at DESC, verdict_id DESC) = 1
