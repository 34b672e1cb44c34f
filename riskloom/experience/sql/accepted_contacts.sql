-- uses: distinct_contacts
FROM distinct_contacts
WHERE customer_id IS NOT NULL AND channel IS NOT NULL AND coalesce(satisfaction_score, 1) BETWEEN 1 AND 10
  AND coalesce(resolution_status, 'PENDING') IN ('RESOLVED', 'PENDING', 'ESCALATED')
