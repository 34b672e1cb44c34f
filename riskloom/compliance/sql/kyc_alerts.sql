-- uses: kyc_verification_daily
SELECT customer_id,
       CASE WHEN kyc_status = 'INCOMPLETE' THEN 'INCOMPLETE_KYC' WHEN refresh_required THEN 'KYC_REFRESH_REQUIRED'
            WHEN risk_assessment_score >= 80 THEN 'HIGH_RISK_KYC' ELSE 'DOCUMENT_PENDING' END AS alert_type,
       risk_assessment_score AS risk_score, process_date AS alert_date, next_review_date AS due_date, 'OPEN' AS status
FROM kyc_verification_daily WHERE kyc_status <> 'COMPLETE' OR refresh_required OR risk_assessment_score >= 80
