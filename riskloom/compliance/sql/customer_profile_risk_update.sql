-- uses: sanctions_screening_daily, kyc_verification_daily
SELECT customer_id, coalesce(sanction_risk_level, sanction_status) AS sanction_status,
       CASE WHEN kyc_status IS NULL THEN risk_rating WHEN risk_assessment_score >= 80 THEN 'HIGH'
            WHEN risk_assessment_score >= 60 THEN 'MEDIUM' WHEN kyc_status = 'COMPLETE' THEN 'LOW'
            ELSE 'PENDING' END AS risk_rating,
       coalesce(k.process_date, last_kyc_update) AS last_kyc_update,
       sanction_risk_level IS NOT NULL AS sanctions_updated, kyc_status IS NOT NULL AS kyc_updated
FROM customer_profiles
LEFT JOIN sanctions_screening_daily USING (customer_id) LEFT JOIN kyc_verification_daily k USING (customer_id)
