-- uses: kyc_verification_daily
SELECT DATE '2024-02-12' AS metric_date, count(*) AS total_profiles,
       count(*) FILTER (kyc_status = 'COMPLETE') AS complete_kyc, total_profiles - complete_kyc AS incomplete_kyc,
       count(*) FILTER (documents_pending > 0) AS pending_documents,
       count(*) FILTER (risk_assessment_score >= 80) AS high_risk_profiles,
       (round(10000 * complete_kyc / nullif(total_profiles, 0)) / 100)::DECIMAL(5, 2) AS completion_rate
FROM kyc_verification_daily
