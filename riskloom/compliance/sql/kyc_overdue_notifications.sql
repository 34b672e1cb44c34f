-- uses: kyc_verification_daily
SELECT customer_id, 'KYC_OVERDUE' AS notification_type, process_date AS issue_date, 'HIGH' AS priority,
       'KYC refresh overdue. Last update: ' || strftime(last_kyc_update, '%Y-%m-%d') AS description
FROM kyc_verification_daily LEFT JOIN customer_profiles USING (customer_id)
WHERE next_review_date < process_date AND kyc_status <> 'COMPLETE'
