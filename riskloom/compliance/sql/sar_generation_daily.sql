-- uses: aml_monitoring_daily, kyc_alerts
WITH evidence AS (
    SELECT *,
        coalesce(len([f FOR f IN flags IF f.investigation_status = 'UNDER_REVIEW' AND f.escalation_level >= 3]), 0)
            AS escalated_flags,
        (SELECT count(*) FROM aml_monitoring_daily a
         WHERE a.customer_id = c.customer_id AND regulatory_reportable AND a.process_date >= created_date)
            AS reportable_alerts,
        customer_id IN (SELECT customer_id FROM kyc_alerts) AS kyc_flagged
    FROM case_management c
    WHERE customer_id IS NOT NULL AND created_date IS NOT NULL AND case_status IN ('OPEN', 'UNDER_REVIEW', 'ESCALATED')
)
SELECT case_id, DATE '2024-02-12' AS process_date, customer_id,
       coalesce(case_type, 'UNKNOWN') AS suspicious_activity_type, escalated_flags, reportable_alerts, kyc_flagged,
       (priority_level = 'HIGH' AND escalated_flags > 0 OR reportable_alerts > 0) IS TRUE AS sar_threshold_met,
       if(sar_threshold_met AND case_status <> 'OPEN', 'READY', 'DRAFT') AS sar_status,
       created_date + 60 AS regulatory_deadline,
       CASE WHEN regulatory_deadline <= process_date + 7 THEN 'URGENT'
            WHEN regulatory_deadline <= process_date + 21 THEN 'HIGH' ELSE 'NORMAL' END AS filing_priority,
       ['CASE_NARRATIVE', 'CUSTOMER_IDENTIFICATION'] || CASE case_type
           WHEN 'AML' THEN ['TRANSACTION_RECORDS', 'SOURCE_OF_FUNDS']
           WHEN 'FRAUD' THEN ['TRANSACTION_RECORDS', 'LOSS_STATEMENT']
           WHEN 'SANCTIONS' THEN ['SCREENING_RESULTS'] WHEN 'KYC' THEN ['VERIFICATION_HISTORY']
           ELSE [] END AS required_documentation
FROM evidence
