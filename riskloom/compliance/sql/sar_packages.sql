-- uses: sar_generation_daily
SELECT case_id, customer_id, process_date AS package_date, suspicious_activity_type AS sar_type,
       'READY_FOR_FILING' AS filing_status, regulatory_deadline,
       to_json({customer_id: customer_id, case_id: case_id, activity_type: sar_type,
                documentation: required_documentation, priority: filing_priority,
                deadline: regulatory_deadline})::VARCHAR AS package_content
FROM sar_generation_daily WHERE sar_status = 'READY'
