-- uses: aml_monitoring_daily, sanctions_screening_daily, kyc_verification_daily, sar_generation_daily
WITH counters AS (
    SELECT 'aml_monitoring_daily' AS job_id, process_date, MAP {
        'records_processed': count(*), 'high_risk_alerts': count(*) FILTER (alert_severity = 'HIGH'),
        'regulatory_reportable': count(*) FILTER (regulatory_reportable),
        'structuring_alerts': count(*) FILTER (alert_type = 'STRUCTURING')
    } AS metrics FROM aml_monitoring_daily GROUP BY 2
    UNION ALL SELECT 'sanctions_screening_daily', process_date, MAP {
        'records_processed': count(*), 'matches_requiring_review': count(*) FILTER (requires_manual_review),
        'high_match_scores': count(*) FILTER (highest_match_score >= 90)
    } FROM sanctions_screening_daily GROUP BY 2
    UNION ALL SELECT 'kyc_verification_daily', process_date, MAP {
        'records_processed': count(*), 'incomplete_kyc': count(*) FILTER (kyc_status <> 'COMPLETE'),
        'refresh_required': count(*) FILTER (refresh_required)
    } FROM kyc_verification_daily GROUP BY 2
    UNION ALL SELECT 'sar_generation_daily', process_date, MAP {
        'records_processed': count(*), 'sars_requiring_filing': count(*) FILTER (sar_threshold_met),
        'urgent_sars': count(*) FILTER (filing_priority = 'URGENT')
    } FROM sar_generation_daily GROUP BY 2
)
SELECT job_id, process_date, unnest(map_keys(metrics)) AS metric, unnest(map_values(metrics)) AS metric_value,
       'COMPLETED' AS job_status
FROM counters
