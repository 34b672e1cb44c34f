-- uses: auth_analytics_daily, access_patterns_daily, threat_intelligence_daily, behavior_profiles_daily
WITH days AS (
    SELECT DATE '2024-01-01' + n::INT AS process_date FROM range(43) offsets(n)
), counters AS (
    SELECT 'auth_analytics_daily' AS job_id, process_date, MAP {'records_processed': count(user_id)::DOUBLE} AS metrics
    FROM days LEFT JOIN auth_analytics_daily USING (process_date) GROUP BY 2
    UNION ALL SELECT 'access_patterns_daily', process_date, MAP {
        'records_processed': count(user_id), 'unusual_access': count(*) FILTER (unusual_access_flag)
    } FROM days LEFT JOIN access_patterns_daily USING (process_date) GROUP BY 2
    UNION ALL SELECT 'threat_intelligence_daily', process_date, MAP {
        'records_processed': count(threat_category), 'critical_threats': count(*) FILTER (avg_severity >= 8),
        'new_threat_vectors': count(*) FILTER (new_threat_vectors > 0)
    } FROM days LEFT JOIN threat_intelligence_daily USING (process_date) GROUP BY 2
    UNION ALL SELECT 'behavior_profiles_daily', process_date, MAP {
        'records_processed': count(user_id), 'high_deviation': count(*) FILTER (deviation_score >= 80),
        'behavior_changes': count(*) FILTER (behavior_change_flag),
        'high_risk_profiles': count(*) FILTER (risk_category = 'HIGH'),
        'profile_accuracy': round(100 * sum(profile_confidence) / count(user_id)) / 100
    } FROM days LEFT JOIN behavior_profiles_daily USING (process_date) GROUP BY 2
)
SELECT job_id, process_date, unnest(map_keys(metrics)) AS metric,
       unnest(map_values(metrics))::DECIMAL(18, 2) AS metric_value, 'COMPLETED' AS job_status
FROM counters
