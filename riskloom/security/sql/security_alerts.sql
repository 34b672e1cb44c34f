-- uses: access_patterns_daily, threat_intelligence_daily, behavior_profiles_daily
SELECT 'PRIVILEGE_ESCALATION' AS alert_type, process_date + 1 AS alert_date, 'access_patterns_daily' AS source_job,
       user_id AS customer_id
FROM access_patterns_daily WHERE privilege_escalation_flag
UNION ALL BY NAME
SELECT 'CRITICAL_THREAT' AS alert_type, process_date + 1 AS alert_date, 'threat_intelligence_daily' AS source_job,
       threat_category, 'CRITICAL' AS severity_level
FROM threat_intelligence_daily WHERE avg_severity >= 9
UNION ALL BY NAME
SELECT 'BEHAVIORAL_ANOMALY' AS alert_type, process_date + 1 AS alert_date, 'behavior_profiles_daily' AS source_job,
       user_id AS customer_id, deviation_score AS risk_score, recommended_action
FROM behavior_profiles_daily WHERE deviation_score >= 85 OR risk_category = 'HIGH'
