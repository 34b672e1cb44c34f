-- uses: accepted_logins
SELECT process_date, user_id, count(*) AS total_attempts,
       count(*) FILTER (auth_result = 'SUCCESS') AS successful_auths,
       count(*) FILTER (auth_result = 'FAILURE') AS failed_auths,
       avg(risk_score) AS avg_risk_score, count(DISTINCT device_fingerprint) AS unique_devices,
       count(DISTINCT string_split(ip_address, '.')[1:2]) > 2 AS geo_variance_flag
FROM accepted_logins GROUP BY 1, 2
