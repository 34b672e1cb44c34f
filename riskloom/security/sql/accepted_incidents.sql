SELECT * REPLACE (timezone('UTC', event_timestamp) AS event_timestamp), row_number() OVER () AS incident_number
FROM (SELECT DISTINCT * FROM security_incidents)
WHERE incident_id IS NOT NULL AND severity_level IN ('LOW', 'MEDIUM', 'HIGH', 'CRITICAL')
