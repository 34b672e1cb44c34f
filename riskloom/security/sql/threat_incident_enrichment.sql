-- uses: accepted_incidents, threat_feed_ingest
SELECT DISTINCT ON (incident_number)
       incident_id, event_timestamp, severity_level, source_ip,
       count(indicator_id) OVER (PARTITION BY incident_number) AS indicator_count,
       indicator_id, threat_category AS indicator_category, confidence_score
FROM accepted_incidents LEFT JOIN threat_feed_ingest ON ip_address = source_ip AND first_seen <= event_timestamp
ORDER BY confidence_score DESC NULLS LAST, indicator_id
