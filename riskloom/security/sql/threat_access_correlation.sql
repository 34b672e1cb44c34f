-- uses: distinct_activities, threat_feed_ingest
SELECT indicator_id, user_id, confidence_score, count(*) AS hit_count,
       min(event_timestamp) AS first_hit, max(event_timestamp) AS last_hit,
       count(*) FILTER (activity_type = 'LOGIN' AND auth_result = 'FAILURE') AS failed_logins,
       count(*) FILTER (activity_type = 'ACCESS' AND access_granted) AS granted_accesses
FROM threat_feed_ingest JOIN distinct_activities USING (ip_address)
WHERE user_id IS NOT NULL AND event_timestamp BETWEEN first_seen - INTERVAL 24 HOUR AND first_seen + INTERVAL 24 HOUR
GROUP BY ALL
