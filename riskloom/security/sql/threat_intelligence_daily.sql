-- uses: accepted_incidents, threat_feed_ingest
WITH incidents AS (
    SELECT *, event_timestamp::DATE AS process_date, coalesce(category, 'OTHER') AS threat_category,
           min(process_date) OVER (PARTITION BY threat_vector) AS vector_first_day
    FROM accepted_incidents LEFT JOIN reference_data ON kind = 'THREAT' AND code = incident_type
)
SELECT process_date, threat_category, count(*) AS incident_count,
       avg(CASE severity_level WHEN 'LOW' THEN 2 WHEN 'MEDIUM' THEN 5 WHEN 'HIGH' THEN 8 ELSE 10 END) AS avg_severity,
       (SELECT count(*) FROM threat_feed_ingest f WHERE f.threat_category = i.threat_category
          AND first_seen::DATE = i.process_date AND confidence_score >= 80) AS high_confidence_indicators,
       count(DISTINCT threat_vector) FILTER (vector_first_day = process_date) AS new_threat_vectors,
       count(*) FILTER (mitigation_status = 'MITIGATED') / count(*) AS mitigation_effectiveness,
       7 * count(*) / (SELECT nullif(count(*), 0) FROM incidents e WHERE e.threat_category = i.threat_category
                         AND e.process_date BETWEEN i.process_date - 7 AND i.process_date - 1) AS trend_score
FROM incidents i GROUP BY 1, 2
