-- uses: threat_intelligence_daily
SELECT process_date AS summary_date, count(*) AS total_threats, count(*) FILTER (avg_severity >= 8) AS critical_threats,
       sum(new_threat_vectors)::BIGINT AS new_vectors, avg(trend_score) AS trend_score
FROM threat_intelligence_daily GROUP BY 1
