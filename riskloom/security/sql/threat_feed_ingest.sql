-- uses: feed_entries
SELECT DISTINCT ON (indicator_id)
       entry ->> 'indicator_id' AS indicator_id, entry ->> 'ip_address' AS ip_address,
       entry ->> 'threat_category' AS threat_category, (entry ->> 'confidence_score')::DOUBLE AS confidence_score,
       timezone('UTC', try_cast(entry ->> 'first_seen' AS TIMESTAMPTZ)) AS first_seen,
       count(*) OVER (PARTITION BY indicator_id) AS deliveries
FROM feed_entries
WHERE feed = 'THREAT' AND indicator_id IS NOT NULL AND first_seen IS NOT NULL
  AND coalesce(confidence_score, 0) BETWEEN 0 AND 100
ORDER BY received_at DESC, payload_id DESC, position DESC
