-- One row per entry of each payload that is valid JSON.
SELECT feed, received_at, payload_id, generate_subscripts(entries, 1) - 1 AS position, unnest(entries) AS entry
FROM (
    SELECT *, (if(json_valid(body), body, '{}')::JSON -> CASE feed
        WHEN 'OFAC' THEN 'entities' WHEN 'UN' THEN 'results' WHEN 'THREAT' THEN 'indicators' ELSE 'data'
    END) -> '$[*]' AS entries
    FROM landed_feeds
)
