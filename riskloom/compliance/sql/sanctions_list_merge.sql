-- uses: feed_entries
WITH listings AS (
    SELECT entry ->> 'name' AS entity_name, feed AS list_source,
           if(feed = 'UN', 'INDIVIDUAL', entry ->> 'type') AS entity_type,
           if(feed = 'UN', 'ASSET_FREEZE', entry ->> 'sanction_type') AS sanction_type,
           try_cast(regexp_extract(entry ->> if(feed = 'UN', 'listed_on', 'date'), '^\d{4}-\d\d-\d\d$')
                    AS DATE) AS listed,
           received_at, payload_id, position
    FROM feed_entries WHERE feed IN ('OFAC', 'UN')
    QUALIFY bool_and(entity_name || entity_type || sanction_type || listed IS NOT NULL) OVER (PARTITION BY payload_id)
), delivered AS (
    SELECT entity_name, list_source,
           first(entity_type ORDER BY received_at, payload_id, position) AS first_type,
           first(sanction_type ORDER BY received_at, payload_id, position) AS first_sanction,
           last(listed ORDER BY received_at, payload_id, position) AS last_date
    FROM listings GROUP BY ALL
)
SELECT entity_name, list_source, if(list_id IS NULL, first_type, entity_type) AS entity_type, aliases, jurisdiction,
       if(list_id IS NULL, first_sanction, sanction_type) AS sanction_type,
       coalesce(last_date, effective_date) AS effective_date, confidence_score,
       CASE WHEN list_id IS NULL THEN 'INSERTED' WHEN last_date IS NULL THEN 'KEPT' ELSE 'UPDATED' END AS merge_action
FROM sanctions_lists FULL JOIN delivered USING (entity_name, list_source)
