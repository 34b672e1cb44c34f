-- uses: feed_entries
WITH posts AS (
    SELECT received_at, payload_id, position::INT AS post_index, feed AS platform,
           if(feed = 'TWITTER', coalesce(entry ->> 'username', 'unknown'), NULL) AS author_handle,
           timezone('UTC', try_cast(entry ->> if(feed = 'TWITTER', 'created_at', 'created_time') AS TIMESTAMPTZ))
               AS post_timestamp,
           if(feed = 'TWITTER', entry ->> 'text', coalesce(entry ->> 'message', '')) AS content,
           coalesce((entry ->> if(feed = 'TWITTER', '$.public_metrics.like_count',
                                  '$.likes.summary.total_count'))::BIGINT, 0) AS like_count,
           if(feed = 'TWITTER', coalesce(entry ->> 'public_metrics', '{}'), '{"likes":' || like_count || '}')
               AS reach_metrics,
           if(feed = 'TWITTER', reach_metrics, NULL) AS engagement_metrics, 'MENTION' AS mention_type
    FROM feed_entries WHERE feed IN ('TWITTER', 'FACEBOOK')
    QUALIFY bool_and(post_timestamp IS NOT NULL AND content IS NOT NULL) OVER (PARTITION BY payload_id)
)
SELECT DISTINCT ON (platform, author_handle, post_timestamp, content) * EXCLUDE (received_at)
FROM posts ORDER BY received_at, payload_id, post_index
