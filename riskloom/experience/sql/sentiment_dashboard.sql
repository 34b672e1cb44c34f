-- uses: distinct_contacts, social_mentions_ingest, sentiment_analysis_daily
WITH items AS (
    SELECT process_date, event_id FROM distinct_contacts WHERE message_content IS NOT NULL
    UNION ALL BY NAME SELECT post_timestamp::DATE AS process_date, platform FROM social_mentions_ingest
    UNION ALL BY NAME FROM sentiment_analysis_daily
)
SELECT process_date AS metric_date, count(event_id) AS customer_communications, count(platform) AS social_mentions,
       count(sentiment_score) AS total_analyzed, count(*) FILTER (alert_threshold_met) AS critical_alerts,
       (round((1000 * sum(sentiment_score))::BIGINT / total_analyzed) / 1000)::DECIMAL(4, 3) AS avg_sentiment_score,
       (round(10000 * sum((sentiment_category = 'NEGATIVE')::INT) / total_analyzed) / 100)::DECIMAL(5, 2)
           AS negative_pct,
       (round(10000 * sum((sentiment_category = 'POSITIVE')::INT) / total_analyzed) / 100)::DECIMAL(5, 2)
           AS positive_pct
FROM items GROUP BY 1
