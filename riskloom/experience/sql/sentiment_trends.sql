-- uses: sentiment_analysis_daily
WITH topics AS (
    SELECT process_date, channel, topic, sum(sentiment_score) AS total, count(*) AS n,
           bool_or(alert_threshold_met) AS alerted
    FROM sentiment_analysis_daily, unnest(string_split(topic_categories, ', ')) items(topic) GROUP BY ALL
), channels AS (
    SELECT process_date, channel, sum(sentiment_score) AS total, count(*) AS n
    FROM sentiment_analysis_daily GROUP BY ALL
)
SELECT t.process_date AS trend_date, t.channel, topic AS topic_category,
       CASE sign(t.total * w.n - w.total * t.n) WHEN 1 THEN 'IMPROVING' WHEN -1 THEN 'DECLINING' ELSE 'STABLE' END
           AS sentiment_movement,
       t.n - coalesce(y.n, 0) AS volume_change, alerted AS alert_generated
FROM topics t
LEFT JOIN channels w ON w.channel = t.channel AND w.process_date = t.process_date - 7
LEFT JOIN channels y ON y.channel = t.channel AND y.process_date = t.process_date - 1
