-- uses: feedback_aggregation_daily
WITH themes AS (
    SELECT process_date AS trend_date, topic, count(*) AS mentions, sum(avg_satisfaction_score) AS total,
           count(avg_satisfaction_score) AS n
    FROM feedback_aggregation_daily, unnest(string_split(key_themes, ', ')) items(topic) GROUP BY ALL
), week_before AS (
    SELECT process_date + 7 AS trend_date, sum(avg_satisfaction_score) AS total, count(avg_satisfaction_score) AS n
    FROM feedback_aggregation_daily GROUP BY ALL
)
SELECT trend_date, topic AS topic_category, mentions AS mention_count, t.total::DOUBLE / t.n AS sentiment_score,
       mentions * sentiment_score AS impact_score,
       CASE sign(t.total * w.n - w.total * t.n) WHEN 1 THEN 'IMPROVING' WHEN -1 THEN 'DECLINING' ELSE 'STABLE' END
           AS trend_direction
FROM themes t LEFT JOIN week_before w USING (trend_date)
