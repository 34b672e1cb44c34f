-- uses: sentiment_analysis_daily
WITH emotions AS (
    SELECT DISTINCT ON (customer_id, process_date) customer_id, process_date, emotion
    FROM sentiment_analysis_daily, unnest(string_split(emotion_indicators, ', ')) items(emotion)
    GROUP BY 1, 2, 3 ORDER BY count(*) DESC, emotion
)
SELECT customer_id, process_date AS profile_date,
       (round((1000 * sum(sentiment_score))::BIGINT / count(*)) / 1000)::DECIMAL(4, 3) AS avg_sentiment,
       round(round(stddev_samp(1000 * sentiment_score), 6)) / 1000 AS sentiment_volatility,
       max(emotion) AS dominant_emotion,
       CASE WHEN sum(sentiment_score + 0.5) <= 0 THEN 'HIGH' WHEN sum(sentiment_score + 0.2) <= 0 THEN 'MEDIUM'
            ELSE 'LOW' END AS risk_level
FROM sentiment_analysis_daily LEFT JOIN emotions USING (customer_id, process_date) GROUP BY 1, 2
