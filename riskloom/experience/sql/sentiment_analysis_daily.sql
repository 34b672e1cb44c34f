-- uses: distinct_contacts, message_sentiment_scores
WITH days AS (
    SELECT process_date, customer_id, coalesce(channel, 'UNKNOWN') AS channel,
           (round(1000 * sum(positive_hits - negative_hits) / greatest(sum(positive_hits + negative_hits), 1))
            / 1000)::DECIMAL(4, 3) AS sentiment_score,
           ['NEGATIVE', 'NEUTRAL', 'POSITIVE'][sign(sum(positive_hits - negative_hits)) + 2] AS sentiment_category,
           nullif(array_to_string(list_sort(list_distinct(flatten(list(emotions)))), ', '), '') AS emotion_indicators,
           nullif(array_to_string(list_sort(list_distinct(flatten(list(topics)))), ', '), '') AS topic_categories
    FROM message_sentiment_scores JOIN distinct_contacts USING (event_id, customer_id) GROUP BY 1, 2, 3
)
SELECT *, CASE (
    SELECT sign(count(*) * days.sentiment_score - sum(e.sentiment_score)) FROM days e
    WHERE e.customer_id = days.customer_id AND e.process_date BETWEEN days.process_date - 7 AND days.process_date - 1
) WHEN 1 THEN 'IMPROVING' WHEN -1 THEN 'DECLINING' ELSE 'STABLE' END AS trend_direction,
       sentiment_score <= -0.3 AS alert_threshold_met
FROM days
