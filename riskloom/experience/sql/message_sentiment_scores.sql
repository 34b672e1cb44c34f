-- uses: distinct_contacts, text_hits
SELECT event_id, customer_id, positive_hits, negative_hits,
       (positive_hits - negative_hits) / greatest(positive_hits + negative_hits, 1) AS sentiment_score,
       ['NEGATIVE', 'NEUTRAL', 'POSITIVE'][sign(sentiment_score) + 2] AS sentiment_category, emotions, topics
FROM distinct_contacts JOIN text_hits ON text = message_content
WHERE customer_id IS NOT NULL AND length(text) BETWEEN 1 AND 5000
