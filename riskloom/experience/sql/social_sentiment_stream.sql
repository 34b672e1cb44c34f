-- uses: social_mentions_ingest, text_hits
SELECT platform, post_timestamp::DATE AS post_date, count(*) AS post_count,
       count(*) FILTER (positive_hits > negative_hits) AS positive_posts,
       count(*) FILTER (positive_hits < negative_hits) AS negative_posts,
       (round(1000 * sum(positive_hits - negative_hits) / greatest(sum(positive_hits + negative_hits), 1))
        / 1000)::DECIMAL(4, 3) AS sentiment_score,
       sentiment_score <= -0.3 AS alert_threshold_met
FROM social_mentions_ingest JOIN text_hits ON text = content
WHERE length(content) BETWEEN 1 AND 5000 GROUP BY 1, 2
