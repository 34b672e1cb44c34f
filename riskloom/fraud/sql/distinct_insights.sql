SELECT DISTINCT * REPLACE (timezone('UTC', insight_timestamp) AS insight_timestamp)
FROM pattern_insights
