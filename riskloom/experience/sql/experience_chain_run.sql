-- uses: customer_interactions_daily, feedback_aggregation_daily, journey_mapping_daily, sentiment_analysis_daily
WITH days AS (
    SELECT DATE '2024-01-01' + n::INT AS process_date FROM range(43) offsets(n)
), counters AS (
    SELECT 'customer_interactions_daily' AS job_id, process_date, MAP {
        'records_processed': count(customer_id), 'interaction_volume': sum(total_interactions)
    } AS metrics FROM days LEFT JOIN customer_interactions_daily USING (process_date) GROUP BY 2
    UNION ALL SELECT 'feedback_aggregation_daily', process_date, MAP {
        'records_processed': count(survey_type), 'feedback_volume': sum(response_count)
    } FROM days LEFT JOIN feedback_aggregation_daily USING (process_date) GROUP BY 2
    UNION ALL SELECT 'journey_mapping_daily', process_date, MAP {
        'records_processed': count(session_id), 'friction_point_count': sum(friction_count)
    } FROM days LEFT JOIN journey_mapping_daily USING (process_date) GROUP BY 2
    UNION ALL SELECT 'sentiment_analysis_daily', process_date, MAP {
        'records_processed': count(channel), 'negative_sentiment_alerts': count(*) FILTER (alert_threshold_met),
        'sentiment_trend_changes': count(*) FILTER (trend_direction <> 'STABLE')
    } FROM days LEFT JOIN sentiment_analysis_daily USING (process_date) GROUP BY 2
)
SELECT job_id, process_date, entry.key AS metric, coalesce(entry.value, 0)::BIGINT AS metric_value,
       metric_value - lag(metric_value) OVER (PARTITION BY job_id, metric ORDER BY process_date) AS daily_change,
       'COMPLETED' AS job_status
FROM (SELECT *, unnest(map_entries(metrics)) AS entry FROM counters)
