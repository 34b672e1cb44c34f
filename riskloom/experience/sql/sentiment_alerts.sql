-- uses: sentiment_analysis_daily
SELECT process_date + 1 AS alert_date, customer_id, channel AS affected_channels,
       [if(trend_direction = 'DECLINING', 'NEGATIVE_TREND', 'ATTENTION_REQUIRED'), 'HIGHLY_NEGATIVE',
        'EXTREMELY_NEGATIVE'][grade] AS alert_type,
       ['HIGH', 'HIGH', 'CRITICAL'][grade] AS severity,
       ['MONITOR_CLOSELY', 'PROACTIVE_OUTREACH', 'IMMEDIATE_ESCALATION'][grade] AS recommended_action,
       sentiment_score, emotion_indicators
FROM (SELECT *, 1 + (sentiment_score <= -0.4)::INT + (sentiment_score <= -0.7)::INT AS grade
      FROM sentiment_analysis_daily WHERE alert_threshold_met)
