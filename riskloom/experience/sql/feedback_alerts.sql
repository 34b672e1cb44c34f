-- uses: feedback_aggregation_daily
SELECT process_date + 1 AS alert_date, survey_type, customer_segment,
       CASE WHEN nps <= -20 THEN 'POOR_NPS' WHEN satisfaction <= 5 THEN 'LOW_SATISFACTION'
            WHEN volume <= 10 THEN 'LOW_RESPONSE_RATE' ELSE 'NEGATIVE_TREND' END AS alert_type,
       CASE WHEN nps <= -20 OR satisfaction <= 4 THEN 'HIGH' WHEN nps <= 0 OR satisfaction <= 6 THEN 'MEDIUM'
            ELSE 'LOW' END AS severity,
       nps AS nps_score, satisfaction AS satisfaction_score, volume AS response_volume, key_themes AS key_issues
FROM (SELECT *, nps_score AS nps, avg_satisfaction_score AS satisfaction, response_count AS volume
      FROM feedback_aggregation_daily)
WHERE nps <= 10 OR satisfaction <= 7 OR volume <= 20
