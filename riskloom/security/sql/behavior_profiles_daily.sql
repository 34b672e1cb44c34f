-- uses: accepted_activities, behavior_baseline_build
WITH days AS (
    SELECT process_date, a.user_id, baseline_date, active_days, count(*) AS n,
           count(*) FILTER (NOT list_contains(typical_hours, hour)) AS h,
           count(*) FILTER (NOT list_contains(typical_locations, location)) AS l
    FROM accepted_activities a
    ASOF LEFT JOIN behavior_baseline_build b ON a.user_id = b.user_id AND process_date >= baseline_date
    GROUP BY ALL
)
SELECT process_date, user_id, baseline_date, (50 * (h + l) // n)::INT AS deviation_score,
       if(h > n / 2, ['UNUSUAL_HOURS'], []) || if(l > n / 2, ['UNUSUAL_LOCATION'], []) AS anomaly_indicators,
       least(100, 10 * coalesce(active_days, 0)) AS profile_confidence,
       CASE WHEN deviation_score >= 80 THEN 'HIGH' WHEN deviation_score >= 50 THEN 'MEDIUM' ELSE 'LOW' END
           AS risk_category,
       deviation_score >= 60 AS behavior_change_flag,
       CASE risk_category WHEN 'HIGH' THEN 'STEP_UP_AUTHENTICATION' WHEN 'MEDIUM' THEN 'MONITOR' ELSE 'NONE' END
           AS recommended_action
FROM days
