-- uses: user_habits, behavior_profiles_daily
WITH versions AS (
    (SELECT DISTINCT ON (user_id) * FROM user_habits WHERE days = 28 ORDER BY baseline_date)
    UNION ALL
    SELECT h.* FROM user_habits h JOIN behavior_profiles_daily p
      ON p.user_id = h.user_id AND h.baseline_date = p.process_date + 1
    WHERE days = 1 AND behavior_change_flag AND profile_confidence >= 90
)
SELECT DISTINCT ON (user_id) user_id, baseline_date, typical_hours, typical_locations,
       count(*) OVER (PARTITION BY user_id) - 1 AS refresh_count
FROM versions ORDER BY days, baseline_date DESC
