-- uses: auth_analytics_daily
SELECT process_date, user_id, total_attempts, coalesce(len(history), 0)::INT AS history_days,
       list_avg(history) AS history_mean,
       CASE WHEN list_unique(history) > 1
            THEN (total_attempts - history_mean) / list_stddev_samp(history) END AS z_score,
       coalesce(round(abs(z_score), 6) >= 3, false) AS is_anomaly
FROM (SELECT *, list(total_attempts) OVER (
          PARTITION BY user_id ORDER BY process_date ROWS BETWEEN 7 PRECEDING AND 1 PRECEDING) AS history
      FROM auth_analytics_daily)
