-- uses: accepted_logins
SELECT process_date, user_id, count(*) FILTER (auth_result = 'FAILURE') / count(*) AS failure_rate,
       list_max(list_transform(string_split(
           string_agg(if(auth_result = 'FAILURE', 'x', ' '), '' ORDER BY event_timestamp, activity_id), ' '
       ), lambda run: length(run))) AS longest_failure_run,
       count(DISTINCT device_fingerprint) FILTER (first_day = process_date) AS new_devices
FROM (SELECT *, min(process_date) OVER (PARTITION BY user_id, device_fingerprint) AS first_day FROM accepted_logins)
GROUP BY 1, 2
