-- uses: accepted_contacts
WITH days AS (
    SELECT process_date, customer_id, count(*) AS total_interactions,
           histogram(channel)::MAP(VARCHAR, BIGINT) AS channel_mix,
           first(channel ORDER BY uses DESC, channel) AS preferred_channel, avg(duration) AS avg_interaction_duration,
           count(*) FILTER (resolution_status = 'RESOLVED') / count(*) AS resolution_rate,
           count(*) FILTER (resolution_status = 'ESCALATED') AS escalation_count,
           sum(satisfaction_score) / count(satisfaction_score) AS today
    FROM (SELECT *, count(*) OVER (PARTITION BY process_date, customer_id, channel) AS uses FROM accepted_contacts)
    GROUP BY 1, 2
)
SELECT * EXCLUDE (today), CASE sign(today - (
    SELECT sum(satisfaction_score) / count(satisfaction_score) FROM accepted_contacts e
    WHERE e.customer_id = days.customer_id AND e.process_date BETWEEN days.process_date - 7 AND days.process_date - 1
)) WHEN 1 THEN 'IMPROVING' WHEN -1 THEN 'DECLINING' ELSE 'STABLE' END AS satisfaction_trend
FROM days
