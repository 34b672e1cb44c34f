SELECT customer_id, timezone('UTC', submission_date)::DATE AS segment_date, count(*) AS feedback_frequency,
       (round(100 * (count(*) FILTER (response_value >= 9) - count(*) FILTER (response_value <= 6)) / count(*))
        / 100)::DECIMAL(3, 2) AS avg_nps,
       CASE WHEN sum(response_value - 8) >= 0 THEN 'HIGH' WHEN sum(response_value - 6) >= 0 THEN 'MEDIUM'
            ELSE 'LOW' END AS satisfaction_level,
       (round(100 * count(*) * sum(response_value) / count(response_value)) / 100)::DECIMAL(20, 2) AS engagement_score
FROM feedback_responses WHERE customer_id IS NOT NULL GROUP BY 1, 2
