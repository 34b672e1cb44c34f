-- uses: accepted_answers
WITH days AS (
    SELECT process_date, survey_type, count(*) AS n,
           sum((response_value >= 9)::INT - (response_value <= 6)::INT) AS balance
    FROM accepted_answers WHERE response_value IS NOT NULL GROUP BY ALL
)
SELECT d.process_date, d.survey_type, d.n AS rated_answers,
       (round(10000 * d.balance / d.n) / 100)::DECIMAL(5, 2) AS nps_score,
       (round(10000 * sum(e.balance) / sum(e.n)) / 100)::DECIMAL(5, 2) AS previous_nps_score,
       CASE sign(d.balance * sum(e.n) - sum(e.balance) * d.n)
           WHEN 1 THEN 'IMPROVING' WHEN -1 THEN 'DECLINING' ELSE 'STABLE' END AS nps_trend
FROM days d LEFT JOIN days e
  ON e.survey_type = d.survey_type AND e.process_date BETWEEN d.process_date - 7 AND d.process_date - 1
GROUP BY d.process_date, d.survey_type, d.n, d.balance
