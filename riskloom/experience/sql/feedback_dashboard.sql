-- uses: feedback_aggregation_daily
WITH days AS (
    SELECT timezone('UTC', submission_date)::DATE AS process_date, count(*) AS total,
           count(DISTINCT customer_id) AS respondents
    FROM feedback_responses GROUP BY 1
), targets AS (
    SELECT process_date, count(code) AS running, sum(response_target) AS target
    FROM days LEFT JOIN reference_data
      ON kind = 'SURVEY' AND process_date BETWEEN active_period_start AND active_period_end
    GROUP BY 1
), scores AS (
    SELECT process_date, round((100 * sum(nps_score))::BIGINT / count(nps_score)) / 100 AS nps,
           round((100 * sum(avg_satisfaction_score))::BIGINT / count(avg_satisfaction_score)) / 100 AS satisfaction,
           sum(response_count) FILTER (negative_count > positive_count) AS unhappy
    FROM feedback_aggregation_daily GROUP BY 1
), issues AS (
    SELECT process_date, array_to_string(list(improvement_areas ORDER BY n DESC, improvement_areas)[:3], ', ') AS top
    FROM (SELECT process_date, improvement_areas, count(*) AS n FROM feedback_aggregation_daily
          WHERE improvement_areas IS NOT NULL GROUP BY ALL)
    GROUP BY 1
)
SELECT process_date AS metric_date, total AS total_responses, respondents AS unique_respondents,
       running AS active_surveys, (round(10000 * total / nullif(target, 0)) / 100)::DECIMAL(18, 2) AS response_rate,
       nps::DECIMAL(5, 2) AS nps_score, satisfaction::DECIMAL(4, 2) AS avg_satisfaction,
       (round(10000 * coalesce(unhappy, 0) / total) / 100)::DECIMAL(5, 2) AS negative_feedback_pct, top AS top_issues
FROM days JOIN targets USING (process_date) LEFT JOIN scores USING (process_date) LEFT JOIN issues USING (process_date)
