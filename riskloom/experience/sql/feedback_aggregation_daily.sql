-- uses: accepted_answers, text_hits
WITH answers AS (
    SELECT process_date, survey_type, coalesce(customer_segment, 'UNKNOWN') AS customer_segment,
           response_value AS value, coalesce(positive_hits - negative_hits, 0) AS balance, topics
    FROM accepted_answers LEFT JOIN customer_profiles USING (customer_id) LEFT JOIN text_hits ON text = response_text
), scores AS (
    SELECT process_date, survey_type, customer_segment, count(*) AS response_count,
           (round(100 * sum(value) / count(value)) / 100)::DECIMAL(4, 2) AS avg_satisfaction_score,
           (round(10000 * sum((value >= 9)::INT - (value <= 6)::INT) / count(value)) / 100)::DECIMAL(5, 2) AS nps_score,
           count(*) FILTER (balance > 0) AS positive_count, count(*) FILTER (balance = 0) AS neutral_count,
           count(*) FILTER (balance < 0) AS negative_count
    FROM answers GROUP BY ALL
), themes AS (
    SELECT process_date, survey_type, customer_segment,
           array_to_string(list(topic ORDER BY n DESC, topic)[:3], ', ') AS key_themes,
           array_to_string((list(topic ORDER BY unhappy DESC, topic) FILTER (unhappy > 0))[:3], ', ')
               AS improvement_areas
    FROM (SELECT process_date, survey_type, customer_segment, topic, count(*) AS n,
                 count(*) FILTER (balance < 0) AS unhappy
          FROM answers, unnest(topics) items(topic) GROUP BY ALL)
    GROUP BY ALL
)
FROM scores LEFT JOIN themes USING (process_date, survey_type, customer_segment)
