SELECT r.*, timezone('UTC', submission_date)::DATE AS process_date, coalesce(category, 'UNKNOWN') AS survey_type
FROM feedback_responses r LEFT JOIN reference_data ON kind = 'SURVEY' AND code = survey_id
WHERE customer_id IS NOT NULL AND survey_id IS NOT NULL AND coalesce(response_value, 1) BETWEEN 1 AND 10
  AND coalesce(length(response_text), 0) <= 2000
