-- uses: distinct_activities
FROM distinct_activities
WHERE activity_type = 'LOGIN' AND user_id IS NOT NULL AND coalesce(risk_score, 0) BETWEEN 0 AND 100
