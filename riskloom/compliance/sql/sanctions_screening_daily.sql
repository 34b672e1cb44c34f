-- uses: name_scores, sanctions_list_merge
SELECT customer_id, DATE '2024-02-12' AS process_date, count(match_score) AS total_matches,
       count(*) FILTER (match_score < 90 AND home_country <> jurisdiction) AS auto_cleared_matches,
       coalesce(max(match_score), 0) AS highest_match_score,
       CASE WHEN highest_match_score >= 90 THEN 'HIGH_RISK' WHEN highest_match_score >= 70 THEN 'MEDIUM_RISK'
            ELSE 'LOW_RISK' END AS sanction_risk_level,
       total_matches > auto_cleared_matches AS requires_manual_review,
       highest_match_score >= 95 AS escalation_required, DATE '2024-02-12' AS last_screening_date
FROM customer_profiles
LEFT JOIN (name_scores JOIN sanctions_list_merge USING (entity_name, list_source)) ON customer_name = spelling
WHERE regexp_matches(customer_name, '[\p{L}\p{Nd}]')
GROUP BY 1
