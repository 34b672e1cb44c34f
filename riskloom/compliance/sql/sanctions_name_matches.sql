-- uses: name_scores
SELECT customer_id, list_id, entity_name, list_source, match_score,
       coalesce(match_score < 90 AND home_country <> jurisdiction, false) AS auto_cleared
FROM name_scores JOIN sanctions_lists USING (entity_name, list_source)
JOIN customer_profiles ON customer_name = spelling
