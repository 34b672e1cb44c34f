-- uses: sanctions_screening_daily
SELECT customer_id, process_date AS alert_date, highest_match_score AS match_score, 'MULTIPLE' AS sanctions_list,
       'PENDING' AS status
FROM sanctions_screening_daily WHERE requires_manual_review
