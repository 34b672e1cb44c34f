-- uses: sanctions_screening_daily, false_positive_rates, sanctions_list_merge
SELECT DATE '2024-02-12' AS metric_date, count(*) AS customers_screened,
       count(*) FILTER (requires_manual_review) AS matches_found, matches_found AS manual_reviews_required,
       count(*) FILTER (auto_cleared_matches > 0) AS auto_cleared,
       (round(10000 * count(*) / (SELECT nullif(count(*), 0) FROM customer_profiles)) / 100)::DECIMAL(5, 2)
           AS coverage_pct,
       (SELECT r.false_positive_rate FROM false_positive_rates r
        WHERE r.case_type = 'SANCTIONS' AND r.metric_date = '2024-02-12') AS false_positive_rate,
       (SELECT count(*) FROM sanctions_list_merge WHERE effective_date >= '2024-02-05') AS recent_list_entries
FROM sanctions_screening_daily
