-- uses: pattern_features_7d
WITH long AS (
    FROM pattern_features_7d UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (customer_id, feature_date))))
), past AS (
    SELECT feature, avg(value) AS mean, stddev_samp(value) AS deviation
    FROM long WHERE feature_date < '2024-01-29' GROUP BY 1
), scores AS (
    SELECT *, coalesce((value - mean) / nullif(deviation, 0), 0) AS z,
           coalesce(abs(z) / nullif(sum(abs(z)) OVER (PARTITION BY customer_id, feature_date), 0), 1 / 7) AS share
    FROM long LEFT JOIN past USING (feature)
)
SELECT customer_id, feature_date,
       max(z) FILTER (feature = 'avg_transaction_amount_7d') AS z_amount,
       max(z) FILTER (feature = 'transaction_frequency_7d') AS z_frequency,
       max(z) FILTER (feature = 'unique_merchants_7d') AS z_merchants,
       max(z) FILTER (feature = 'weekend_activity_ratio') AS z_weekend,
       max(z) FILTER (feature = 'high_risk_merchant_ratio') AS z_high_risk,
       max(z) FILTER (feature = 'cross_border_transaction_ratio') AS z_cross_border,
       max(z) FILTER (feature = 'customer_tenure_days') AS z_tenure,
       map(list(feature ORDER BY feature), list(share ORDER BY feature)) AS feature_importance,
       coalesce(list(feature ORDER BY feature) FILTER (abs(z) >= 2), []) AS risk_factors
FROM scores GROUP BY 1, 2
