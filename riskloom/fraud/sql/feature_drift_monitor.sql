-- uses: pattern_features_7d
WITH long AS (
    SELECT feature, value, date_trunc('week', feature_date)::DATE AS week_start, feature_date < '2024-01-29' AS early
    FROM pattern_features_7d UNPIVOT (value FOR feature IN (COLUMNS(* EXCLUDE (customer_id, feature_date))))
), edges AS (
    SELECT feature, [sorted[(k * len(sorted) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT feature, list(value ORDER BY value) AS sorted FROM long WHERE early GROUP BY 1)
), binned AS (
    SELECT *, (len([edge FOR edge IN edges IF edge < value]) = bin)::INT AS inside
    FROM long LEFT JOIN edges USING (feature), range(10) bins(bin)
)
SELECT feature, week_start, row_count, sum((w - r) * ln(w / r)) AS psi, coalesce(psi > 0.1, false) AS is_drifted
FROM (SELECT feature, week_start, bin, count(*) AS row_count, greatest(avg(inside), 1e-4) AS w FROM binned GROUP BY ALL)
LEFT JOIN (SELECT feature, bin, greatest(avg(inside), 1e-4) AS r FROM binned WHERE early GROUP BY ALL)
USING (feature, bin)
GROUP BY 1, 2, 3
