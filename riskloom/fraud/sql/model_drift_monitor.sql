-- uses: distinct_insights
WITH valid AS (
    SELECT pattern_detected, fraud_probability AS score, date_trunc('week', insight_timestamp)::DATE AS week_start,
           insight_timestamp < '2024-01-15' AS early
    FROM distinct_insights WHERE fraud_probability BETWEEN 0 AND 1
), edges AS (
    SELECT pattern_detected, [scores[(k * len(scores) + 9) // 10] FOR k IN range(1, 10)] AS edges
    FROM (SELECT pattern_detected, list(score ORDER BY score) AS scores FROM valid WHERE early GROUP BY 1)
), binned AS (
    SELECT *, (len([edge FOR edge IN edges IF edge < score]) = bin)::INT AS inside
    FROM valid LEFT JOIN edges USING (pattern_detected), range(10) bins(bin)
)
SELECT pattern_detected, week_start, insight_count, sum((w - r) * ln(w / r)) AS psi,
       coalesce(psi > 0.1, false) AS is_drifted
FROM (SELECT pattern_detected, week_start, bin, count(*) AS insight_count, greatest(avg(inside), 1e-4) AS w
      FROM binned GROUP BY ALL)
LEFT JOIN (SELECT pattern_detected, bin, greatest(avg(inside), 1e-4) AS r FROM binned WHERE early GROUP BY ALL)
USING (pattern_detected, bin)
GROUP BY 1, 2, 3
