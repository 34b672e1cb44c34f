-- uses: labelled_insights
SELECT insight_timestamp::DATE AS metric_date,
       count(*) FILTER (fraud_probability >= 0.8 AND label) AS true_positives,
       count(*) FILTER (fraud_probability >= 0.8 AND NOT label) AS false_positives,
       count(*) FILTER (fraud_probability < 0.8 AND label) AS false_negatives,
       count(*) FILTER (fraud_probability < 0.8 AND NOT label) AS true_negatives,
       (true_positives + true_negatives) / count(*) AS accuracy, accuracy < 0.85 AS accuracy_breach
FROM labelled_insights GROUP BY 1
