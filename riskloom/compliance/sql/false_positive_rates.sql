WITH days AS (
    SELECT case_type, DATE '2024-01-01' + n::INT AS metric_date
    FROM unnest(['AML', 'SANCTIONS']) types(case_type), range(43) offsets(n)
)
SELECT days.case_type, metric_date, count(flag.flag_date) AS flag_count,
       count(*) FILTER (flag.investigation_status = 'FALSE_POSITIVE') AS false_positives,
       (round(10000 * false_positives / nullif(flag_count, 0)) / 100)::DECIMAL(5, 2) AS false_positive_rate
FROM days LEFT JOIN (SELECT case_type, unnest(flags) AS flag FROM case_management) f
  ON f.case_type = days.case_type AND flag.flag_date BETWEEN metric_date - 30 AND metric_date
GROUP BY 1, 2
