-- uses: journey_steps
SELECT journey_type, touchpoint_type AS from_touchpoint, next_touchpoint AS to_touchpoint, n AS transition_count,
       done AS completed_count, n / sum(n) OVER origin AS probability,
       eligible AND row_number() OVER (origin ORDER BY eligible DESC, done DESC, next_touchpoint) = 1 AS is_next_best
FROM (
    SELECT journey_type, touchpoint_type, next_touchpoint, count(*) AS n, count(*) FILTER (completed) AS done,
           done > 0 AND next_touchpoint <> touchpoint_type AS eligible
    FROM journey_steps WHERE next_touchpoint IS NOT NULL GROUP BY 1, 2, 3
)
WINDOW origin AS (PARTITION BY journey_type, touchpoint_type)
