-- uses: sar_generation_daily
SELECT ['DETAIL', 'TYPE', 'TOTAL'][1 + grouping(c.suspicious_activity_type) + grouping(c.filing_priority)]
           AS report_level,
       coalesce(c.suspicious_activity_type, 'ALL') AS suspicious_activity_type,
       coalesce(c.filing_priority, 'ALL') AS filing_priority,
       count(*) AS candidates, count(*) FILTER (sar_threshold_met) AS requiring_filing,
       count(*) FILTER (regulatory_deadline <= '2024-02-19') AS approaching_deadlines,
       count(*) FILTER (sar_threshold_met AND regulatory_deadline < '2024-02-12') AS regulatory_breaches
FROM sar_generation_daily c GROUP BY ROLLUP (c.suspicious_activity_type, c.filing_priority)
