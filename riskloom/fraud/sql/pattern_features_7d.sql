-- uses: customer_weeks
SELECT * EXCLUDE (label) FROM customer_weeks
