-- uses: distinct_transactions
WITH usual AS (
    SELECT customer_id, first(location_country ORDER BY n DESC, location_country) AS usual_country
    FROM (SELECT customer_id, location_country, count(*) AS n FROM distinct_transactions
          WHERE location_country IS NOT NULL GROUP BY ALL)
    GROUP BY ALL
), ordered AS (
    SELECT *,
        (epoch_us(transaction_timestamp) - epoch_us(lag(transaction_timestamp) OVER (
            PARTITION BY customer_id ORDER BY transaction_timestamp, transaction_id))) / 1e6 AS pause,
        row_number() OVER (
            PARTITION BY customer_id, merchant_id ORDER BY transaction_timestamp, transaction_id) AS visit
    FROM distinct_transactions WHERE customer_id IS NOT NULL
)
SELECT transaction_id, customer_id, pause AS seconds_since_previous, usual_country, list_filter([
    CASE WHEN merchant_id IS NOT NULL AND visit = 1 THEN 'NEW_MERCHANT' END,
    CASE WHEN pause < 60 THEN 'RAPID_REPEAT' END,
    CASE WHEN location_country <> usual_country THEN 'UNUSUAL_COUNTRY' END
], lambda rule: rule IS NOT NULL) AS triggered_rules
FROM ordered LEFT JOIN usual USING (customer_id)
