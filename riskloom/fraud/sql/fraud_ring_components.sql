-- uses: shared_merchant_links
WITH RECURSIVE links AS (
    SELECT customer_a AS customer_id, customer_b AS other FROM shared_merchant_links
    UNION ALL SELECT customer_b, customer_a FROM shared_merchant_links
), reach AS (
    SELECT customer_id, customer_id AS reached FROM links
    UNION SELECT reach.customer_id, other FROM reach JOIN links ON links.customer_id = reached
)
SELECT customer_id, ring_id, count(*) OVER ring AS ring_size,
       (sum(degree) OVER ring // 2)::BIGINT AS ring_links, degree
FROM (SELECT customer_id, min(reached) AS ring_id FROM reach GROUP BY 1)
JOIN (SELECT customer_id, count(*) AS degree FROM links GROUP BY 1) USING (customer_id)
WINDOW ring AS (PARTITION BY ring_id)
