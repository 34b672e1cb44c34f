-- uses: accepted_contacts
SELECT process_date, channel, count(*) AS interaction_count, count(DISTINCT customer_id) AS customer_count,
       count(*) FILTER (resolution_status = 'RESOLVED') / count(*) AS resolution_rate,
       avg(satisfaction_score) AS avg_satisfaction, category AS channel_type, effectiveness_rating,
       sum(cost_per_interaction)::DECIMAL(25, 2) AS total_cost
FROM accepted_contacts LEFT JOIN reference_data ON kind = 'CHANNEL' AND code = channel
GROUP BY ALL
