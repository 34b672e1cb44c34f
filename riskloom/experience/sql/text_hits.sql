-- The lexicon's findings in every distinct message, answer and post.
-- uses: social_mentions_ingest
WITH texts AS (
    SELECT message_content AS text FROM interaction_events
    UNION SELECT response_text FROM feedback_responses
    UNION SELECT content FROM social_mentions_ingest
), words AS (
    SELECT text, unnest(words || ['']) AS word, unnest([''] || words) AS before
    FROM (SELECT text, regexp_extract_all(lower(text), '\p{L}+') AS words FROM texts WHERE text IS NOT NULL)
), found AS (
    SELECT *, before IN (SELECT code FROM reference_data WHERE kind = 'NEGATOR') AS negated
    FROM words LEFT JOIN reference_data ON kind = 'WORD' AND code = word
)
SELECT text, count(*) FILTER (if(negated, polarity < 0, polarity > 0))::INT AS positive_hits,
       count(*) FILTER (if(negated, polarity > 0, polarity < 0))::INT AS negative_hits,
       list_sort(list_distinct(list(if(negated, NULL, emotion)))) AS emotions,
       list_sort(list_distinct(list(category))) AS topics
FROM found GROUP BY 1
