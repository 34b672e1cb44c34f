-- uses: accepted_answers
WITH counts AS (
    SELECT scope, process_date, survey_type, term, count(*) AS occurrences
    FROM (SELECT *, unnest(regexp_extract_all(lower(response_text), '\p{L}+')) AS term FROM accepted_answers),
         unnest(['ALL', 'DETRACTORS']) scopes(scope)
    WHERE (scope = 'ALL' OR response_value <= 6)
      AND term NOT IN (SELECT code FROM reference_data WHERE kind = 'STOPWORD')
    GROUP BY ALL
), weighted AS (
    SELECT *, occurrences * ln(1 + count(DISTINCT (process_date, survey_type)) OVER (PARTITION BY scope)
                                   / count(*) OVER (PARTITION BY scope, term)) AS tf_idf
    FROM counts
)
SELECT scope, process_date, survey_type,
       row_number() OVER (PARTITION BY scope, process_date, survey_type ORDER BY round(tf_idf, 6) DESC, term)::INT
           AS term_rank,
       term, occurrences, tf_idf
FROM weighted QUALIFY term_rank <= 5
