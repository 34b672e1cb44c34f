-- Every customer and counterparty name against every entry of the merged list, by comparing all pairs.
-- uses: sanctions_list_merge
WITH spellings AS (
    SELECT customer_name AS spelling, NULL AS entity_name, NULL AS list_source FROM customer_profiles
    UNION SELECT counterparty_name, NULL, NULL FROM transaction_events
    UNION SELECT unnest([entity_name] || string_split(coalesce(aliases, ''), ';')), entity_name, list_source
    FROM sanctions_list_merge
), names AS MATERIALIZED (
    SELECT *, regexp_extract_all(upper(strip_accents(spelling)), '[\p{L}\p{Nd}]+') AS parts,
           array_to_string(list_sort(parts), ' ') AS name, length(name) AS size,
           array_to_string(list_distinct(regexp_extract_all(name, '[^ -~]')), '') AS foreign_letters
    FROM spellings WHERE size > 0
), pairs AS (
    -- The built-in distance counts bytes, so other characters are first mapped to single-byte ones.
    SELECT a.spelling, b.entity_name, b.list_source, greatest(a.size, b.size) AS longer,
           CASE WHEN strlen(a.name) = a.size AND strlen(b.name) = b.size THEN levenshtein(a.name, b.name)
                ELSE levenshtein(translate(a.name, a.foreign_letters || b.foreign_letters, stand_ins),
                                 translate(b.name, a.foreign_letters || b.foreign_letters, stand_ins)) END AS distance
    FROM names a, names b, (SELECT 'abcdefghijklmnopqrstuvwxyz!#$%&()*+,-./:;<=>?@[]^_`{|}~' AS stand_ins)
    WHERE a.list_source IS NULL AND b.list_source IS NOT NULL
      AND 100 * least(a.size, b.size) >= 85 * greatest(a.size, b.size)
)
SELECT spelling, entity_name, list_source, max(100 * (longer - distance) // longer)::INT AS match_score
FROM pairs WHERE 100 * (longer - distance) >= 85 * longer GROUP BY ALL
