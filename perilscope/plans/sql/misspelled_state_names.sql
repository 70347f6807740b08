-- uses: tagged_log
WITH pieces AS (
    SELECT row_no, country, regexp_extract_all(lower(location), '\p{L}+\P{L}*') AS words
    FROM tagged_log WHERE state IS NULL AND location IS NOT NULL
), phrases AS (
    SELECT country, regexp_replace(array_to_string(words[start:start + further], ''), '\P{L}+$', '') AS phrase,
        count(DISTINCT row_no) AS event_count
    FROM (SELECT *, generate_subscripts(words, 1) AS start FROM pieces), range(3) more(further)
    GROUP BY ALL
), compared AS (
    -- The edit distance counts bytes, so both texts are first spelled with one byte per character.
    SELECT *, array_to_string(list_distinct(string_split(phrase || lower(state), '')), '') AS alphabet,
        array_to_string(list_transform(range(33, 127), lambda code: chr(code::INT)), '') AS bytes
    FROM phrases JOIN listed_states USING (country)
    WHERE abs(length(phrase) - length(state)) <= 1 AND levenshtein(phrase, lower(state)) <= 4
)
SELECT phrase, state, event_count FROM compared
WHERE levenshtein(translate(phrase, alphabet, bytes), translate(lower(state), alphabet, bytes)) = 1
