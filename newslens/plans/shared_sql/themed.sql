phrases AS (
    SELECT theme, list(DISTINCT ' ' || phrase || ' ') AS phrases
    FROM (
        SELECT theme, lower(array_to_string(regexp_extract_all(term, '[\p{L}\p{Nd}]+'), ' ')) AS phrase
        FROM watch_terms
    )
    WHERE phrase <> ''
    GROUP BY theme
),
themed AS (
    SELECT a.*, p.theme
    FROM (SELECT *, ' ' || array_to_string(words, ' ') || ' ' AS spaced FROM articles) a
    JOIN phrases p ON len(list_filter(p.phrases, lambda phrase: contains(a.spaced, phrase))) > 0
)
