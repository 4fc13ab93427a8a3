WITH padded AS (
    SELECT lang, ' ' || trim(regexp_replace(lower(text), '[^\p{L}]+', ' ', 'g')) || ' ' AS text
    FROM language_samples
    WHERE lang IS NOT NULL AND regexp_matches(text, '\p{L}')
),
grams AS (
    SELECT lang, unnest(list_transform(range(1, length(text) - 1), lambda i: substr(text, i, 3))) AS gram
    FROM padded
)
SELECT lang, gram, count(*) AS n FROM grams GROUP BY ALL
