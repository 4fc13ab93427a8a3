WITH
-- include articles,
totals AS (
    SELECT source, count(*) - count(known_country) AS unknown_rows, count(known_country) AS known_rows
    FROM articles
    WHERE named_source IS NOT NULL
    GROUP BY source
),
commonest AS (
    SELECT source, known_country, count(*) AS n
    FROM articles
    WHERE known_country IS NOT NULL
    GROUP BY source, known_country
    QUALIFY row_number() OVER (PARTITION BY source ORDER BY n DESC, known_country) = 1
)
SELECT source, unknown_rows, known_country AS proposed_country, coalesce(n, 0) AS support, known_rows
FROM totals LEFT JOIN commonest USING (source)
WHERE unknown_rows > 0
