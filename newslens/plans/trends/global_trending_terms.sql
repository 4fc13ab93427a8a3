WITH
-- include articles,
major AS (
    SELECT source FROM articles WHERE named_source IS NOT NULL
    GROUP BY source ORDER BY count(*) DESC, source LIMIT 100
),
daily AS (
    SELECT day, term, count(DISTINCT known_country) AS countries, count(DISTINCT source) AS outlets,
        min(event_time) AS first_time
    FROM (SELECT *, unnest(words) AS term FROM articles SEMI JOIN major USING (source))
    GROUP BY day, term
)
SELECT
    day,
    row_number() OVER (PARTITION BY day ORDER BY countries DESC, outlets DESC, term)::INTEGER AS rank,
    term, countries, outlets, first_time
FROM daily this
WHERE countries >= 2
    AND day > (SELECT min(day) FROM articles)
    AND NOT EXISTS (FROM daily earlier WHERE earlier.term = this.term AND earlier.day = this.day - 1)
QUALIFY rank <= 10
