WITH
-- include articles,
uses AS (
    SELECT day, unnest(list_distinct(
        list_transform(range(1, len(words)), lambda i: words[i] || ' ' || words[i + 1])
    )) AS phrase
    FROM articles
    WHERE detected_lang = 'en' AND regexp_matches(
        ' ' || array_to_string(words, ' ') || ' ', ' (sustainability|renewable energy|carbon emissions) '
    )
),
counts AS (SELECT day, phrase, count(*) AS n FROM uses GROUP BY ALL),
gains AS (
    SELECT this.day, this.phrase, this.n AS articles, coalesce(earlier.n, 0) AS previous_articles,
        this.n / (previous_articles + 1) AS gain
    FROM counts this LEFT JOIN counts earlier ON earlier.phrase = this.phrase AND earlier.day = this.day - 1
)
SELECT
    day,
    row_number() OVER (PARTITION BY day ORDER BY gain DESC, articles DESC, phrase)::INTEGER AS rank,
    phrase, articles, previous_articles, gain
FROM gains
WHERE articles >= 2 AND gain > 1 AND day > (SELECT min(day) FROM articles)
QUALIFY rank <= 10
