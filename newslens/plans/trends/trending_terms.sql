WITH
-- include articles,
counts AS (
    SELECT day, term, count(*) AS n
    FROM (SELECT day, unnest(list_distinct(words)) AS term FROM articles WHERE detected_lang = 'en')
    GROUP BY ALL
),
lifted AS (
    SELECT this.day, this.term, this.n AS articles, coalesce(sum(earlier.n), 0)::BIGINT AS prior_articles
    FROM counts this
    LEFT JOIN counts earlier ON earlier.term = this.term AND this.day - earlier.day BETWEEN 1 AND 7
    WHERE this.n >= 3 AND this.day >= (SELECT min(day) + 7 FROM articles)
    GROUP BY ALL
)
SELECT
    day,
    row_number() OVER (PARTITION BY day ORDER BY lift DESC, articles DESC, term)::INTEGER AS rank,
    term, articles, prior_articles, lift
FROM (SELECT *, 7 * articles / (prior_articles + 7) AS lift FROM lifted)
QUALIFY rank <= 20
