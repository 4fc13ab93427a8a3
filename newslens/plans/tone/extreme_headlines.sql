WITH
-- include articles,
titles AS (
    SELECT day, CASE WHEN score > 0 THEN 'positive' ELSE 'negative' END AS side, title,
        arg_max(score, abs(score)) AS sentiment_score, count(*) AS articles
    FROM articles
    WHERE title IS NOT NULL AND abs(score) >= 0.05
    GROUP BY ALL
)
SELECT
    day, side,
    row_number() OVER (PARTITION BY day, side ORDER BY abs(sentiment_score) DESC, title)::INTEGER AS rank,
    title, sentiment_score, articles
FROM titles
QUALIFY rank <= 10
