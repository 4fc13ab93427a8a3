WITH
-- include articles,
aged AS (SELECT *, max(event_time) OVER () - event_time AS age FROM articles)
SELECT
    source,
    count(*) FILTER (age < INTERVAL 24 HOUR) AS articles,
    count(*) FILTER (age >= INTERVAL 24 HOUR) AS previous_articles,
    count(*) FILTER (age < INTERVAL 24 HOUR AND sentiment = 'negative') AS negative,
    count(*) FILTER (age >= INTERVAL 24 HOUR AND sentiment = 'negative') AS previous_negative,
    articles / nullif(previous_articles, 0) AS growth
FROM aged
WHERE age < INTERVAL 48 HOUR
GROUP BY source
