WITH
-- include articles
SELECT
    hour AS time,
    count(*) FILTER (sentiment = 'negative') AS negative,
    count(*) FILTER (sentiment = 'neutral') AS neutral,
    count(*) FILTER (sentiment = 'positive') AS positive
FROM articles
GROUP BY hour
ORDER BY hour
