WITH
-- include articles
SELECT hour, source_country, sentiment, count(*) AS articles, count(score) AS scored, avg(score) AS mean_score
FROM articles
GROUP BY ALL
