WITH
-- include articles
SELECT
    day,
    coalesce(known_country, 'unknown') AS country,
    count(*) AS articles,
    count(*) / sum(count(*)) OVER (PARTITION BY day) AS day_share,
    count(DISTINCT named_source) AS sources,
    count(DISTINCT nullif(detected_lang, 'unknown')) AS languages,
    count(score) AS scored,
    avg(score) AS mean_score
FROM articles
GROUP BY 1, 2
