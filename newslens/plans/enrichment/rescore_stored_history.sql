WITH
-- include articles,
texts AS (SELECT DISTINCT md5(title) AS id, title AS text FROM articles WHERE detected_lang = 'en'),
-- include scores
SELECT
    day,
    sentiment AS old_sentiment,
    CASE WHEN detected_lang <> 'en' THEN 'neutral' ELSE coalesce(new_label, sentiment) END
        AS new_sentiment,
    count(*) AS articles,
    count(new_score) AS rescored,
    avg(new_score) AS mean_new_score
FROM articles LEFT JOIN scores ON id = CASE WHEN detected_lang = 'en' THEN md5(title) END
GROUP BY ALL
