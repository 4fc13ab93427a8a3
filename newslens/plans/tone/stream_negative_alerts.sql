WITH
-- include articles,
-- include themed
SELECT
    theme,
    hour,
    count(*) AS articles,
    count(*) FILTER (sentiment = 'negative') AS negative,
    negative / count(*) AS negative_share
FROM themed
WHERE detected_lang = 'en'
GROUP BY theme, hour
HAVING count(*) >= 3 AND 2 * negative > count(*)
