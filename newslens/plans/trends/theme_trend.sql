WITH
-- include articles,
-- include themed,
days AS (SELECT day, count(*) AS day_rows FROM articles GROUP BY day)
SELECT
    day,
    theme,
    count(*) AS articles,
    count(*) FILTER (sentiment = 'positive') AS positive,
    count(*) FILTER (sentiment = 'negative') AS negative,
    count(*) / any_value(day_rows) AS day_share,
    avg(score) AS mean_score
FROM themed JOIN days USING (day)
GROUP BY day, theme
