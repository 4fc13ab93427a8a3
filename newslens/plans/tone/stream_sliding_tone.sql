WITH
-- include articles,
windows AS (
    SELECT *, time_bucket(INTERVAL 15 MINUTE, event_time) - to_minutes(unnest([0, 15, 30, 45])) AS window_start
    FROM articles
)
SELECT
    window_start,
    window_start + INTERVAL 1 HOUR AS window_end,
    count(*) AS articles,
    count(*) FILTER (sentiment = 'negative') AS negative,
    count(score) AS scored,
    avg(score) AS mean_score
FROM windows
GROUP BY window_start
