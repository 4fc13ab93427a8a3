marked AS (
    SELECT *, event_time - lag(event_time) OVER (PARTITION BY source ORDER BY event_time) AS pause
    FROM articles
    WHERE source IS NOT NULL
),
numbered AS (
    SELECT *, count(*) FILTER (pause > INTERVAL 30 MINUTE) OVER (PARTITION BY source ORDER BY event_time) AS burst
    FROM marked
),
bursts AS (
    SELECT
        source,
        min(event_time) AS first_time,
        max(event_time) AS last_time,
        count(*) AS articles,
        count(*) FILTER (sentiment = 'negative') AS negative
    FROM numbered
    GROUP BY source, burst
)
