WITH
-- include articles,
pauses AS (
    SELECT
        source,
        count(*) AS articles,
        max(event_time) AS last_time,
        (epoch_us(max(event_time)) - epoch_us(min(event_time))) / 1e6 / (count(*) - 1) AS usual_seconds,
        ((SELECT epoch_us(max(event_time)) FROM articles) - epoch_us(max(event_time))) / 1e6
            AS silent_seconds
    FROM articles
    WHERE named_source IS NOT NULL
    GROUP BY source
    HAVING count(*) >= 20
)
SELECT *, silent_seconds > 5 * usual_seconds AS is_quiet FROM pauses
