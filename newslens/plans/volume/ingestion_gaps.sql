WITH
-- include articles
SELECT
    lag(event_time) OVER (ORDER BY event_time) AS gap_start,
    event_time AS gap_end,
    (epoch_us(gap_end) - epoch_us(gap_start)) / 1e6 AS gap_seconds
FROM (SELECT DISTINCT event_time FROM articles)
QUALIFY gap_seconds > 300
