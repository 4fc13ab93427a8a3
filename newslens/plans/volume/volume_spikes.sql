WITH
-- include articles,
-- include hours,
counts AS (SELECT hour, count(event_time) AS n FROM hours LEFT JOIN articles USING (hour) GROUP BY hour),
baselines AS (
    SELECT this.hour, this.n AS articles, median(earlier.n)::BIGINT AS baseline
    FROM counts this
    JOIN counts earlier ON date_diff('hour', earlier.hour, this.hour) IN (24, 48, 72, 96, 120, 144, 168)
    GROUP BY ALL
    HAVING count(*) = 7
)
SELECT *, articles >= 10 AND articles > 1.5 * baseline AS is_spike FROM baselines
