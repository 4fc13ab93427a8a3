WITH
-- include articles,
-- include hours,
counts AS (SELECT hour, count(event_time) AS n FROM hours LEFT JOIN articles USING (hour) GROUP BY hour),
spikes AS (
    SELECT this.hour, this.n, median(earlier.n)::BIGINT AS baseline
    FROM counts this
    JOIN counts earlier ON date_diff('hour', earlier.hour, this.hour) IN (24, 48, 72, 96, 120, 144, 168)
    GROUP BY ALL
    HAVING count(*) = 7 AND this.n >= 10 AND this.n > 1.5 * baseline
),
episodes AS (
    SELECT
        min(hour) AS episode_start,
        max(hour) + INTERVAL 1 HOUR AS episode_end,
        sum(n)::BIGINT AS articles,
        sum(baseline)::BIGINT AS expected
    FROM (SELECT *, hour - to_hours(row_number() OVER (ORDER BY hour)) AS run FROM spikes)
    GROUP BY run
),
uses AS (SELECT hour, source, score, unnest(list_distinct(words)) AS term FROM articles),
during AS (
    SELECT
        episodes.*,
        term,
        count(*) AS term_articles,
        count(DISTINCT source) AS sources,
        avg(score) AS mean_score
    FROM episodes JOIN uses ON hour >= episode_start AND hour < episode_end
    GROUP BY ALL
),
week AS (
    SELECT episode_start, hour, n
    FROM episodes JOIN counts ON hour < episode_start AND hour >= episode_start - INTERVAL 168 HOUR
)
SELECT
    episode_start,
    episode_end,
    articles,
    expected,
    row_number() OVER (PARTITION BY episode_start ORDER BY term_articles DESC, term)::INT AS rank,
    term,
    term_articles,
    sources,
    mean_score
FROM during
JOIN (SELECT episode_start, sum(n) AS rows_before FROM week GROUP BY ALL) USING (episode_start)
LEFT JOIN (
    SELECT episode_start, term, count(*) AS term_before FROM week JOIN uses USING (hour) GROUP BY ALL
) USING (episode_start, term)
WHERE term_articles * rows_before >= 3 * coalesce(term_before, 0) * articles
QUALIFY rank <= 5
