WITH
-- include articles,
series AS (
    SELECT source, list(score ORDER BY event_time, score) AS scores, max(event_time) AS last_time
    FROM articles
    WHERE score IS NOT NULL AND source IS NOT NULL
    GROUP BY source
)
SELECT
    source,
    len(scores) AS scored,
    list_reduce(scores, lambda tone, score: 0.9 * tone + 0.1 * score) AS smoothed_tone,
    coalesce(
        list_position(list_transform(list_reverse(scores), lambda score: score > -0.05), true) - 1,
        len(scores)
    )::BIGINT AS negative_run,
    last_time
FROM series
